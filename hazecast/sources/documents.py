"""Serialization of forecasts as JSON response documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.sources.files import Folder

_REQUEST_COLUMNS = ("request_id", "address", "status")


def build_forecast_documents(forecasts: DataFrame, *aggregates: Column) -> DataFrame:
    """Build one ``document`` per request, such as ``{"2024-01-01 06:00:00":[56,"Moderate"],...}``.

    An hour without an AQI is ``null``, as is the entire document of a failed request.
    Any additional ``aggregates`` are computed per request.
    """
    # Spark has no mixed-type array, so build the JSON by string concatenation.
    pair = F.concat(F.lit("["), "aqi", F.lit(',"'), "label", F.lit('"]'))
    member = F.concat(
        F.lit('"'),
        F.col("time").cast("string"),
        F.lit('":'),
        F.coalesce(pair, F.lit("null")),
    )
    members = F.array_join(F.sort_array(F.collect_list(member)), ",")
    document = F.when(
        F.col("status") == "ok", F.concat(F.lit("{"), members, F.lit("}"))
    )
    document = document.otherwise("null").alias("document")
    return forecasts.groupBy(*_REQUEST_COLUMNS).agg(*aggregates, document)


def store_documents(documents: DataFrame, folder: Folder) -> DataFrame:
    """Write one JSON line per request, overwriting previous output, and read the result back."""
    path = (folder / "documents").path
    metadata_json = F.to_json(F.struct(*documents.drop("document").columns))
    without_closing_brace = F.regexp_replace(metadata_json, r"\}\z", "")
    line = F.concat(
        without_closing_brace, F.lit(',"document":'), "document", F.lit("}")
    )
    documents.select(line).write.mode("overwrite").text(path)
    stored_df = folder.spark.read.schema(documents.schema).json(path, mode="FAILFAST")
    return stored_df.fillna({"document": "null"})
