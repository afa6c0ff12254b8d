"""Write pages to WARC archives with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.warc_source import DATE_FORMAT, read_warc, write_warc
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize

# The standard WARC profile URI for revisit records identified by payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_CAPTURE_SCHEMA = """
    page_id long, warc_type string, warc_record_id string, warc_refers_to string,
    warc_target_uri string"""


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ``page_id`` becomes a response, and the rest become revisits that refer to it with no payload.

    Null HTML is an empty payload, and HTML is never truncated. A null URL is written as
    ``about:blank``, and whitespace in a URL is percent-encoded. Rows that tie for the smallest id,
    and rows with a null id, are responses. Empty input produces an empty directory. Other columns
    are ignored.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digest = F.sha2(payload, 256)
    record_id = _make_record_id(
        F.concat_ws(" ", F.col("page_id").cast("string"), "url", digest)
    )
    captures = pages.select(
        "page_id",
        _as_uri(F.col("url")).alias("uri"),
        payload.alias("payload"),
        digest.alias("digest"),
        record_id.alias("record_id"),
    )
    dedup_candidates = captures.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.min(F.struct("page_id", "record_id")).alias("original"),
        F.count("*").alias("copies"),
    )
    originals = materialize(
        originals.filter("copies > 1").drop("copies"), "original_captures"
    )

    is_revisit = F.col("page_id") > F.col("original.page_id")
    warc_date = (captured_at or datetime.now(UTC)).astimezone(UTC).strftime(DATE_FORMAT)
    records = join_lookup(captures, originals, ["digest"], "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        F.col("record_id").alias("warc_record_id"),
        F.lit(warc_date).alias("warc_date"),
        F.col("uri").alias("warc_target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("warc_payload_digest"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("warc_profile"),
        F.when(is_revisit, F.col("original.record_id")).alias("warc_refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        "page_id",
        F.concat(F.lit(_HTTP_HEADERS), F.length("payload").cast("string")).alias(
            "http_headers"
        ),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def load_pages(
    spark: SparkSession, path: str, content: Column | None = None
) -> DataFrame:
    """Read archived pages: ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``content``.

    ``content`` is any expression over the binary ``payload`` column and defaults to the HTML. A
    revisit gets the content of its original response, with that response's ``page_id`` in
    ``refers_to``. Both are null if the response is missing from the directory.
    """
    content = F.col("payload").cast("string") if content is None else content
    metadata_cols = ["page_id", F.col("warc_target_uri").alias("url")]
    metadata_cols.append(F.col("warc_type").alias("record_type"))
    responses = read_warc(
        spark, path, f"{_CAPTURE_SCHEMA}, payload binary", "warc_type = 'response'"
    )
    responses = responses.select(
        *metadata_cols, "warc_record_id", content.alias("content")
    )
    responses = materialize(responses, "responses")
    revisits = read_warc(spark, path, _CAPTURE_SCHEMA, "warc_type = 'revisit'")
    revisits = revisits.select(
        *metadata_cols, F.col("warc_refers_to").alias("warc_record_id")
    )

    originals = responses.select(
        "warc_record_id", F.col("page_id").alias("refers_to"), "content"
    )
    originals = materialize(originals.dropDuplicates(["warc_record_id"]), "originals")
    resolved = join_lookup(
        materialize(revisits, "revisits"), originals, ["warc_record_id"], "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).drop(
        "warc_record_id"
    )


def _make_record_id(name: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its response before either is written."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    replacement = "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return F.regexp_replace(F.md5(name), pattern, replacement)


def _as_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(url, F.lit("about:blank"))
