"""Pipeline that converts raw documents into packed training sequences.

The stages filter toxic documents, remove near-duplicates, drop benchmark-contaminated documents,
redact PII, and then tokenize and pack the result. ``sf_dir`` is a directory containing the
``documents``, ``labels`` and ``benchmark`` tables.

Every stage except packing preserves its input columns, regardless of their names. Null and empty
texts count as duplicates, so one is kept and packed as an end-of-document token. Texts are never
truncated, identical rows are deduplicated, ids may be null or non-unique, and empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.decontamination import drop_contaminated
from hazecast.llm.frames import read_table
from hazecast.llm.jaccard import drop_near_duplicates
from hazecast.llm.pii import redact, fit_synthetic_tagger
from hazecast.llm.queries import checksummed_pieces, fit_corpus_toxicity_model
from hazecast.llm.toxicity import drop_toxic
from hazecast.session import build_session
from hazecast.sources.storage import materialize, drop_scratch_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    redacted = redact(docs, fit_synthetic_tagger())
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and positions in 4,096-token sequences."""
    return checksummed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        if stage_index:
            drop_scratch_tables(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
