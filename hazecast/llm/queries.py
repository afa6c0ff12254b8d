"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and runs over full tables.

The operators return texts, spans and files. A report reduces those to counts and digests, which
can be compared between runs.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.llm.crawl import archive_pages, load_pages
from hazecast.llm.decontamination import measure_contamination
from hazecast.llm.embeddings import find_near_duplicate_vectors
from hazecast.llm.frames import read_table
from hazecast.llm.jaccard import cluster_near_duplicates
from hazecast.llm.packing import pack_documents
from hazecast.llm.pii import detect_pii_spans, fit_synthetic_tagger
from hazecast.llm.pii_patterns import PATTERN_KINDS
from hazecast.llm.substrings import remove_repeated_passages
from hazecast.llm.suffixes import remove_repeated_bytes
from hazecast.llm.tokenizing import resolve_tokenizer_path
from hazecast.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    toxicity_score,
)
from hazecast.llm.urls import ALLOW, BLOCK, apply_url_rules
from hazecast.session import create_small_df
from hazecast.sources.storage import create_scratch_folder

# DuckDB equivalents of the reports that can be expressed in SQL, each named after its report.
SQL_FOLDER = Path(__file__).parent / "sql"

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position and checksum of each document piece packed into 4,096-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return checksummed_pieces(docs, tokenizer_dir).drop("ids")


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the standard vocabulary, and add the CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and report record and payload metadata."""
    archive_path = create_scratch_folder(spark, "warc").path
    archive_pages(read_table(spark, data_dir, "pages"), archive_path)
    payload_summary = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages = load_pages(spark, archive_path, payload_summary)
    return pages.select("page_id", "content.*", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with a digest of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, by `URL_RULES` or through an alias."""
    rules = create_small_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's component and link count at cosine similarity 0.93, per label."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end`` and counts per pattern-based kind."""
    docs = read_table(spark, data_dir, "documents")
    detections = docs.select(
        "doc_id", detect_pii_spans(docs, fit_synthetic_tagger()).alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_score(docs, fit_corpus_toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the corpus labels, holding out a third for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and report word counts and digests."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s++|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once, and report byte counts and digests."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _total_span_length(spans_col: str) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans_col, zero, lambda total, span: total + span.end - span.start
    )
