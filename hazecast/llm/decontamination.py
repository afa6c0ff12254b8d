"""Detect benchmark contamination in training documents, using only DataFrame operations.

A-Z is lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. Every
``window`` consecutive words of a benchmark item form an n-gram; a shorter item is one n-gram. A
word in a document is a *hit* if it falls within a matching n-gram.

Null or empty text has no words, in both documents and items, and text is never truncated. Results
depend only on the text, so null ids, duplicate ids and duplicate rows are allowed. An item with a
null id still produces hits but is omitted from ``item_ids``. Either table may be empty, and other
columns do not affect matching.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import fingerprint, unique_column_name
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_PREFIX_WORDS = 3
_WORD_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class OverlapSettings:
    """Settings for n-gram overlap detection.

    A document is contaminated if at least one in ``words_per_hit`` of its words is a hit. The
    n-grams are broadcast if they fit in ``broadcast_bytes``, and are shuffled otherwise.
    """

    window: int = 13
    words_per_hit: int = 20
    broadcast_bytes: int = 256 << 20


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Compute benchmark overlap for each input row.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based word positions), ``item_ids``
    (benchmark items with a matching n-gram) and ``contaminated``.
    """
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{_SEPARATORS}]+"))
    word_counts = docs.select(
        "doc_id",
        fingerprint("doc_id", "text").alias("key"),
        n_words.cast("long").alias("n_words"),
    )
    return join_lookup(
        word_counts, _find_hits(docs, benchmark, settings), ["key"], "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Filter out contaminated rows, preserving all columns."""
    hits = _find_hits(docs, benchmark, settings).filter("contaminated")
    joined, flag_col = _join_by_key(
        docs, materialize(hits.select("key", "contaminated"), "contaminated")
    )
    return joined.filter(F.isnull(flag_col)).drop(flag_col)


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Remove each hit word and its trailing separators from ``text``, keeping all rows."""
    joined, hits_col = _join_by_key(
        docs, _find_hits(docs, benchmark, settings).select("key", "hit_words")
    )
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    # Build a removal mask: a 1 for each hit, preceded by a 0 for each word since the previous hit.
    previous_hits = F.array_prepend(hits_col, -1)
    mask_runs = F.zip_with(
        hits_col,
        previous_hits,
        lambda pos, prev: F.array_append(F.array_repeat(F.lit(0), pos - prev - 1), 1),
    )
    removal_mask = F.flatten(F.array_compact(mask_runs))
    clean_tokens = F.zip_with(
        tokens, removal_mask, lambda token, flag: F.when(~flag.eqNullSafe(1), token)
    )
    clean_text = F.concat(
        F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    return joined.withColumn(
        "text", F.when(F.isnull(hits_col), F.col("text")).otherwise(clean_text)
    ).drop(hits_col)


def _join_by_key(docs: DataFrame, lookup: DataFrame) -> tuple[DataFrame, str]:
    """Left-join a (key, value) lookup; return the result and the value column's unique name."""
    key_col = unique_column_name(docs, "key")
    value_col = unique_column_name(docs, "fact")
    keyed_docs = docs.withColumn(key_col, fingerprint("doc_id", "text"))
    return (
        join_lookup(
            keyed_docs, lookup.toDF(key_col, value_col), [key_col], "left"
        ).drop(key_col),
        value_col,
    )


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return one row per document with a hit. If n-grams are broadcast, only hits are shuffled."""
    ngrams = materialize(_build_ngrams(benchmark, settings.window), "benchmark_ngrams")
    ngram_bytes = F.octet_length(F.array_join("ngram", "")) + _WORD_OVERHEAD_BYTES * (
        F.size("ngram") + F.size("item_ids")
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(ngram_bytes), F.collect_set(F.size("ngram"))
    ).first()
    lengths = lengths or [settings.window]

    # A non-outer explode would make Spark split every text a second time to filter out empty ones.
    positions = docs.select(
        fingerprint("doc_id", "text").alias("key"), _words().alias("words")
    )
    positions = positions.select(
        "*", F.posexplode_outer("words").alias("start", "word")
    )
    if (total_bytes or 0) <= settings.broadcast_bytes:
        positions = _filter_by_ngram_prefix(
            positions, ngrams, min(_PREFIX_WORDS, *lengths)
        )
        ngrams = F.broadcast(ngrams)
    else:
        positions = positions.withColumn("length", F.explode(F.lit(lengths)))

    window = F.slice("words", F.col("start") + 1, F.col("length")).alias("window")
    windows = positions.select("key", F.size("words").alias("n_words"), "start", window)
    # Join on the hash, then compare the words to rule out collisions.
    matched = windows.join(ngrams, F.xxhash64("window") == F.xxhash64("ngram"))
    verified = matched.filter(
        F.forall(F.zip_with("window", "ngram", F.equal_null), lambda is_equal: is_equal)
    )

    end = F.col("start") + F.size("ngram")
    hits = verified.groupBy("key", "n_words").agg(
        F.collect_set(F.struct("start", end.alias("end"))).alias("spans"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    hit_words = _union_arrays(
        F.transform("spans", lambda span: F.sequence(span.start, span.end - 1))
    )
    is_contaminated = F.size(hit_words).cast("long") * settings.words_per_hit >= F.col(
        "n_words"
    )
    hits = hits.select(
        "key",
        hit_words.alias("hit_words"),
        _union_arrays(F.col("item_ids")).alias("item_ids"),
        is_contaminated.alias("contaminated"),
    )
    return materialize(hits, "benchmark_hits")


def _filter_by_ngram_prefix(
    positions: DataFrame, ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Keep start positions that match an n-gram prefix, and add that n-gram's length.

    This prefilter reduces the number of windows that have to be built.
    """

    def hash_prefix(words_col: str, start: Column) -> Column:
        return F.xxhash64(
            *(F.get(words_col, start + offset) for offset in range(prefix_length))
        ).alias("opening")

    prefixes = ngrams.select(
        hash_prefix("ngram", F.lit(0)), F.size("ngram").alias("length")
    ).distinct()
    hashed_positions = positions.select("*", hash_prefix("words", F.col("start")))
    return hashed_positions.join(F.broadcast(prefixes), "opening")


def _build_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", _words().alias("words")).filter(
        F.size("words") > 0
    )
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    positions = items.withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
    ngram = F.slice("words", F.col("start"), F.lit(window)).alias("ngram")
    return positions.groupBy(ngram).agg(F.collect_set("item_id").alias("item_ids"))


def _words() -> Column:
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lowercased, f"[{_SEPARATORS}]+"), lambda word: word != "")


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
