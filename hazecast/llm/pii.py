"""Detect and redact PII, using regexes for fixed formats and a skip-chain tagger for the rest."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.frames import broadcast_model
from hazecast.llm.pii_examples import generate_annotated_examples
from hazecast.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from hazecast.llm.pii_tagger import LEARNED_KINDS, Tagger
from hazecast.llm.texts import text_slices

PII_KINDS = PATTERN_KINDS + LEARNED_KINDS

_TAGGING_BATCH_BYTES = 1 << 20
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def fit_synthetic_tagger(n_examples: int = 1500, seed: int = 0) -> Tagger:
    """Train a tagger on synthetic sentences, for a corpus that has no annotations."""
    texts, spans = generate_annotated_examples(n_examples, seed)
    return Tagger.train(pa.array(texts), spans)


def fit_tagger(
    annotated_docs: DataFrame, max_examples: int = 5000, max_example_bytes: int = 10_000
) -> Tagger:
    """Train on up to ``max_examples`` hash-sampled texts of at most ``max_example_bytes`` each.

    ``annotated_docs`` has ``text`` and its complete ``spans``, in the format of `detect_pii_spans`.
    """
    short_docs = annotated_docs.filter(
        F.octet_length("text") <= max_example_bytes
    ).select("text", "spans")
    sample = (
        short_docs.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    spans = [
        [(span["kind"], span["start"], span["end"]) for span in doc_spans or ()]
        for doc_spans in sample["spans"].to_pylist()
    ]
    learned_spans = [
        [span for span in doc_spans if span[0] in LEARNED_KINDS] for doc_spans in spans
    ]
    return Tagger.train(sample["text"], learned_spans)


def detect_pii_spans(docs: DataFrame, tagger: Tagger) -> Column:
    """Return the (kind, start, end) of all PII in ``text``, ordered by `PII_KINDS`, then by start.

    Offsets are in code points, end exclusive. Spans from different patterns may overlap; tagger
    spans lie outside them. A null or empty text has no spans, and a text of any length is tagged
    as one graph. The result depends only on the text, so ids, duplicate rows and other columns have
    no effect. The tagger's size is bounded by its training sample.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(find_spans(texts, broadcast_tagger.value), _SPANS_TYPE)
            for texts in batches
        )

    return detect_spans(F.make_valid_utf8(docs["text"]))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span that `detect_pii_spans` finds in ``text`` with a tag like ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged and take the first span's tag.
    A null text stays null.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    @F.arrow_udf("string")
    def redact_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans = find_spans(texts, broadcast_tagger.value)
            yield _replace_spans(texts, spans, lambda kind, _: f"[{kind.upper()}]")

    return docs.withColumn("text", redact_texts(F.make_valid_utf8("text")))


def find_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return the PII spans of in-memory texts, as described in `detect_pii_spans`."""
    spans = []
    for batch in text_slices(texts, _TAGGING_BATCH_BYTES):
        candidate_mask = pc.match_substring_regex(batch, "[0-9@]").to_pylist()
        pattern_spans = [
            find_pattern_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(batch, candidate_mask)
        ]
        learned_spans = tagger.tag(
            _replace_spans(batch, pattern_spans, lambda _, length: "#" * length)
        )
        for doc_pattern_spans, doc_learned_spans in zip(pattern_spans, learned_spans):
            spans.append(
                doc_pattern_spans
                + sorted(doc_learned_spans, key=lambda span: PII_KINDS.index(span[0]))
            )
    return spans


def _replace_spans(
    texts: pa.Array, spans: list[list[Span]], substitute: Callable[[str, int], str]
) -> pa.Array:
    """Merge overlapping spans and replace each result with ``substitute(kind, length)``."""

    def replace_in_text(text: str, doc_spans: list[Span]) -> str:
        merged = []
        for kind, start, end in sorted(doc_spans, key=lambda span: span[1]):
            if merged and start < merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([kind, start, end])
        parts, prev_end = [], 0
        for kind, start, end in merged:
            parts += [text[prev_end:start], substitute(kind, end - start)]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    replacements = [
        replace_in_text(texts[row].as_py(), doc_spans)
        for row, doc_spans in enumerate(spans)
        if doc_spans
    ]
    has_spans = pa.array(map(bool, spans), pa.bool_())
    return pc.replace_with_mask(texts, has_spans, pa.array(replacements, texts.type))
