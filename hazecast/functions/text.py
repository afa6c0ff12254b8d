"""Station name and address normalization, and strict JSON parsing."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.functions.arrays import evaluate_once

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Plain ``trim`` only removes ASCII spaces."""
    is_trimmed = _is_visible_ascii(text, 1) & _is_visible_ascii(text, -1)
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def has_text(text: Column) -> Column:
    """Check that a string is not null, empty or whitespace-only."""
    not_blank = _is_visible_ascii(text, 1) | (F.ltrim(text, F.lit(WHITE_SPACE)) != "")
    return text.isNotNull() & not_blank


def _is_visible_ascii(text: Column, position: int) -> Column:
    """Check whether one byte is visible ASCII, so most rows can skip the much slower trim."""
    return F.substring(text.cast("binary"), position, 1).between(b"!", b"~")


def normalize_address(address: Column) -> Column:
    """Normalize an address for matching: lowercase, collapse whitespace and trim."""
    return F.trim(F.regexp_replace(F.lower(address), r"\p{IsWhite_Space}+", " "))


def parse_json(text: Column, schema: str, **options: str) -> Column:
    """Parse JSON with ``from_json``, rejecting single quotes, NaN and Infinity."""
    return F.from_json(text, schema, {**_STRICT_JSON, **options})


def parse_document(text: Column, fields: str) -> Column:
    """Parse one JSON object with the given fields into ``struct<document, complete, fits>``.

    ``complete`` is true if the text is exactly one JSON value. ``fits`` is true if every declared
    field matches its type. Fields with a type mismatch are null.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text in
    an array that ends with a sentinel forces it to parse the whole input. The array and sentinel
    use a random key, so the input cannot close the array early and spoof them.
    """
    sentinel = f"end_{uuid.uuid4().hex}"

    def unwrap(envelope: Column) -> Column:
        values = envelope[sentinel]
        is_complete = F.get(values, 1)[sentinel] & (F.array_size(values) == 2)
        return F.struct(
            F.get(values, 0).dropFields(sentinel).alias("document"),
            is_complete.eqNullSafe(True).alias("complete"),
            envelope["misfit"].isNull().alias("fits"),
        )

    wrapped = F.concat(
        F.lit(f'{{"{sentinel}":['), text, F.lit(f',{{"{sentinel}":true}}]}}')
    )
    schema = f"{sentinel} array<struct<{fields}, {sentinel} boolean>>, misfit string"
    return evaluate_once(
        parse_json(wrapped, schema, columnNameOfCorruptRecord="misfit"), unwrap
    )
