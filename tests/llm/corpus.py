"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import create_small_df

Row = tuple[int | None, str | None]

_SYLLABLES = "ba ko ri mu te sha len dor é ün ñi 語".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = "block item key root copies count score spans kept start length host n_words".split()


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to catch name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.repartition(3))


def make_edge_case_rows() -> list[Row]:
    """Return null/empty texts, null/duplicate IDs, a duplicate row, and a very long text and word."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n"),
        (None, None),
        (None, prose(70, 901)),
        (903, prose(70, 901)),
        (904, prose(80, 902)),
        (904, prose(80, 902)),
        (904, prose(80, 903)),
        (-5, prose(60, 904) + " \x00 🙂"),
        (906, prose(30_000, 905) + "\n" + prose(60, 904)),
        (907, "x" * 20_000),
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(
    ids: list[int | None], adjacency: np.ndarray
) -> list[tuple]:
    """Return (ID, minimum ID in its component, degree) for each node of an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    reachable = adjacency | np.eye(len(ids), dtype=bool)
    for _ in range(len(ids).bit_length()):
        reachable = reachable.astype(np.float32) @ reachable.astype(np.float32) > 0
    components = ({ids[i] for i in np.flatnonzero(row)} - {None} for row in reachable)
    component_ids = [min(member_ids, default=None) for member_ids in components]
    return list(zip(ids, component_ids, adjacency.sum(axis=1).tolist()))
