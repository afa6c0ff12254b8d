"""Partition documents into size-bounded blocks and run batched, corpus-wide lookups.

Emitting a row per word or byte would make shuffles many times larger than the corpus. Instead,
each block pre-aggregates its keys and sends them as arrays, one row per shard of the key space.
Shards return responses in request order, so positions do not need to be shuffled. The texts are
shuffled once, and every pass reuses that exchange.
"""

import math
from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import lengths_to_offsets, row_change_mask
from hazecast.session import get_shuffle_partitions
from hazecast.sources.storage import materialize

_MIN_BLOCK_SIZE_DIVISOR = 16


@dataclass(frozen=True)
class LookupRequests:
    """A batch of lookup requests. Rows with equal uint64 ``routes`` keys go to the same shard."""

    routes: np.ndarray
    columns: Mapping[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class ShardedLookup:
    """A lookup whose ``answer`` maps a shard's requests from all blocks to one value each."""

    column_types: Mapping[str, str]
    answer_type: str
    answer: Callable[[pa.Table], np.ndarray | pa.Array]


# Yields the requests for each lookup, receives the responses via send(), then yields its result.
BlockJob = Callable[[pa.Table], Generator[LookupRequests | pa.Table, pa.Array, None]]


class DocumentBlocks:
    """``doc_id`` and ``text`` partitioned evenly into blocks of up to roughly ``block_bytes``."""

    def __init__(self, docs: DataFrame, block_bytes: int) -> None:
        df = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        row_hash = F.xxhash64("doc_id", "text")
        size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("size")
        size_stats = (
            df.groupBy(row_hash).agg(size).agg(F.sum("size"), F.max("size")).first()
        )
        total_bytes, max_group_bytes = (value or 1 for value in size_stats)

        max_tasks = get_shuffle_partitions(docs.sparkSession)
        self._tasks = min(
            max_tasks, math.ceil(total_bytes * _MIN_BLOCK_SIZE_DIVISOR / block_bytes)
        )
        self.count = self._tasks * math.ceil(total_bytes / block_bytes / self._tasks)
        if max_group_bytes <= block_bytes:
            df = df.withColumn("block", F.pmod(row_hash, F.lit(self.count)).cast("int"))
        else:
            # A content hash cannot split duplicate rows across blocks. Hash row ids instead, and
            # materialize the result to keep the assignment stable.
            row_id_hash = F.hash(F.monotonically_increasing_id())
            df = materialize(
                df.withColumn("block", F.pmod(row_id_hash, self.count)), "blocks"
            )
        self._rows = self._deal(df, "block")

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each block's id and documents."""

        def process_block(key: tuple, block: pa.Table) -> pa.Table:
            return func(key[0].as_py(), _sort_block(block))

        return self._rows.groupBy("block").applyInArrow(process_block, schema)

    def apply_with_lookups(
        self, job: BlockJob, lookups: Sequence[ShardedLookup], schema: str
    ) -> DataFrame:
        """Run a job with one or more lookups on each block.

        Passes are stateless: each replays the job from the start with the responses received so
        far, so a failed task can always be retried.
        """
        num_shards, response_dfs = self.count, []

        def replay_job(
            block: pa.Table, responses: pa.Table | None, num_completed: int
        ) -> pa.Table:
            steps = job(_sort_block(block))
            step = next(steps)
            for lookup_index in range(num_completed):
                lookup_responses = responses.sort_by("shard")[f"answers_{lookup_index}"]
                step = steps.send(_unpack_responses(lookup_responses, step, num_shards))
            return (
                _pack_requests(step, block, num_shards)
                if isinstance(step, LookupRequests)
                else step
            )

        def build_next_pass(output_schema: str) -> DataFrame:
            blocks = self._rows.groupBy("block")
            num_completed = len(response_dfs)
            if not num_completed:
                return blocks.applyInArrow(
                    lambda block: replay_job(block, None, 0), output_schema
                )
            all_responses = reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), response_dfs
            )
            return blocks.cogroup(
                self._deal(all_responses, "sender").groupBy("sender")
            ).applyInArrow(
                lambda block, responses: replay_job(block, responses, num_completed),
                output_schema,
            )

        for lookup_index, lookup in enumerate(lookups):
            fields = (
                f"{name} array<{dtype}>" for name, dtype in lookup.column_types.items()
            )
            requests = build_next_pass(f"sender int, shard int, {', '.join(fields)}")
            response_dfs.append(self._answer(requests, lookup, lookup_index))
        return build_next_pass(schema)

    def _answer(
        self, requests: DataFrame, lookup: ShardedLookup, lookup_index: int
    ) -> DataFrame:
        def process_shard(batches: pa.Table) -> pa.Table:
            names = list(lookup.column_types)
            request_rows = pa.table(
                {name: pc.list_flatten(batches[name]) for name in names}
            )
            offsets = lengths_to_offsets(
                pc.list_value_length(batches[names[0]]).to_numpy()
            )
            values = pa.ListArray.from_arrays(
                offsets.astype(np.int32), lookup.answer(request_rows)
            )
            return batches.select(["sender", "shard"]).append_column("answers", values)

        schema = f"sender int, shard int, answers array<{lookup.answer_type}>"
        responses = (
            self._deal(requests, "shard")
            .groupBy("shard")
            .applyInArrow(process_shard, schema)
        )
        return self._deal(
            responses.withColumnRenamed("answers", f"answers_{lookup_index}"), "sender"
        )

    def _deal(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Repartition directly by id, since hash partitioning so few keys would cause skew."""
        return df.repartitionById(self._tasks, partition_col)


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so all passes and retries see the same order, which a shuffle cannot ensure."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _sort_by_shard(
    requests: LookupRequests, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the requests by shard, and the sorted shard ids."""
    shard_ids = ((requests.routes >> 32) * num_shards >> 32).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _pack_requests(
    requests: LookupRequests, block: pa.Table, num_shards: int
) -> pa.Table:
    order, shard_ids = _sort_by_shard(requests, num_shards)
    shard_starts = np.flatnonzero(row_change_mask(shard_ids))
    offsets = np.append(shard_starts, len(shard_ids)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, pa.array(column).take(order))
        for name, column in requests.columns.items()
    }
    sender = pa.repeat(block["block"][0], len(shard_starts))
    return pa.table({"sender": sender, "shard": shard_ids[shard_starts], **arrays})


def _unpack_responses(
    responses: pa.ChunkedArray, requests: LookupRequests, num_shards: int
) -> pa.Array:
    values = pc.list_flatten(responses).combine_chunks()
    order, _ = _sort_by_shard(requests, num_shards)
    if len(values) != len(order):
        raise RuntimeError(
            "the documents changed between two passes; write them to a table first"
        )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return values.take(inverse_order)
