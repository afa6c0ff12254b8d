"""Parquet tables with atomic updates, for clusters that have no table format installed."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from hazecast.session import cached
from hazecast.sources.commits import CommitLog
from hazecast.sources.files import Folder

Compaction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SnapshotTable:
    """A table partitioned by the numeric expression ``part``, such as a month number.

    An update writes only the affected partitions, then commits a manifest of every partition's
    current folders. Readers see a consistent snapshot, never a partial update.
    """

    folder: Folder
    schema: str
    part: Column
    max_folders: int = 32

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def exists(self) -> bool:
        return self._log.latest_number() > 0

    def read(self) -> DataFrame:
        manifest = self._parts(self._log.latest_number())
        return self._read_parts(manifest, manifest)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing rows, updates)``."""
        with self._updating(updates) as (manifest, affected):
            new_paths = self._write(
                merge_fn(self._read_parts(manifest, affected), updates)
            )
            manifest.update({part: new_paths.get(part, []) for part in affected})

    def extend(
        self,
        incoming_df: DataFrame,
        select_new_rows: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Append ``select_new_rows(existing rows, incoming_df)``, reading only affected partitions.

        A partition with more than ``max_folders`` folders is compacted into one.
        """
        with self._updating(incoming_df) as (manifest, affected):
            new_df = select_new_rows(self._read_parts(manifest, affected), incoming_df)
            self._add(manifest, new_df, compact=lambda df: df)

    def append(self, df: DataFrame, compact: Compaction) -> None:
        """Append without reading existing rows. Readers must reconcile older and newer rows.

        A partition with more than ``max_folders`` folders is rewritten using ``compact``.
        """
        version = self._log.latest_number()
        manifest = self._parts(version)
        self._add(manifest, df, compact)
        self._log.commit(manifest, after=version)

    def create(self, df: DataFrame) -> None:
        """Write the first version of the table."""
        self._log.commit(self._write(df), after=0)

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for a retention job."""
        manifest = self._parts(self._log.latest_number())
        referenced = {path for paths in manifest.values() for path in paths}
        data_roots = (f"data/{name}" for name in (self.folder / "data").names())
        paths = (
            f"{root}/{part}"
            for root in data_roots
            for part in (self.folder / root).names()
        )
        return [(self.folder / path).path for path in paths if path not in referenced]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.folder)

    def _parts(self, version: int) -> dict[str, list[str]]:
        return self._log.read(version) if version else {}

    @contextmanager
    def _updating(
        self, df: DataFrame
    ) -> Iterator[tuple[dict[str, list[str]], list[str]]]:
        """Yield the manifest and the partition values in ``df``, then commit the edited manifest."""
        version = self._log.latest_number()
        manifest = self._parts(version)
        with cached(df):
            yield manifest, [
                str(part) for (part,) in df.select(self.part).distinct().collect()
            ]
        self._log.commit(manifest, after=version)

    def _add(
        self, manifest: dict[str, list[str]], df: DataFrame, compact: Compaction
    ) -> None:
        new_paths = self._write(df)
        manifest.update(
            {part: manifest.get(part, []) + new_paths[part] for part in new_paths}
        )
        if fragmented := [
            part for part in new_paths if len(manifest[part]) > self.max_folders
        ]:
            manifest.update(
                self._write(compact(self._read_parts(manifest, fragmented)))
            )

    def _read_parts(
        self, manifest: dict[str, list[str]], partitions: Iterable[str]
    ) -> DataFrame:
        paths = [
            (self.folder / path).path
            for part in partitions
            for path in manifest.get(part, [])
        ]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        target = self._log.new_data_folder()
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        partitioned_df = df.withColumn("part", self.part).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet((self.folder / target).path)
        return {
            name.removeprefix("part="): [f"{target}/{name}"]
            for name in (self.folder / target).names()
        }
