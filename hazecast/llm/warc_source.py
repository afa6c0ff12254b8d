"""The ``warc`` data source.

Columns map to headers by name, so ``warc_target_uri`` is WARC-Target-URI. The content block is
split into two columns: ``http_headers`` for the header section of an HTTP message, and ``payload``
for the remaining raw bytes. Paths are opened with PyArrow, which supports local, HDFS, S3 and GCS
storage.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazecast.llm.warc_records import BLANK_LINE, encode_record, read_records
from hazecast.sources.files import resolve_filesystem

RECORD_SCHEMA = """
    warc_type string, warc_record_id string, warc_date string, warc_target_uri string,
    warc_payload_digest string, warc_refers_to string, content_type string, content_length long,
    http_headers string, payload binary"""
DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"

_BLOCK_COLUMNS = frozenset({"http_headers", "payload"})
_ABBREVIATIONS = frozenset({"warc", "id", "uri", "ip"})
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2000
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_SCHEMA,
    where: Column | str | None = None,
) -> DataFrame:
    """Read a ``.warc`` or ``.warc.gz`` file, or all such files under a directory.

    Predicates on header columns in ``where`` are pushed down and evaluated before a record's block
    is read. If ``schema`` has only header columns, no block is decoded. A corrupt file raises an
    error.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").schema(schema)
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    records_df = reader.load(path)
    if where is not None:
        records_df = records_df.where(where)
    # Spark reuses one reader per load, so a filter pushed down by one downstream query would leak
    # into the others. observe() acts as a pushdown barrier.
    return records_df.observe(f"warc_{uuid.uuid4().hex}", F.count("*").alias("records"))


def write_warc(records_df: DataFrame, path: str, file_bytes: int = 128 << 20) -> None:
    """Append rows to a directory as ``.warc.gz`` files, visible only once the job succeeds."""
    records_df.sparkSession.dataSource.register(WarcDataSource)
    records_df.write.format("warc").option("fileBytes", file_bytes).mode("append").save(
        path
    )


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to a folder, never replaced")
        return WarcWriter(self.options)


@dataclass
class FilePartition(datasource.InputPartition, datasource.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema) -> None:
        self._options, self._schema = options, schema
        self._tests: list[Callable[[dict], bool | None]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        predicates = [_build_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[FilePartition]:
        """Pack small files into shared partitions.

        Files are never split, because payload bytes can look like a record boundary.
        """
        filesystem, root = resolve_filesystem(self._options["path"])
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            listing = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file for file in listing if file.is_file and _is_archive(file.path)
            ]
        target_bytes = sum(file.size for file in files) / int(
            self._options.get("minPartitions", 1)
        )
        max_bytes = min(
            target_bytes, int(self._options.get("partitionBytes", 128 << 20))
        )
        partitions, current_bytes = [FilePartition([])], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > max_bytes:
                partitions.append(FilePartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: FilePartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_filesystem(self._options["path"])
        rows, batch_bytes = [], 0
        for path in partition.paths:
            for row in self._rows(filesystem, path):
                rows.append(row)
                batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        header_fields = [
            (
                field.name,
                field.name.lower().replace("_", "-"),
                pa.types.is_integer(field.type),
            )
            for field in self._schema
            if field.name not in _BLOCK_COLUMNS
        ]
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as stream:
            for headers, read_block in read_records(stream):
                row = {
                    column: int(headers[header]) if is_integer else headers[header]
                    for column, header, is_integer in header_fields
                    if header in headers
                }
                if all(predicate(row) for predicate in self._tests):
                    needs_block = len(header_fields) < len(self._schema)
                    yield (
                        row | _split_block(headers, read_block())
                        if needs_block
                        else row
                    )


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each task's output to uniquely named staging files. Only files from attempts that
    Spark commits are renamed, so failed or retried tasks do not produce duplicate records.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self._path = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 << 20))
        self._level = int(options.get("compressionLevel", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FilePartition:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        members = (member for batch in iterator for member in self._encode(batch))
        staged_files = FilePartition([])
        for first_member in members:
            staged_files.paths.append(
                f"{output_dir}/part-{uuid.uuid4().hex}.warc.gz.open"
            )
            with filesystem.open_output_stream(
                staged_files.paths[-1], None, 1 << 20
            ) as stream:
                bytes_written = stream.write(self._file_record())
                for member in chain([first_member], members):
                    bytes_written += stream.write(member)
                    if bytes_written >= self._file_bytes:
                        break
        return staged_files

    def commit(self, messages: list[FilePartition | None]) -> None:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for staged_path in _paths(messages):
            filesystem.move(staged_path, staged_path.removesuffix(".open"))

    def abort(self, messages: list[FilePartition | None]) -> None:
        filesystem, _ = resolve_filesystem(self._path)
        for staged_path in _paths(messages):
            filesystem.delete_file(staged_path)

    def _encode(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        excluded = _BLOCK_COLUMNS | {"content_length"}
        header_names = {
            col: _header_name(col) for col in batch.column_names if col not in excluded
        }
        for row in batch.to_pylist():
            block = row.get("payload") or b""
            if row.get("http_headers") is not None:
                block = row["http_headers"].encode("latin-1") + BLANK_LINE + block
            yield encode_record(
                {header_names[col]: row[col] for col in header_names},
                block,
                self._level,
            )

    def _file_record(self) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": datetime.now(UTC).strftime(DATE_FORMAT),
            "Content-Type": "application/warc-fields",
        }
        return encode_record(headers, b"format: WARC File Format 1.1\r\n", self._level)


def _build_header_predicate(
    condition: datasource.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a header predicate that follows SQL's three-valued logic.

    Return None if the filter cannot be pushed down.
    """
    if isinstance(condition, datasource.Not):
        predicate = _build_header_predicate(condition.child)
        return predicate and (
            lambda row: None if (result := predicate(row)) is None else not result
        )
    column = condition.attribute[0]
    if column in _BLOCK_COLUMNS:
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (column in row) == isinstance(
            condition, datasource.IsNotNull
        )
    if compare := _COMPARISONS.get(type(condition)):
        return lambda row: (
            compare(row[column], condition.value) if column in row else None
        )
    return None


def _split_block(headers: dict[str, str], block: bytes) -> dict:
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(BLANK_LINE)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _header_name(column: str) -> str:
    parts = column.lower().split("_")
    return "-".join(
        part.upper() if part in _ABBREVIATIONS else part.title() for part in parts
    )


def _is_archive(path: str) -> bool:
    return path.endswith((".warc", ".warc.gz"))


def _paths(messages: list[FilePartition | None]) -> Iterator[str]:
    return (path for message in messages if message for path in message.paths)
