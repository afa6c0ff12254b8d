"""Storage for job output tables and the scratch tables used to truncate lineage."""

import tempfile
import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hazecast.sources.files import Folder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
# No downstream job waits for a scratch table, so skip the _SUCCESS marker.
_SCRATCH_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Write options for tables whose size grows with the number of readings.
COMPRESSION_OPTIONS = {"compression": "zstd"}

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_tables: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def store_table(
    rows: DataFrame,
    folder: Folder,
    name: str,
    order_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write the Parquet table ``name``, overwriting previous output, and read it back."""
    path = (folder / name).path
    output_df = rows.orderBy(*order_by) if order_by else rows
    output_df.write.mode("overwrite").options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_table(folder: Folder, name: str, schema: str) -> DataFrame:
    """Read a table written by `store_table`."""
    return folder.spark.read.schema(schema).parquet((folder / name).path)


def materialize(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table on shared storage.

    Unlike a cache, the table survives executor loss. It also gives the optimizer an accurate
    size for broadcast decisions, and a plain scan on which it can split a skewed join.
    """
    root = _get_scratch_root(rows.sparkSession)
    name = _make_unique_name(name)
    table = store_table(rows, root, name, **_SCRATCH_OPTIONS, **options)
    _scratch_tables[table] = root / name
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _scratch_tables.pop(table).remove()


def create_scratch_folder(spark: SparkSession, name: str) -> Folder:
    """Return a unique folder on shared storage that is deleted when the application exits."""
    return _get_scratch_root(spark) / _make_unique_name(name)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path``, or a scratch folder if no path is given."""
    return Folder(spark, path) if path else create_scratch_folder(spark, "output")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hazecast-"))
    return sc.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> Folder:
    """Get or create this application's scratch root under the shared folder."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    key = (spark.sparkContext.applicationId, shared_folder.path)
    if key not in _scratch_roots:
        _scratch_roots[key] = shared_folder.create_temporary("hazecast").path
    return Folder(spark, _scratch_roots[key])


def _make_unique_name(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"
