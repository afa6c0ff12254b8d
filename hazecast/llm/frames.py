"""DataFrame helpers shared by the corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.session import apply_defaults
from hazecast.sources.files import Folder

FINGERPRINT_TYPE = "struct<high long, low long>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    apply_defaults(spark)
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").path)


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns into a 128-bit join key, so joins need not shuffle or compare full texts.

    The key is never null. Rows with equal values in these columns get the same key and result.
    """
    hashes = F.struct(F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns))
    # Match the type of keys read back from Parquet. A type mismatch in a join would add a shuffle.
    return hashes.cast(FINGERPRINT_TYPE)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_model[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a fixed-size model with its code, so executors do not need the code installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Serialize with cloudpickle, since broadcasts otherwise pickle classes by reference only."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
