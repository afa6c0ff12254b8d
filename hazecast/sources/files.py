"""Access to folders and small metadata files on the session's configured file system."""

import json
import os
import uuid
from dataclasses import dataclass
from typing import Any

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a local path or URI to a PyArrow file system and path. Safe to call on executors."""
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    return FileSystem.from_uri(uri)


@dataclass(frozen=True)
class Folder:
    """A path in local, HDFS or object storage. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def has(self, name: str) -> bool:
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder is missing."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def create(self) -> None:
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def create_temporary(self, prefix: str) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system, path = child._locate()
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)

    def publish_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        file_system, target_path = (self / name)._locate()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError((self / name).path)

    def read_json(self, name: str) -> Any:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _locate(self) -> tuple[Any, Any]:
        """Return the Hadoop FileSystem and Path objects, which have no public PySpark wrapper."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
