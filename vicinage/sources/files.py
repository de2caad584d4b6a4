"""File operations that the DataFrame API lacks, on any Hadoop file system that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A local or remote directory. Its methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._as_path(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._as_path(self / name))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._as_path(self / name))

    def names_in(self, name: str) -> list[str]:
        """List the entries of a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._as_path(self / name))
        ]

    def size_of(self, name: str) -> int:
        return self._system.getContentSummary(self._as_path(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._as_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._system.create(self._as_path(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target = self._as_path(self / new_name)
        if self._system.exists(target) or not self._system.rename(
            self._as_path(self / name), target
        ):
            raise FileExistsError(self / new_name)

    def remove(self, name: str) -> None:
        self._system.delete(self._as_path(self / name), True)
