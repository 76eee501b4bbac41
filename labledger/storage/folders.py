"""Basic file operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on HDFS, an object store or a local disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self.spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        )

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode("utf-8"))

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._entry(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not exist."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(self._entry(name), target):
            raise OSError(
                f"cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")


class OwnedFolder(HadoopFolder):
    """A new, uniquely named folder under ``parent``. Only this folder type supports deletion."""

    def __init__(self, parent: HadoopFolder, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent.path_of(self.name))
        self._fs.mkdirs(self._location)

    def remove(self) -> None:
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._location)
