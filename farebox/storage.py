"""Directory listing and small metadata file I/O on any file system that Spark supports."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def path_of_uri(uri: str) -> str:
    """Decode a percent-encoded URI, as returned by ``DataFrame.inputFiles``, into a path."""
    return unquote(uri)


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, so local disks, HDFS and object stores behave alike."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding hidden ones that start with ``_`` or ``.``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partition_folders(self) -> dict[str, str]:
        """Return the names of the ``<column>=<value>`` subfolders, keyed by unescaped partition value."""
        return {unquote(name.partition("=")[2]): name for name in self.names()}

    def read_text(self) -> str:
        """Read an entire small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create this file atomically; raise ``FileExistsError`` if it already exists."""
        temp_file = HadoopPath(
            self._spark, f"{self._text.rpartition('/')[0]}/_draft_{uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def truncate(self) -> None:
        """Truncate this file to zero bytes."""
        self._files.create(self._path, True).close()

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target`` without overwriting an existing path."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")


class ScratchFolder(HadoopPath):
    """A new folder with a random name. It is the only kind of path that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}{uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make_folder()

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path)

    def remove(self, name: str = "") -> None:
        """Recursively delete the folder, or only the entry ``name`` if given."""
        self._files.delete(HadoopPath(self._spark, f"{self}/{name}")._path, True)
