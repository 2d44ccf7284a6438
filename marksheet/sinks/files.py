"""Read and write small marker files on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._path_of(self._path, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_until_exit(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(self.uri)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_of(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path_of(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")
