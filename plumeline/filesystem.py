"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work wherever Spark can read and write.
"""

from pyspark.sql import SparkSession


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def matches_any(self) -> bool:
        """Return whether the path matches anything when treated as a glob, as in Spark's readers."""
        return bool(self._files.globStatus(self._hadoop_path))

    def absolute(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._hadoop_path).getModificationTime()

    def make_folder(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._hadoop_path, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.cancelDeleteOnExit(self._hadoop_path)
        self._files.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)
