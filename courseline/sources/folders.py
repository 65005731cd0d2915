"""Directory operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"


class Folder:
    """A directory that Spark reads from or writes to."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(status.getPath().getName() for status in statuses)

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def mark_complete(self) -> None:
        """Write the completion marker. Readers skip directories without it."""
        self._file_system.createNewFile((self / _COMPLETE_MARKER)._hadoop_path)

    def is_complete(self) -> bool:
        return (self / _COMPLETE_MARKER).exists()
