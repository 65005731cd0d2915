"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from courseline.sources.folders import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in spark.checkpoint.dir.

    Only a session that runs on one machine may leave it unset and get a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="courseline-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for output with no explicit destination."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Scratch(Folder):
    """A temporary directory for intermediate results. The library deletes no other directories.

    It is deleted when its `with` block exits, or otherwise at application shutdown.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self.create()
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back for reuse across steps.

        This truncates lineage, allows column pruning and gives the join planner accurate sizes.
        """
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Run `Scratch.stage`, keeping the files until shutdown so that lazy results can read them."""
    return Scratch(df.sparkSession).stage(df)
