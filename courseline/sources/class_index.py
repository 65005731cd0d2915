"""Index that maps class IDs to the finish-date partitions of a warehouse table."""

import hashlib
import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.sources.warehouse import PARTITION_COLUMN, WarehouseTable, finish_dates

_INDEX_SCHEMA = f"class_id long, {PARTITION_COLUMN} string, version string"
_PARTITION_FILE_PATTERN = re.compile(rf"/{PARTITION_COLUMN}=([^/]+)/([^/]+)$")


class ClassIndex:
    """A sidecar index of (class, partition) pairs for locating a class without a full table scan.

    Writers do not need to maintain it. Each partition is versioned by a hash of its file names
    and reindexed when that hash changes.
    """

    def __init__(self, table: WarehouseTable):
        self._table = table
        self._path = (table.folder / "_index/classes").create().path

    def finish_dates(self, classes: DataFrame) -> list[str]:
        """Return the partitions that contain, or once contained, any of the given class IDs."""
        self.catch_up()
        return finish_dates(self._read().join(classes, "class_id", "left_semi"))

    def catch_up(self) -> None:
        """Index the class IDs of partitions added or changed since the last refresh."""
        indexed = {
            version
            for (version,) in self._read().select("version").distinct().collect()
        }
        stale = {
            day: version
            for day, version in self._versions().items()
            if version not in indexed
        }
        if not stale:
            return
        version_map = F.map_from_arrays(F.lit(list(stale)), F.lit(list(stale.values())))
        classes = self._table.read(stale).select(
            F.col("class_id").cast("long"), F.col(PARTITION_COLUMN).cast("string")
        )
        index_df = classes.distinct().withColumn(
            "version", version_map[F.col(PARTITION_COLUMN)]
        )
        # Keep each version in a single file so an interrupted write cannot index it partially.
        index_df.repartition("version").write.parquet(self._path, mode="append")

    def _read(self) -> DataFrame:
        return self._table.spark.read.schema(_INDEX_SCHEMA).parquet(self._path)

    def _versions(self) -> dict[str, str]:
        files = defaultdict(list)
        for path in sorted(self._table.files()):
            day, file_name = _PARTITION_FILE_PATTERN.search(path).groups()
            files[day].append(file_name)
        return {
            day: hashlib.sha256(f"{day}{files[day]}".encode()).hexdigest()
            for day in files
        }
