"""An upsert sink on plain Parquet."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseline.operators.winners import get_max_row_per_group
from courseline.sources.folders import Folder

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class KeyedTable:
    """A merge-on-read table with one row per key. Each micro-batch appends a folder of changes.

    `partition` is a low-cardinality expression over the keys, such as their week. A batch writes
    only the partitions that it changes, and can read only those that it needs. Reads take the latest
    change per key; to keep them cheap, a partition is compacted into a snapshot every
    `snapshot_every` changes. A folder is visible only once it is committed, so interrupted and
    replayed batches are safe. `cluster_by` is a subset of the keys whose groups are small enough
    for one task to read; similar rows are then shuffled together and compress better.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 100,
        partition: Column | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self._folder = Folder(spark, path)
        self._columns = schema.names
        self._stored_schema = (
            StructType([*schema]).add("_batch", "long").add("_present", "boolean")
        )
        self._keys = list(keys)
        self._cluster_by = cluster_by
        self._snapshot_every = snapshot_every
        self._is_partitioned = partition is not None
        self._partition = (
            partition.cast("string") if self._is_partitioned else F.lit("all")
        )
        # Committed folders are immutable, so their listings are cached.
        self._contents: dict[str, dict[str, str]] = {}

    def read(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current rows, or those prior to batch `before`, optionally only `partitions`."""
        return self._resolve(self.changes(before, partitions)).select(*self._columns)

    def changes(
        self, before: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Scan the unmerged change log, including `_batch` and `_present`, without a shuffle."""
        live_paths = self._live_paths(before)
        selected_partitions = live_paths if partitions is None else partitions
        return self._scan(
            [path for name in selected_partitions for path in live_paths[name]]
        )

    def stored_by(self, batch_id: int, partitions: Collection[str]) -> DataFrame:
        """Return the rows that a batch upserted into the given partitions."""
        changes = self.changes(batch_id + 1, partitions)
        return changes.filter(f"_batch = {batch_id} AND _present").select(
            *self._columns
        )

    def partitions(self) -> list[str]:
        """Return the names of the stored partitions."""
        return list(self._live_paths(None))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        return [name for (name,) in df.select(self._partition).distinct().collect()]

    def upsert(
        self,
        df: DataFrame,
        batch_id: int,
        present: Column | None = None,
        gathered: bool = False,
    ) -> list[str]:
        """Upsert a batch with one row per key, and return the changed partitions.

        Keys for which `present` is false or null are deleted. Set `gathered` to skip the shuffle
        when `df` is already clustered so that each task writes to few partitions.
        """
        is_present = (
            F.lit(True) if present is None else F.coalesce(present, F.lit(False))
        )
        changes = df.select(
            *self._columns,
            F.expr(f"{batch_id}L AS _batch"),
            is_present.alias("_present"),
        )
        folder = self._folder / f"{batch_id:012d}-{uuid.uuid4().hex}"
        self._write(changes, folder / _CHANGES, gathered)
        changed_partitions = _list_partitions(folder / _CHANGES)
        previous_paths = self._live_paths(batch_id)
        if to_compact := [
            name
            for name in changed_partitions
            if len(previous_paths[name]) >= self._snapshot_every
        ]:
            paths = [f"{folder.path}/{_CHANGES}/part={name}" for name in to_compact]
            paths += [path for name in to_compact for path in previous_paths[name]]
            self._write(self._resolve(self._scan(paths)), folder / _SNAPSHOT)
            # A partition whose keys were all deleted gets an empty snapshot.
            for name in to_compact:
                (folder / f"{_SNAPSHOT}/part={name}").create()
        folder.mark_complete()
        return changed_partitions

    def superseded_paths(self) -> list[str]:
        """Return the folders that no read or replay needs, which a retention policy can delete."""
        names = self._folder.names()
        latest_batch_id = max(map(_parse_batch_id, names), default=0)
        live_paths = self._live_paths(before=latest_batch_id).values()
        referenced = {path.split("/")[-3] for paths in live_paths for path in paths}
        superseded = (
            name
            for name in names
            if _parse_batch_id(name) < latest_batch_id and name not in referenced
        )
        return [f"{self._folder.path}/{name}" for name in superseded]

    def _live_paths(self, before: int | None) -> dict[str, list[str]]:
        """List each partition's latest snapshot and later changes, deduplicating replayed batches."""
        committed_folders = {
            _parse_batch_id(name): name
            for name in self._folder.names()
            if (before is None or _parse_batch_id(name) < before)
            and (name in self._contents or (self._folder / name).is_complete())
        }
        live_paths = defaultdict(list)
        for name in committed_folders.values():
            if name not in self._contents:
                self._contents[name] = {
                    partition: kind
                    for kind in (_CHANGES, _SNAPSHOT)
                    for partition in _list_partitions(self._folder / f"{name}/{kind}")
                }
            for partition, kind in self._contents[name].items():
                if kind == _SNAPSHOT:
                    live_paths[partition].clear()
                live_paths[partition].append(
                    f"{self._folder.path}/{name}/{kind}/part={partition}"
                )
        return live_paths

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self._folder.spark.read.schema(self._stored_schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _resolve(self, changes: DataFrame) -> DataFrame:
        if self._cluster_by:
            changes = changes.repartition(*self._cluster_by)
        return get_max_row_per_group(changes, self._keys, ["_batch"]).filter("_present")

    def _write(self, df: DataFrame, folder: Folder, gathered: bool = False) -> None:
        df = df.withColumn("part", self._partition)
        if self._is_partitioned and not gathered:
            df = df.hint("rebalance", "part")
        df.write.option("compression", "zstd").partitionBy("part").parquet(folder.path)


def _parse_batch_id(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _list_partitions(folder: Folder) -> list[str]:
    return [
        name.removeprefix("part=")
        for name in folder.names()
        if name.startswith("part=")
    ]
