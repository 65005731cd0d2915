"""Parquet-backed warehouse catalog tables, partitioned by class finish date.

Each daily run maps to one partition, so a load compares and writes only that partition.
"""

import hashlib
import uuid
from collections.abc import Collection, Sequence
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseline import schemas
from courseline.operators.spreading import (
    deduplicate_and_range_partition,
    compute_task_count,
    compute_task_count_for_frames,
)
from courseline.sources.folders import Folder

PARTITION_COLUMN = "finished_at"

# Sort files so that lookups can use Parquet statistics to skip other classes and clients.
_FILE_SORT_ORDER = (PARTITION_COLUMN, "class_id", "client_id", "key", "date")

# Table properties: a hash of the table location, and the latest rewrite registered in the catalog.
_FOLDER_PROPERTY = "courseline.folder"
_PENDING_REWRITE_PROPERTY = "courseline.announced_rewrite"

# Finish dates as YYYY-MM-DD. None represents rejected rows whose class has no finish date.
FinishDates = Collection[str | None]


class AppendTarget(Protocol):
    """A table that supports idempotent, deduplicated appends."""

    spark: SparkSession

    def append_new(self, df: DataFrame, dates: FinishDates | None = None) -> None:
        """Append rows not already in the table; `dates` are their finish dates, if known."""


def finish_dates(df: DataFrame) -> list[str | None]:
    """Collect the distinct partition values in `df`. There is at most one per calendar day."""
    dates_df = (
        df.select(PARTITION_COLUMN).distinct().selectExpr(f"string({PARTITION_COLUMN})")
    )
    return [date for (date,) in dates_df.collect()]


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, schema: StructType
) -> DataFrame:
    """Return rows of `df` absent from `existing_df`, using an anti join on all `schema` columns."""
    join_condition = " AND ".join(
        f"new.{field.name} {'<=>' if field.nullable else '='} stored.{field.name}"
        for field in schema
    )
    incoming_df = df.selectExpr(*schema.names).alias("new")
    return incoming_df.join(
        existing_df.alias("stored"), F.expr(join_condition), "left_anti"
    )


def _quote_sql_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _hash_path(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:12]


class WarehouseTable:
    """An external table with immutable data files, created on first use.

    New rows are appended. Updates rewrite the affected partitions under `_rewrites` and change
    their locations in the catalog, so always read the table by name rather than by path.
    Concurrent writers are not supported. `file_order[0]` is the date partition column.
    """

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: StructType,
        comment: str,
        file_order: Sequence[str] = _FILE_SORT_ORDER,
        compression: str | None = None,
    ):
        self.spark = folder.spark
        self.name = name
        self.schema = schema
        self.folder = folder
        self._file_order = file_order
        self._dated_by = file_order[0]
        self._write_options = {"compression": compression} if compression else {}
        self._rewrites = folder / "_rewrites"
        self._create_if_missing(comment)
        if folder.names():
            self._catch_up_with_files()

    def read(self, dates: FinishDates | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given partition dates."""
        df = self.spark.table(self.name).selectExpr(*self.schema.names)
        if dates is None:
            return df
        sql_type = self.schema[self._dated_by].dataType.simpleString()
        in_list = (
            ", ".join(
                f"{sql_type}({_quote_sql_literal(date)})" for date in dates if date
            )
            or "NULL"
        )
        null_clause = f" OR {self._dated_by} IS NULL" if None in dates else ""
        return df.filter(f"{self._dated_by} IN ({in_list}){null_clause}")

    def files(self) -> list[str]:
        """List the paths of the current data files without reading them."""
        return self.spark.table(self.name).inputFiles()

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure that they are new."""
        self._insert(self._by_date(df))

    def append_new(
        self,
        df: DataFrame,
        dates: FinishDates | None = None,
        among: Column | str = "true",
    ) -> None:
        """Append distinct rows not already in the table; `dates` are their finish dates, if known.

        This makes loads idempotent and safe to restart after a failure at any point. `among` is a
        predicate that all incoming rows must satisfy; it limits which existing rows are compared.
        """
        df = df.selectExpr(*self.schema.names)
        existing_df = None
        num_tasks = None
        row_counts = {}
        if dates is None:
            row_counts = dict(
                df.groupBy(F.col(self._dated_by).cast("string")).count().collect()
            )
            dates = list(row_counts)
        if None in dates or not self._known_dates().isdisjoint(dates):
            existing_df = self.read(dates).filter(among)
        if row_counts:
            existing_count = 0 if existing_df is None else existing_df.count()
            num_tasks = compute_task_count(
                self.spark, sum(row_counts.values()) + existing_count
            )
        if dates:
            self._insert(
                deduplicate_and_range_partition(
                    df, self._file_order, num_tasks, without=existing_df
                )
            )

    def replace_partitions(
        self, df: DataFrame, dates: Collection[str], distinct: bool = False
    ) -> None:
        """Replace the partitions for `dates` with `df`, which may be derived from this table.

        The completion marker commits the rewrite. If the job fails before the commit, the table is
        unchanged; if it fails after, the catalog update is finished when the table is next opened.
        Set `distinct` to deduplicate the rows.
        """
        if not dates:
            return
        df = df.selectExpr(*self.schema.names)
        if distinct:
            df = deduplicate_and_range_partition(
                df, self._file_order, compute_task_count_for_frames(self.read(dates))
            )
        else:
            df = self._by_date(df)
        rewrite_id = max(map(int, self._rewrites.names()), default=0) + 1
        rewrite_dir = self._rewrites / f"{rewrite_id:08d}"
        writer = self._arranged(df).write.options(**self._write_options)
        writer.partitionBy(self._dated_by).parquet(rewrite_dir.path)
        for empty_date in set(dates) - set(self._partition_paths(rewrite_dir)):
            (rewrite_dir / f"{self._dated_by}={empty_date}").create()
        rewrite_dir.mark_complete()
        self._announce_rewrites(after=self._property(_PENDING_REWRITE_PROPERTY))

    def superseded_paths(self) -> list[str]:
        """List partition directories superseded by rewrites, for cleanup by a retention policy."""
        folders = [self.folder, *self._complete_rewrites().values()]
        all_paths = {
            path
            for folder in folders
            for path in self._partition_paths(folder).values()
        }
        return sorted(all_paths - set(self._partition_paths(*folders).values()))

    def _create_if_missing(self, comment: str) -> None:
        location = self.folder.create().uri
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}"
            f" COMMENT {_quote_sql_literal(field.metadata.get('comment', ''))}"
            for field in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet"
            f" PARTITIONED BY ({self._dated_by}) COMMENT {_quote_sql_literal(comment)}"
            f" LOCATION {_quote_sql_literal(location)} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{_hash_path(location)}')"
        )
        if self._property(_FOLDER_PROPERTY) not in ("", _hash_path(location)):
            raise ValueError(
                f"table {self.name} already exists in a folder other than {location}"
            )

    def _property(self, key: str) -> str:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            key, ""
        )

    def _known_dates(self) -> set[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {name.partition("=")[2] for (name,) in partitions}

    def _catch_up_with_files(self) -> None:
        """Register partitions and rewrites written via another catalog or by an interrupted job."""
        self.spark.catalog.refreshTable(self.name)
        if self._known_dates() >= self._partition_paths(self.folder).keys():
            self._announce_rewrites(after=self._property(_PENDING_REWRITE_PROPERTY))
        else:
            # Some catalogs reset partition locations during recovery, so reapply all rewrites.
            self.spark.catalog.recoverPartitions(self.name)
            self._announce_rewrites(after="")

    def _announce_rewrites(self, after: str) -> None:
        """Update catalog partition locations for committed rewrites with IDs above `after`."""
        rewrites = self._complete_rewrites(after)
        if not rewrites:
            return
        paths = self._partition_paths(*rewrites.values())
        locations = {
            self._partition(day): f"LOCATION {_quote_sql_literal(path)}"
            for day, path in paths.items()
        }
        partitions_ddl = " ".join(
            f"{spec} {location}" for spec, location in locations.items()
        )
        for alter_clause in (
            f"ADD IF NOT EXISTS {partitions_ddl}",
            *(f"{spec} SET {location}" for spec, location in locations.items()),
            f"SET TBLPROPERTIES ('{_PENDING_REWRITE_PROPERTY}' = {_quote_sql_literal(max(rewrites))})",
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {alter_clause}")

    def _complete_rewrites(self, after: str = "") -> dict[str, Folder]:
        """Return committed rewrites with IDs above `after`, keyed by ID, oldest first."""
        rewrites = {
            name: self._rewrites / name
            for name in self._rewrites.names()
            if name > after
        }
        return {
            name: folder for name, folder in rewrites.items() if folder.is_complete()
        }

    def _partition(self, date: str) -> str:
        return f"PARTITION ({self._dated_by} = {_quote_sql_literal(date)})"

    def _partition_paths(self, *folders: Folder) -> dict[str, str]:
        """Map each partition date to its path. Later entries in `folders` take precedence."""
        prefix, paths = f"{self._dated_by}=", {}
        for folder in folders:
            root, names = folder.uri, (
                name for name in folder.names() if name.startswith(prefix)
            )
            paths |= {name.removeprefix(prefix): f"{root}/{name}" for name in names}
        return paths

    def _by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date so small partitions produce one file and AQE splits large ones."""
        return df.selectExpr(*self.schema.names).hint("rebalance", self._dated_by)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._file_order)

    def _insert(self, df: DataFrame) -> None:
        # Hadoop commits everything in the attempt's working directory. A unique attempt ID keeps
        # this write from committing orphaned files left by a killed job.
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{uuid.uuid4().int % 2**31}'"
        )
        options = "".join(
            f", '{key}' = {_quote_sql_literal(v)}"
            for key, v in self._write_options.items()
        )
        df.sparkSession.sql(
            f"INSERT INTO {self.name} WITH ({attempt_option}{options}) BY NAME SELECT * FROM {{rows}}",
            rows=self._arranged(df),
        )
        # Micro-batches write through their own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """The class log, rejects and weekly results tables, stored under a common location.

    If `database` is set, tables are named DATABASE.class_logs and so on. Otherwise their names are
    suffixed with a hash of the location, so that multiple warehouses can share a session.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location)
        self._database = database

    @cached_property
    def log(self) -> WarehouseTable:
        return self.table("class_logs", schemas.CLASS_LOGS, schemas.LOG_COMMENT)

    @cached_property
    def rejects(self) -> WarehouseTable:
        return self.table(
            "class_log_rejects", schemas.LOG_REJECTS, schemas.REJECTS_COMMENT
        )

    @cached_property
    def results(self) -> WarehouseTable:
        return self.table(
            "weekly_results", schemas.WEEKLY_RESULTS, schemas.RESULTS_COMMENT
        )

    @cached_property
    def withdrawn(self) -> WarehouseTable:
        return self.table(
            "class_log_archive", schemas.WITHDRAWN_LOGS, schemas.WITHDRAWN_COMMENT
        )

    def table(
        self,
        table_name: str,
        schema: StructType,
        comment: str,
        file_order: Sequence[str] = _FILE_SORT_ORDER,
        compression: str | None = None,
    ) -> WarehouseTable:
        """Open a table in this warehouse, creating it if it does not exist."""
        if self._database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self._database}`")
            name = f"`{self._database}`.{table_name}"
        else:
            name = f"{table_name}_{_hash_path(self._folder.uri)}"
        return WarehouseTable(
            self._folder / table_name, name, schema, comment, file_order, compression
        )
