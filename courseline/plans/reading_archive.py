"""Archive old entries and measurements from the live tables, unless a class still needs them."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courseline.functions.dates import RunDate, parse_run_date
from courseline.operators.enrolments import (
    select_class_details,
    get_registered_enrolments,
)
from courseline.operators.readings import baseline_period
from courseline.operators.skew import salted_join
from courseline.schemas import TABLE_SCHEMAS
from courseline.sources.scratch import Scratch
from courseline.sources.tables import Source
from courseline.sources.warehouse import Warehouse

# The tables to archive, mapped to their client ID columns.
_CLIENT_COLUMNS = {"client_entries": "client_id", "measurements": "member_id"}


class ReadingStore:
    """Live and archive tables for entries and measurements, each partitioned by month.

    Duplicate rows are allowed, so row equality cannot show whether a row has been archived. Each
    archived row therefore records its source file in `moved_from`. If a job fails before replacing
    that file, the next run detects those rows and does not archive them again.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self.live, self.archived = {}, {}
        for name, client_col in _CLIENT_COLUMNS.items():
            sort_cols = ("month_start", "date", client_col)
            live_schema = StructType([*TABLE_SCHEMAS[name]]).add("month_start", "date")
            archive_schema = StructType([*live_schema]).add("moved_from", "string")
            self.live[name] = warehouse.table(
                name, live_schema, "Rows in use", sort_cols, "zstd"
            )
            self.archived[name] = warehouse.table(
                f"{name}_archive", archive_schema, "Moved rows", sort_cols, "zstd"
            )

    def load(self, source: Source) -> None:
        """Append all readings from a source to the live tables."""
        for name, table in self.live.items():
            table.append(
                source.table(name).withColumn("month_start", F.trunc("date", "month"))
            )

    def archive(self, classes: DataFrame, orders: DataFrame, cutoff: RunDate) -> None:
        """Archive rows dated before `cutoff` that no daily run on or after that date can need."""
        cutoff = parse_run_date(cutoff)
        with Scratch(self._spark) as scratch:
            retention_holds = scratch.stage(held_from(classes, orders, cutoff))
            for name in _CLIENT_COLUMNS:
                self._move(name, retention_holds, cutoff, scratch)

    def summary(self) -> DataFrame:
        """Count rows and distinct clients per table, storage tier (live or archive) and month."""
        dfs = (
            table.read().select(
                F.lit(name), F.lit(tier), "month_start", _CLIENT_COLUMNS[name]
            )
            for tier, tables in (("live", self.live), ("archive", self.archived))
            for name, table in tables.items()
        )
        return (
            reduce(DataFrame.union, dfs)
            .toDF("table_name", "place", "month_start", "client_id")
            .groupBy("table_name", "place", "month_start")
            .agg(
                F.expr("count(*) AS row_count"),
                F.expr("count(DISTINCT client_id) AS client_count"),
            )
        )

    def _move(
        self,
        name: str,
        retention_holds: DataFrame,
        cutoff: datetime.date,
        scratch: Scratch,
    ) -> None:
        live_table = self.live[name]
        archive_table = self.archived[name]
        client_col = _CLIENT_COLUMNS[name]
        should_archive = (
            F.col("date") < F.least(F.lit(cutoff), "held_from")
        ).eqNullSafe(True)
        candidates = live_table.read().filter(F.col("month_start") < cutoff)
        candidates = candidates.withColumn(
            "moved_from", F.substring_index(F.input_file_name(), "/", -1)
        )
        retention_holds = retention_holds.withColumnRenamed("client_id", client_col)

        # Check only the earliest row per client and month: if any row is eligible, that one is.
        earliest_dates = candidates.groupBy(client_col, "month_start").agg(
            F.min("date").alias("date")
        )
        eligible_months = (
            earliest_dates.join(retention_holds, client_col, "left")
            .filter(should_archive)
            .select("month_start")
            .distinct()
        )
        months = [str(month) for (month,) in eligible_months.collect()]
        if not months:
            return
        partition_rows = candidates.filter(
            F.col("month_start").cast("string").isin(months)
        )
        flagged = salted_join(partition_rows, retention_holds, [client_col], "left")
        flagged = scratch.stage(
            flagged.select(*archive_table.schema.names, should_archive.alias("moves"))
        )
        to_archive = flagged.filter("moves").drop("moves")
        archive_table.append(
            _find_unarchived_rows(to_archive, archive_table.read(months))
        )
        if _find_unarchived_rows(to_archive, archive_table.read(months)).take(1):
            raise RuntimeError(
                f"the archive lacks rows of {name}; the live table is left as it is"
            )
        live_table.replace_partitions(flagged.filter("NOT moves"), months)


def _find_unarchived_rows(to_archive: DataFrame, archived: DataFrame) -> DataFrame:
    """Return `to_archive.exceptAll(archived)`, comparing rows only if checksums are inconclusive.

    Checksums suffice if the archive has no rows from these source files, or matches every file.
    """
    checksums = _compute_file_checksums(to_archive, "wanted").join(
        _compute_file_checksums(archived, "found"), "moved_from", "left"
    )
    none_archived, all_archived = checksums.selectExpr(
        "count(found) = 0", "every(wanted <=> found)"
    ).first()
    if none_archived:
        return to_archive
    return to_archive.limit(0) if all_archived else to_archive.exceptAll(archived)


def _compute_file_checksums(df: DataFrame, output_col: str) -> DataFrame:
    """Return the row count and sum of row hashes per source file, in the struct `output_col`."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    checksum = F.struct(F.count("*").alias("rows"), F.sum(row_hash).alias("hashes"))
    return df.groupBy("moved_from").agg(checksum.alias(output_col))


def held_from(
    classes: DataFrame, orders: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Return each client's earliest loggable date in classes that do not end before `cutoff`."""
    open_classes = select_class_details(classes).filter(
        F.isnull("finished_at") | (F.col("finished_at") >= cutoff)
    )
    baseline_start, _ = baseline_period()
    return (
        get_registered_enrolments(orders)
        .join(open_classes, "class_id")
        .groupBy("client_id")
        .agg(F.min(baseline_start).alias("held_from"))
    )
