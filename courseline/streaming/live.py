"""Read tables as streams, and run the jobs that incrementally update a table from them."""

import datetime
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courseline.operators.skew import MAX_BROADCAST_ROWS
from courseline.schemas import TABLE_SCHEMAS
from courseline.sources.scratch import Scratch, new_scratch_path, stage
from courseline.sources.tables import scan_source


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `folder`, recursively, with the schema of `table_name`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def contains_any_date(
    start_col: str, end_col: str, dates: Iterable[datetime.date]
) -> Column:
    """Build a predicate for whether the range [`start_col`, `end_col`] contains any of `dates`.

    Consecutive dates are collapsed into ranges. A long IN list would be pushed down to Parquet only
    as its min and max, so one late row would widen the scan to all the months in between.
    """
    groups = groupby(
        enumerate(sorted(dates)), lambda pair: pair[1].toordinal() - pair[0]
    )
    date_ranges = ([day for _, day in group] for _, group in groups)
    predicates = [
        f"{end_col} >= DATE'{days[0]}' AND {start_col} <= DATE'{days[-1]}'"
        for days in date_ranges
    ]
    return F.expr(" OR ".join(predicates) or "false")


class PeriodLookup:
    """Rows with a period [start, end), staged in start order so that batches can prune by date."""

    def __init__(self, rows: DataFrame, start: Column, end: Column):
        with_bounds = rows.withColumns({"_first": start, "_last": F.date_sub(end, 1)})
        self._rows = stage(with_bounds.orderBy("_first"))

    def holding(self, dates: Iterable[datetime.date]) -> DataFrame:
        """Return the rows whose period contains any of `dates`."""
        return self._rows.filter(contains_any_date("_first", "_last", dates)).drop(
            "_first", "_last"
        )


def prefilter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the stored rows that match the batch's keys, without shuffling them.

    A small batch filters them with a broadcast semi join, on a hash so that null keys match. If the
    batch is too large to broadcast, `stored` is returned unfiltered.
    """
    if batch.count() > MAX_BROADCAST_ROWS:
        return stored
    key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
    return stored.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def id_bucket(id_col: str, range_size: int) -> Column:
    """Bucket ids into ranges of `range_size` consecutive values, wrapping after 4,096 buckets."""
    return F.expr(f"pmod({id_col} DIV {range_size}, 4096)")


def week_index(timestamp_expr: str) -> Column:
    """Return the week number of a local timestamp, counted from Monday, 1969-12-29."""
    return F.expr(f"floor((unix_date(date({timestamp_expr})) + 3) / 7)")


@dataclass(frozen=True)
class LiveTable:
    """A streaming job: its input stream, micro-batch handler and output table reader.

    The checkpoint is stored under `location`, so a restarted job resumes where it stopped.
    """

    stream: DataFrame
    store_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    location: str

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional Spark trigger, such as `processingTime="1 minute"`."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.store_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.location}/progress")

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


def _write_deliveries(rows: DataFrame, num_deliveries: int, path: str) -> None:
    """Write each row to a random delivery partition, using concurrent writers to avoid a sort."""
    conf = rows.sparkSession.conf
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_max_writers = conf.get(max_writers_key)
    conf.set(max_writers_key, num_deliveries + 1)
    try:
        with_delivery = rows.withColumn(
            "delivery", F.floor(F.rand(seed=0) * num_deliveries)
        )
        with_delivery.write.option("compression", "zstd").partitionBy(
            "delivery"
        ).parquet(path)
    finally:
        conf.set(max_writers_key, original_max_writers)


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: list[str],
    job: Callable[..., LiveTable],
    num_deliveries: int = 3,
) -> DataFrame:
    """Replay whole tables through `job(*streams, location=...)` and return its output table.

    Every row is delivered once, unchanged, in a randomly chosen delivery, so most rows arrive late.
    The job is stopped after each delivery and resumes from its checkpoint.
    """
    with Scratch(spark) as scratch:
        for name in table_names:
            staging_dir = scratch / f"waiting/{name}"
            _write_deliveries(
                scan_source(spark, data_dir, name), num_deliveries, staging_dir.path
            )
        landing_dirs = {
            name: (scratch / f"landed/{name}").create() for name in table_names
        }
        streams = (
            stream_table(spark, folder.path, name)
            for name, folder in landing_dirs.items()
        )
        live_table = job(*streams, location=new_scratch_path(spark, "live"))
        for delivery in range(num_deliveries):
            for name, folder in landing_dirs.items():
                delivery_dir = scratch / f"waiting/{name}/delivery={delivery}"
                if delivery_dir.exists():
                    delivery_dir.move_to(folder / str(delivery))
            live_table.catch_up()
    return live_table.read()
