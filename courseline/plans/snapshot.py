"""Extract the source tables into a staging directory and profile the staged data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.operators.spreading import compute_task_count
from courseline.schemas import SOURCE_SCHEMAS
from courseline.sources.tables import Source, table_path

# Types of the ID and time columns, whose values are shared by all readings of one measurement.
_SHUFFLE_KEY_TYPES = ("bigint", "date", "timestamp_ntz")


def take_snapshot(source: Source, staging_dir: str) -> None:
    """Copy the five source tables unchanged into a new data directory.

    All schemas are validated before anything is written. Any job can then read the directory.
    """
    tables = {name: source.table(name) for name in SOURCE_SCHEMAS}
    for name, df in tables.items():
        df.write.parquet(table_path(staging_dir, name))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return exact null and distinct counts per column, with the table's row and duplicate counts.

    Duplicates are rare, so rows are shuffled before aggregation. Rows from the same event go to one
    partition, which emits their shared values only once. Both shuffles are sized by the cell count.
    """
    columns = df.columns
    column_index = F.col("_place")
    shuffle_keys = [
        column for column, dtype in df.dtypes if dtype in _SHUFFLE_KEY_TYPES
    ] or columns
    num_partitions = compute_task_count(df.sparkSession, df.count() * len(columns))
    sum_exprs = [
        F.sum(count_col).alias(count_col) for count_col in ("_copies", "_repeats")
    ]
    value_counts = (
        df.withColumn("_task", F.pmod(F.hash(*shuffle_keys), F.lit(num_partitions)))
        .repartitionById(num_partitions, "_task")
        .groupBy("_task", *columns)
        .agg(F.expr("count(*) AS _copies"), F.expr("count(*) - 1 AS _repeats"))
        .withColumn("_place", F.explode(F.lit(list(range(len(columns))))))
        .withColumns(
            {
                column: F.when(column_index == i, F.col(column))
                for i, column in enumerate(columns)
            }
        )
        .groupBy("_task", column_index, *columns)
        .agg(*sum_exprs)
        .drop("_task")
        .repartition(num_partitions, column_index, *columns)
        .groupBy(column_index, *columns)
        .agg(*sum_exprs)
    )

    def sum_if(count_col: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            sum_if("_copies", column_index == 0).alias("row_count"),
            sum_if("_copies", (column_index == i) & F.isnull(column)).alias(
                "null_count"
            ),
            F.count(column).alias("distinct_count"),
            sum_if("_repeats", column_index == 0).alias("repeated_rows"),
        )
        for i, column in enumerate(columns)
    ]
    return value_counts.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def profile_sources(source: Source) -> DataFrame:
    """Run `profile_table` on all five source tables and union the results."""
    profiles = (profile_table(source.table(name), name) for name in SOURCE_SCHEMAS)
    return reduce(DataFrame.unionByName, profiles)
