"""Range joins and merges over half-open date periods, [start, end)."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseline.operators.skew import with_salts

# A calendar block has 2^4 days, so an eight-week course overlaps four or five blocks.
_BLOCK_BITS = 4

# Block ids wrap after about three years, which caps the number of blocks a period explodes into.
_BLOCK_CYCLE = 64


def _calendar_block(date: Column) -> Column:
    return F.shiftright(F.unix_date(date), _BLOCK_BITS)


def join_within_periods(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    start: Column,
    end: Column,
    date: str = "date",
    how: Literal["inner", "left"] = "inner",
    salt_like: DataFrame | None = None,
) -> DataFrame:
    """Range-join each row to the periods that share its key and contain its date.

    Each period is exploded into the calendar blocks it overlaps, and the block is added to the join
    key. A row is thus compared only with nearby periods instead of its key's full history, and a
    hot key is spread over many tasks. Empty, reversed and open-ended periods match nothing.

    This is enough for rows already aggregated by day. Raw rows can still skew a single block, so
    for those pass `salt_like`: the rows themselves, or a superset that is cheaper to count. Its
    hottest blocks are then salted.
    """
    df, period_blocks, join_keys = prepare_block_join(
        df, periods, on, start, end, date, salt_like
    )
    return join_blocks(df, period_blocks, join_keys, start, end, date, how).drop(
        "_block", "_salt"
    )


def prepare_block_join(
    df: DataFrame,
    periods: DataFrame,
    on: Sequence[str],
    start: Column,
    end: Column,
    date: str = "date",
    salt_like: DataFrame | None = None,
    together: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides and the join keys of `join_within_periods`, without joining them.

    This lets a caller share one shuffle between an aggregation and the join. Rows of a key that
    are equal in the `together` columns get the same salt.
    """
    join_keys = [*on, "_block"]
    first_block = _calendar_block(start)
    last_block = _calendar_block(F.date_sub(end, 1))
    blocks = F.sequence(
        first_block, F.least(last_block, first_block + (_BLOCK_CYCLE - 1))
    )
    period_blocks = (
        periods.filter(start < end)
        .withColumn("_block", F.explode(blocks))
        .withColumn("_block", F.pmod("_block", _BLOCK_CYCLE))
    )
    date_block = F.pmod(_calendar_block(F.col(date)), _BLOCK_CYCLE)
    df = df.withColumn("_block", date_block)
    if salt_like is not None:
        reference_df = salt_like.withColumn("_block", date_block)
        df, period_blocks = with_salts(
            df, period_blocks, join_keys, reference_df, together=together
        )
        join_keys.append("_salt")
    return df, period_blocks, join_keys


def join_blocks(
    df: DataFrame,
    period_blocks: DataFrame,
    join_keys: Sequence[str],
    start: Column,
    end: Column,
    date: str = "date",
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Join the two sides from `prepare_block_join`, keeping the key columns of `df`."""
    date_col = F.col(date)
    period_keys = {key: f"_period_{key}" for key in join_keys}
    key_conditions = [
        F.expr(f"{key} = {period_key}") for key, period_key in period_keys.items()
    ]
    join_conditions = [*key_conditions, date_col >= start, date_col < end]
    joined = df.join(
        period_blocks.withColumnsRenamed(period_keys), join_conditions, how
    )
    return joined.drop(*period_keys.values())


def merge_periods(
    periods: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping or adjacent periods (columns `start` and `end`) for each key.

    The `sum_cols` columns are summed over each merged span. Periods are pre-aggregated by start
    date, so each window partition has at most one row per calendar day.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    periods_by_start = (
        periods.filter(F.col("start") < F.col("end"))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *sums)
    )
    return (
        with_span_id(periods_by_start, keys, F.col("start"), F.col("end"))
        .groupBy(*keys, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *sums)
        .drop("span")
    )


def with_span_id(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add `span`, a gaps-and-islands id that increments when `start` exceeds every earlier `end`.

    All rows of a key go to a single task, so aggregate them to calendar intervals first.
    """
    window = Window.partitionBy(*keys).orderBy(start)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.when(start <= max_previous_end, 0).otherwise(1)
    return (
        df.withColumn("_opens_span", is_new_span)
        .withColumn("span", F.sum("_opens_span").over(window))
        .drop("_opens_span")
    )


def get_latest_as_of(
    probes: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """As-of join each distinct key and `date` in `probes` to the latest `history` row.

    The latest row on or before that date is returned in the struct column `latest`, which is null
    if there is none. `history` must be unique by key and `date`, which limits each window partition
    to two rows per calendar day.
    """
    history_rows = history.select(
        *keys, "date", F.struct(*history.columns).alias("latest")
    )
    probe_rows = (
        probes.select(*keys, "date").distinct().withColumn("_is_probe", F.lit(True))
    )
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy("date", F.asc_nulls_first("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        history_rows.unionByName(probe_rows, allowMissingColumns=True)
        .withColumn("latest", F.last("latest", ignorenulls=True).over(as_of_window))
        .filter("_is_probe")
        .drop("_is_probe")
    )
