"""Rank and lag over groups that are too large for a single task.

A plain window sends a whole group to one task. Here the caller splits each group into blocks, with
an expression that is non-decreasing in the sort order. One window runs within each block, and a
second, over one summary row per block, propagates the result across block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ID_BLOCK_BITS = 12


def id_block(id_col: str) -> Column:
    """Return a block expression for rows ordered by id, with 4,096 consecutive ids per block."""
    return F.shiftright(id_col, _ID_BLOCK_BITS)


def compute_block_offsets(
    df: DataFrame, keys: Sequence[str], block_col: str
) -> DataFrame:
    """Count the rows in each block (`block_size`) and before it in its group (`block_offset`)."""
    block_sizes = df.groupBy(*keys, block_col).agg(F.count("*").alias("block_size"))
    running_total = F.sum("block_size").over(
        Window.partitionBy(*keys).orderBy(block_col)
    )
    return block_sizes.withColumn("block_offset", running_total - F.col("block_size"))


def with_rank(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Column, block: Column
) -> DataFrame:
    """Add each row's 1-based rank within its group. Ties share a rank; keys must not be null."""
    blocked = df.withColumn("_block", block)
    offsets = compute_block_offsets(blocked, keys, "_block")
    rank_in_block = F.rank().over(Window.partitionBy(*keys, "_block").orderBy(order_by))
    rank = (F.col("block_offset") + rank_in_block).cast("int")
    return blocked.join(offsets, [*keys, "_block"]).select(
        *df.columns, rank.alias(output_col)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block: Column
) -> DataFrame:
    """Add the preceding row in each group as the struct `previous`. Keys must not be null."""
    other_cols = [name for name in df.columns if name not in {*keys, *order_by}]
    blocked = df.withColumns(
        {"_block": block, "_row": F.struct(*order_by, *other_cols)}
    )
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    boundary_rows = (
        blocked.groupBy(*keys, "_block")
        .agg(F.max("_row").alias("_last"))
        .select(
            *keys, "_block", F.lag("_last").over(cross_block_window).alias("_carried")
        )
    )
    lag_in_block = F.lag("_row").over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return blocked.join(boundary_rows, [*keys, "_block"]).select(
        *df.columns, F.coalesce(lag_in_block, "_carried").alias("previous")
    )
