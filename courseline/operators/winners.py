"""Deduplicate to one row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_max_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row that sorts last by `order_by` in each group, with the columns of `df`.

    Columns outside `order_by` break remaining ties, so the result is deterministic. This is an
    aggregation: each task shuffles one row per group regardless of group size, and it works on
    both streaming and batch DataFrames.
    """
    key_and_sort_cols = {*keys, *df.select(*order_by).columns}
    other_cols = [name for name in df.columns if name not in key_and_sort_cols]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return max_rows.selectExpr(
        *(f"`{name}`" if name in keys else f"_winner.`{name}`" for name in df.columns)
    )
