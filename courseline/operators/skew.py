"""Join a large table with skewed keys to a lookup table.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which
is not the case for a lookup just aggregated on the join key. These joins salt the hot keys instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any key outside the top 1,000 holds less than 0.1% of the rows and needs no salting.
MAX_SALTED_KEYS = 1_000
MAX_SALTS = 4_096
ROWS_PER_SALT = 10_000
MAX_BROADCAST_ROWS = 50_000


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    may_broadcast: bool = True,
) -> DataFrame:
    """Run `df.join(lookup, join_keys, how)` with hot keys salted (inner, left, semi or anti only).

    Disable `may_broadcast` if a side was exploded: Spark estimates it at its pre-explode size.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted: it would repeat unmatched lookup rows"
        )
    salted_df, salted_lookup = with_salts(df, lookup, join_keys, df, rows_per_salt)
    salted_lookup = salted_lookup if may_broadcast else salted_lookup.hint("merge")
    return salted_df.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Count the staged `lookup` and broadcast it if small enough; otherwise use `salted_join`."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, how)


def with_salts(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    reference_df: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
    together: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` column to both sides of a join, for use as an extra join key.

    One pass over the key columns of `reference_df` finds the hot keys. Their rows are salted by a
    hash of the whole row, which is deterministic across task retries, and only their lookup rows
    are replicated. Only the list of hot keys is broadcast, and it has at most MAX_SALTED_KEYS rows.
    If `together` is given, only those columns are hashed, so rows equal in them share a salt.
    """
    join_keys = list(join_keys)
    salts_needed = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(
        reference_df.groupBy(*join_keys)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *join_keys)
        .limit(MAX_SALTED_KEYS)
        .select(*join_keys, salts_needed.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(*together) if together else _row_hash(df)
    salt = F.when(num_salts > 1, F.pmod(row_hash, num_salts)).otherwise(0)
    salted_df = df.join(hot_keys, join_keys, "left").select(
        *df.columns, salt.alias("_salt")
    )
    salted_lookup = lookup.join(hot_keys, join_keys, "left").select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df, salted_lookup


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns, casting any with maps or variants to string as Spark cannot hash those."""
    return F.xxhash64(
        *(
            (
                F.col(name).cast("string")
                if "map<" in dtype or "variant" in dtype
                else F.col(name)
            )
            for name, dtype in df.dtypes
        )
    )
