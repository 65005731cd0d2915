"""Column expressions over embedding vectors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep the greatest row per non-null `vec_id`, with `embedding` cast to `array<double>`."""
    row = F.struct(
        F.col("embedding").cast("array<double>").alias("embedding"), *extra_cols
    )
    return (
        embeddings.select(F.col("vec_id").cast("long"), row.alias("row"))
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("row").alias("row"))
        .select("vec_id", "row.*")
    )


def is_finite(vector: str | Column) -> Column:
    """Return true if the vector is non-null and has no null, infinite or NaN components."""
    all_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return all_finite.eqNullSafe(True)


def norm(vector: str | Column) -> Column:
    """Return the Euclidean (L2) norm."""
    sum_of_squares = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return F.sqrt(sum_of_squares)


def distance(left: str | Column, right: str | Column) -> Column:
    """Return the Euclidean distance between two vectors of the same dimension."""
    return norm(F.zip_with(left, right, lambda x, y: x - y))
