"""Mix sources by temperature sampling and arrange the result in permuted blocks of documents.

A source with a share p of the tokens gets a weight proportional to p ** exponent. Exponent 1 keeps
the original distribution, and 0 gives every source the same weight.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courseline.llm.staging import lookup_join, workspace
from courseline.llm.texts import word_count
from courseline.sources.scratch import Scratch, stage

# The default target entropy interpolates between the corpus entropy (0) and uniform entropy (1).
DEFAULT_SMOOTHING = 0.75

_BISECTION_STEPS = 50
# Sources are keyed by a digest of their name, so their rows have a known size.
_SOURCE_ROW_BYTES = 160


class Temperature(NamedTuple):
    """Sampling parameters: a source of n tokens gets n ** exponent / normaliser of the `budget`."""

    exponent: float
    normaliser: float
    budget: float


def solve_temperature(
    sizes: np.ndarray,
    sources: np.ndarray,
    budget_share: float,
    target_entropy: float | None,
    max_epochs: float,
) -> Temperature:
    """Bisect for the smallest exponent in [0, 1] that satisfies the entropy and epoch limits.

    `sources[i]` is the number of sources with `sizes[i]` tokens. Both the entropy of the weights
    and the upsampling of the smallest source decrease as the exponent increases.
    """
    if not len(sizes):
        return Temperature(1.0, 1.0, 0.0)
    budget = budget_share * float(sizes @ sources)

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ sources)

    def entropy(exponent: float) -> float:
        return -float(weights(exponent) * np.log2(weights(exponent)) @ sources)

    if target_entropy is None:
        target_entropy = entropy(1) + DEFAULT_SMOOTHING * (entropy(0) - entropy(1))

    def is_feasible(exponent: float) -> bool:
        epochs = (budget * weights(exponent) / sizes).max()
        return entropy(exponent) <= target_entropy and epochs <= max_epochs

    exponent = _bisect_min(is_feasible)
    return Temperature(exponent, float(sizes**exponent @ sources), budget)


def solve_budget(
    sizes: np.ndarray,
    sources: np.ndarray,
    budget_share: float,
    target_entropy: float | None,
    max_epochs: float,
) -> Temperature:
    """Solve for the exponent using only the entropy target, then derive the token budget.

    `sizes` must be sorted in ascending order. Quota that a small source cannot fill within
    `max_epochs` is redistributed to the others, so that source neither constrains the exponent
    nor reserves tokens it cannot use.
    """
    solution = solve_temperature(sizes, sources, budget_share, target_entropy, np.inf)
    tokens = sizes * sources
    weights = sizes**solution.exponent * sources / solution.normaliser
    remaining_budget = solution.budget - max_epochs * (np.cumsum(tokens) - tokens)
    budgets = remaining_budget / np.cumsum(weights[::-1])[::-1]
    return solution._replace(budget=float(budgets.max(initial=0)))


def mix_sources(
    docs: DataFrame,
    budget_share: float = 1.0,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 22,
    seed: int = 0,
    repeat: bool = True,
) -> DataFrame:
    """Sample `budget_share` of the corpus's tokens using temperature-scaled source weights.

    The weights reach `target_entropy` bits, unless a source would be read more than `max_epochs`
    times. A document's token count is its word count plus one end token. Each source is hashed into
    blocks of about `block_tokens`, which are permuted every epoch. The last epoch stops at the
    document nearest the source's budget, so each source is within half a document of its quota.

    If `repeat` is false, the budget comes from `solve_budget` and sampling is without replacement.
    Sources at or under their quota are kept in full, and only those over it are downsampled.

    Returns one row per sampled copy: the input row as the struct `document`, `n_tokens`, `epoch`,
    `block`, the source's `weight`, the `exponent`, and a `position` from 0 to about 1. Reading the
    blocks by position interleaves the sources according to their weights. The result is
    deterministic for a given seed, regardless of input partitioning.

    A null source is treated as a separate source, and null or empty text counts as one token. Ids
    may be null. Rows with the same id and text are sampled or dropped together. Empty input gives
    an empty result.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError("budget_share must be positive and cannot exceed max_epochs")
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.md5(F.col("source").cast("string")), F.lit("")).alias("source"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        (word_count() + 1).alias("n_tokens"),
    )
    with workspace(docs.sparkSession) as scratch:
        sizes = scratch.stage(keyed_docs.drop("document"))
        sources = scratch.stage(
            sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
        )
        # Safe to collect: N tokens give under sqrt(2 N) distinct totals for any number of sources.
        histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
        solve = solve_temperature if repeat else solve_budget
        temperature = solve(
            *(column.to_numpy().astype(float) for column in histogram.columns),
            budget_share,
            target_entropy,
            max_epochs,
        )
        weight = F.pow("tokens", temperature.exponent) / temperature.normaliser
        quota = F.round(weight * temperature.budget).cast("long")
        budgets = sources.withColumns(
            {
                "weight": weight,
                "quota": quota if repeat else F.least(quota, "tokens"),
                "blocks": F.ceil(F.col("tokens") / block_tokens),
            }
        ).withColumn("full_epochs", F.expr("quota div tokens"))
        plan = stage(
            budgets.join(
                _find_epoch_cutoffs(sizes, budgets, seed, scratch), "source", "left"
            )
        )

    assigned = _assign_blocks(keyed_docs, plan, seed)
    extra_epoch = F.expr("int(coalesce((turn, draw) <= last_drawn, false))")
    epochs = F.array_repeat(F.lit(0), (F.col("full_epochs") + extra_epoch).cast("int"))
    progress = F.col("epoch") + _block_sort_key(F.col("epoch"), seed) / 2.0**64 + 0.5
    return assigned.select("*", F.posexplode(epochs).alias("epoch", "unused")).select(
        "document",
        "n_tokens",
        "epoch",
        "block",
        "weight",
        F.lit(temperature.exponent).alias("exponent"),
        F.try_divide(progress * F.col("tokens"), "quota").alias("position"),
    )


def _bisect_min(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _block_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks in one epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch.cast("long"), "block")


def _assign_blocks(docs: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Join the source budgets, then add each row's `block` and its last-epoch sort key, `turn`."""
    return (
        lookup_join(docs, budgets, ["source"], row_bytes=_SOURCE_ROW_BYTES)
        .withColumn("block", F.pmod("draw", "blocks"))
        .withColumn("turn", _block_sort_key(F.col("full_epochs"), seed))
    )


def _find_epoch_cutoffs(
    sizes: DataFrame, budgets: DataFrame, seed: int, scratch: Scratch
) -> DataFrame:
    """Find the (turn, draw) cutoff of each source's final, partial epoch.

    Running totals narrow the cutoff to a range of blocks, then a block, then a range of its
    documents, then a document. Each window therefore processes only a few thousand aggregates
    regardless of source size, and the text is never shuffled.
    """

    def tokens_before(sort_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(sort_col)
        ) - F.col("size")

    candidates = _assign_blocks(sizes, budgets, seed).withColumn(
        "room", F.expr("quota % tokens")
    )
    for bucket_expr in ("shiftright(turn, 52)", "turn", "shiftright(draw, 58)"):
        candidates = candidates.withColumn("part", F.expr(bucket_expr))
        cutoffs = scratch.stage(
            candidates.groupBy("source", "part", "room")
            .agg(F.sum("n_tokens").alias("size"))
            .withColumn("room", F.col("room") - tokens_before("part"))
            .filter("room > 0 AND room <= size")
            .drop("size")
        )
        keys = ["source", "part"]
        candidates = lookup_join(
            candidates.drop("room"), cutoffs, keys, row_bytes=_SOURCE_ROW_BYTES
        )
    return (
        candidates.groupBy("source", "turn", "room", "draw")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("drawn", tokens_before("draw") + F.col("size") / 2 <= F.col("room"))
        .groupBy("source", "turn")
        .agg(
            F.expr(
                "coalesce(max(draw) FILTER (WHERE drawn), try_subtract(min(draw), 1)) AS draw"
            )
        )
        .select("source", F.struct("turn", "draw").alias("last_drawn"))
    )
