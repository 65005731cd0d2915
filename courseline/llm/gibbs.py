"""Distributed Gibbs sampler for a hierarchical Pitman-Yor model over grid-partitioned bigrams.

In Chinese restaurant process terms, each context is a restaurant whose customers are the words that
follow it. Each of its tables is a customer of the shared *root* restaurant, which has a uniform
base distribution.

Each sweep has two stages. First, each grid *cell* resamples and emits the table counts of its
bigrams. Then each *shard* of contexts or words (the `desk` column) aggregates those counts,
resamples the root seating of its words, and sends the cells the totals and weights needed for the
next sweep. All draws are seeded by sweep and partition, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import group_indices, pack, unpack
from courseline.llm.bigrams import Counts
from courseline.llm.seating import PitmanYor
from courseline.sources.scratch import Scratch

CONTEXT, WORD = ROLES = (0, 1)
_CELL, _ROOT = 2, 3


class RootState(NamedTuple):
    """Totals after a sweep: training tokens, vocabulary size, and root customers and tables."""

    tokens: int
    vocabulary: int
    customers: int
    tables: int

    @property
    def uniform(self) -> float:
        """The uniform base probability of each known word and of the unknown word."""
        return 1 / (self.vocabulary + 1)


class CellUpdate(NamedTuple):
    """Aggregated counts and sampling weights for a cell's contexts or words."""

    customers: np.ndarray
    tables: np.ndarray
    root_tables: np.ndarray
    weight: np.ndarray


class GibbsChain(NamedTuple):
    """Sampler settings and each completed sweep's `RootState`. Sweep 0 uses minimal seating."""

    context: PitmanYor
    root: PitmanYor
    samples: int
    side: int
    seed: int
    roots: tuple[RootState, ...] = ()

    def rng(self, sweep: int, stream: int, partition: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, sweep, stream, partition])

    @property
    def sampled_sweeps(self) -> range:
        return range(len(self.roots) - self.samples, len(self.roots))


def sample_seatings(
    cells: DataFrame, chain: GibbsChain, burn_in: int, scratch: Scratch
) -> tuple[DataFrame, GibbsChain]:
    """Run the chain on staged `count_pairs` output. Return cells with `seatings` and the chain."""
    updates = [cells.select("cell").limit(0)]
    for _ in range(1 + burn_in + chain.samples):
        sweep_updates = scratch.stage(_run_sweep(cells, updates[-1], chain))
        sums = sweep_updates.agg(*map(F.sum, RootState._fields)).first()
        chain = chain._replace(
            roots=(*chain.roots, RootState(*(total or 0 for total in sums)))
        )
        updates.append(sweep_updates.drop(*RootState._fields))
    replay_updates = reduce(DataFrame.unionByName, updates[-chain.samples - 1 :])
    schema = "cell long, tokens long, parcel binary, seatings array<binary>"
    return (
        _cogroup_by_cell(cells, replay_updates, partial(_with_seatings, chain), schema),
        chain,
    )


def averaged_probabilities(
    counts: Counts, seatings: list[bytes], chain: GibbsChain
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's mean probability over the sampled seatings, and each word's count."""
    pairs = counts.pairs
    context_customers, word_customers = unpack(seatings[0])
    context_totals = context_customers[pairs.context_at]
    prob_sums = np.zeros(len(counts.customers))
    for sweep, seating in zip(chain.sampled_sweeps, seatings[1:]):
        extra_tables, context_tables, word_tables, root_tables = unpack(seating)
        root = chain.roots[sweep]
        parent_probs = chain.root.predictive(
            word_tables, root_tables, root.customers, root.tables, root.uniform
        )
        prob_sums += chain.context.predictive(
            counts.customers,
            extra_tables + (counts.customers > 0),
            context_totals,
            context_tables[pairs.context_at],
            parent_probs[pairs.word_at],
        )
    return prob_sums / chain.samples, word_customers


def _run_sweep(
    cells: DataFrame, previous_updates: DataFrame, chain: GibbsChain
) -> DataFrame:
    """Run the next sweep and return the cell updates with each shard's partial root totals."""
    stats_schema = "role long, desk long, cell long, parcel binary"
    totals_schema = ", ".join(f"{name} long" for name in RootState._fields)
    return (
        _cogroup_by_cell(
            cells, previous_updates, partial(_compute_cell_stats, chain), stats_schema
        )
        .groupBy("role", "desk")
        .applyInArrow(
            lambda stats: _compute_cell_updates(chain, stats),
            f"{stats_schema}, {totals_schema}",
        )
        .withColumn("sweep", F.lit(len(chain.roots)))
    )


def _cogroup_by_cell(
    cells: DataFrame, updates: DataFrame, func: Callable, schema: str
) -> DataFrame:
    # The initial updates derive from `cells`, so re-alias the columns to avoid self-join ambiguity.
    aliased = updates.toDF(*updates.columns)
    return (
        cells.groupBy("cell")
        .cogroup(aliased.groupBy("cell"))
        .applyInArrow(func, schema)
    )


def _read(updates: pa.Table, sweep: int) -> Iterator[CellUpdate]:
    """Yield a cell's context and word updates for a sweep. Sorting by shard preserves id order."""
    for role in ROLES:
        rows = updates.filter((pc.field("sweep") == sweep) & (pc.field("role") == role))
        parts = map(unpack, rows.sort_by("desk")["parcel"].to_pylist())
        yield CellUpdate(*map(np.concatenate, zip(*parts)))


def _sample_table_counts(
    chain: GibbsChain, sweep: int, cell: int, counts: Counts, updates: pa.Table
) -> np.ndarray:
    """Sample each bigram's table count, conditioned on the previous sweep's updates."""
    tables = np.minimum(counts.customers, 1)
    if sweep:
        contexts, words = _read(updates, sweep - 1)
        root = chain.roots[sweep - 1]
        parent_probs = chain.root.predictive(
            words.weight.astype(float), 0, root.customers, root.tables, root.uniform
        )
        repeated = np.flatnonzero(counts.customers > 1)
        weights = (
            contexts.weight[counts.pairs.context_at[repeated]]
            * parent_probs[counts.pairs.word_at[repeated]]
        )
        rng = chain.rng(sweep, _CELL, cell)
        tables[repeated] = chain.context.draw_tables(
            counts.customers[repeated], weights, rng
        )
    return tables


def _compute_cell_stats(
    chain: GibbsChain, cell_row: pa.Table, updates: pa.Table
) -> pa.Table:
    cell = cell_row["cell"][0].as_py()
    counts = Counts.unpacked(cell_row["parcel"][0].as_py())
    tables = _sample_table_counts(chain, len(chain.roots), cell, counts, updates)
    axes = (counts.pairs[:2], counts.pairs[2:])
    stats = []
    for role, stripe, (ids, id_indices) in zip(ROLES, divmod(cell, chain.side), axes):
        sums = [
            np.bincount(id_indices, values).astype(np.int64)
            for values in (counts.customers, tables)
        ]
        for shard_offset, rows in group_indices((ids >> 32) * chain.side >> 32):
            payload = pack(ids[rows], *(values[rows] for values in sums))
            shard = stripe * chain.side + shard_offset
            stats.append({"role": role, "desk": shard, "cell": cell, "parcel": payload})
    return pa.Table.from_pylist(stats)


def _compute_cell_updates(chain: GibbsChain, stats: pa.Table) -> pa.Table:
    sweep = len(chain.roots)
    role = stats["role"][0].as_py()
    rng = chain.rng(sweep, role, stats["desk"][0].as_py())
    parts = [unpack(payload) for payload in stats["parcel"].to_pylist()]
    ids, *partial_counts = map(np.concatenate, zip(*parts))
    _, inverse = np.unique(ids, return_inverse=True)
    customers, tables = (
        np.bincount(inverse, values).astype(np.int64) for values in partial_counts
    )

    if role == CONTEXT:
        root_tables = np.zeros_like(tables)
        shard_totals = RootState(0, 0, 0, 0)
        weights = chain.context.draw_openness(tables, rng)
    else:
        root_tables = _sample_root_tables(chain, tables, rng)
        shard_totals = RootState(
            customers.sum(),
            np.count_nonzero(customers),
            tables.sum(),
            root_tables.sum(),
        )
        weights = rng.gamma(tables - chain.root.discount * root_tables)

    payloads = []
    for (_, cell_customers, _), rows in zip(
        parts, np.split(inverse, np.cumsum([len(p[0]) for p in parts]))
    ):
        # A single customer always has one table, so zero its unused weight to reduce shuffle size.
        cell_weights = np.where(cell_customers > 1, weights[rows], 0).astype(np.float32)
        payloads.append(
            pack(
                *CellUpdate(
                    customers[rows], tables[rows], root_tables[rows], cell_weights
                )
            )
        )
    updates = stats.drop_columns("parcel").append_column("parcel", pa.array(payloads))
    for name, total in shard_totals._asdict().items():
        updates = updates.append_column(
            name, pa.array([int(total)] + [0] * (len(parts) - 1))
        )
    return updates


def _sample_root_tables(
    chain: GibbsChain, customers: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    if not chain.roots:
        return np.minimum(customers, 1)
    # All shards use the same seed, so they sample the same value for the root's auxiliary variable.
    root = chain.roots[-1]
    auxiliary = chain.root.draw_openness(
        root.tables, chain.rng(len(chain.roots), _ROOT, 0)
    )
    return chain.root.draw_tables(
        customers, np.full(len(customers), auxiliary * root.uniform), rng
    )


def _with_seatings(
    chain: GibbsChain, cell_row: pa.Table, updates: pa.Table
) -> pa.Table:
    """Replay a cell's draws for the sampled sweeps and append them with the resulting totals."""
    cell = cell_row["cell"][0].as_py()
    counts = Counts.unpacked(cell_row["parcel"][0].as_py())
    seatings = []
    for sweep in chain.sampled_sweeps:
        contexts, words = _read(updates, sweep)
        extra_tables = _sample_table_counts(chain, sweep, cell, counts, updates) - (
            counts.customers > 0
        )
        seatings.append(
            pack(extra_tables, contexts.tables, words.tables, words.root_tables)
        )
    totals = pack(contexts.customers, words.customers)
    return cell_row.append_column("seatings", pa.array([[totals, *seatings]]))
