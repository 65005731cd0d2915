"""Score documents with a hierarchical Pitman-Yor language model trained on the same corpus.

The model contains every word and bigram in the corpus, so it is never broadcast or collected.
Tokens are shuffled to the cells that hold their bigrams, and each cell emits partial sums per
document.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import (
    coalesce_chunks,
    group_indices,
    pack,
    iter_rows,
    run_starts,
    unpack,
)
from courseline.llm.bigrams import (
    Counts,
    Pairs,
    Tokens,
    count_pairs,
    compute_grid_side,
    map_tokens,
)
from courseline.llm.gibbs import GibbsChain, averaged_probabilities, sample_seatings
from courseline.llm.seating import PitmanYor
from courseline.llm.staging import workspace
from courseline.llm.texts import text_bytes
from courseline.sources.scratch import Scratch, stage

# Salt at most this many of the largest cells; the rest hold too few tokens to be worth splitting.
MAX_SPLIT_CELLS = 10_000

_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
_SUM_BUCKETS = 256
_SUMS_PER_BATCH = 500_000


def score_documents(
    docs: DataFrame,
    held_out: Column,
    context: PitmanYor = PitmanYor(discount=0.85, strength=10.0),
    root: PitmanYor = PitmanYor(discount=0.6, strength=10.0),
    burn_in: int = 3,
    samples: int = 3,
    cell_bytes: int = 16 << 20,
    seed: int = 0,
) -> DataFrame:
    """Train a bigram model on the documents that are not `held_out`, then score all documents.

    Tokens are words with A-Z lowercased, plus one end token per text. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score` (log10 probability
    under a unigram model with add-half smoothing), `score` (log10 probability under the bigram
    model) and `perplexity`. Token probabilities are averaged over `samples` Gibbs samples, drawn
    after `burn_in` sweeps from a Kneser-Ney initialization (one table per word type in each
    restaurant). A task holds the bigrams for `cell_bytes` of text at a time.

    A null or empty text yields only the end token. Rows with the same id are treated as parts of
    one document, and their counts and scores are summed. Rows with a null id are dropped, and a
    null `held_out` is treated as false. With no training text, every token is unknown and has
    probability 1.
    """
    priors_valid = all(
        0 < prior.discount < 1 and prior.strength > 0 for prior in (context, root)
    )
    if not priors_valid or samples < 1 or burn_in < 0:
        raise ValueError(
            "discounts must lie in (0, 1); strengths and samples must be positive"
        )
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_bytes(),
    ).filter("doc_id IS NOT NULL")
    chain = GibbsChain(
        context, root, samples, compute_grid_side(texts, cell_bytes), seed
    )
    with workspace(spark) as scratch:
        with Scratch(spark) as sweep_scratch:
            cells = sweep_scratch.stage(count_pairs(texts, chain.side))
            sampled_cells, chain = sample_seatings(cells, chain, burn_in, sweep_scratch)
            model = scratch.stage(sampled_cells)
        doc_scores = stage(_aggregate_document_scores(texts, model, chain))
    held_out_flags = texts.groupBy("doc_id").agg(F.every("held_out").alias("held_out"))
    return doc_scores.join(held_out_flags, "doc_id").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(chain.roots[-1].tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.expr("pow(10, -score / n_tokens)").alias("perplexity"),
    )


def _aggregate_document_scores(
    texts: DataFrame, model: DataFrame, chain: GibbsChain
) -> DataFrame:
    """Score each cell's token stream against its model partition and sum the results by document.

    Cells skewed by frequent bigrams are salted: the cell is replicated, and each replica handles a
    subset of the documents.
    """
    skew_threshold = 2 * (model.agg(F.sum("tokens")).first()[0] or 1) / chain.side**2
    skewed_cells = (
        model.select("cell", F.ceil(F.col("tokens") / skew_threshold).alias("copies"))
        .filter("copies > 1")
        .orderBy(F.desc("copies"), "cell")
        .limit(MAX_SPLIT_CELLS)
    )
    replicated_model = model.join(F.broadcast(skewed_cells), "cell", "left").selectExpr(
        "cell",
        "explode(sequence(0L, coalesce(copies, 1) - 1)) AS copy",
        "parcel",
        "seatings",
    )
    partitioner = partial(
        _partition_tokens, side=chain.side, copies=dict(skewed_cells.collect())
    )
    sums_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUM_COLUMN_TYPES.items()
    )
    return (
        map_tokens(
            texts, chain.side, partitioner, "cell long, copy long, parcel binary"
        )
        .unionByName(replicated_model, allowMissingColumns=True)
        .repartition("cell", "copy")
        .sortWithinPartitions("cell", "copy", F.isnull("seatings"))
        .mapInArrow(partial(_score_cells, chain=chain), "bucket long, parcel binary")
        .withColumn("senders", F.expr(f"spark_partition_id() DIV {_SUM_BUCKETS}"))
        .repartition("bucket", "senders")
        .sortWithinPartitions("bucket")
        .mapInArrow(_merge_partial_sums, f"doc_id long, {sums_schema}")
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES))
    )


def _partition_tokens(
    tokens: Tokens, side: int, copies: dict[int, int]
) -> pa.RecordBatch:
    records = []
    for cell, rows in group_indices(tokens.cells(side)):
        for replica, replica_rows in group_indices(
            _hash_to_buckets(tokens.doc_id[rows], copies.get(cell, 1))
        ):
            context, word, doc_id, _ = tokens.at(rows[replica_rows])
            starts = run_starts(doc_id)
            id_deltas = np.diff(doc_id[starts], prepend=0)
            lengths = np.diff(starts, append=len(word))
            payload = pack(id_deltas, lengths, *Pairs.of(context, word))
            records.append({"cell": cell, "copy": replica, "parcel": payload})
    return pa.RecordBatch.from_pylist(records)


def _hash_to_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash ids uniformly into buckets, even when the ids are regularly spaced."""
    return (doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) % n_buckets


def _score_cells(
    batches: Iterable[pa.RecordBatch], chain: GibbsChain
) -> Iterator[pa.RecordBatch]:
    cells = groupby(iter_rows(batches), itemgetter("cell", "copy"))
    partial_sums = (sums for _, rows in cells for sums in _score_cell(rows, chain))
    for sums in coalesce_chunks(partial_sums, _SUMS_PER_BATCH):
        sums = _sum_by_document(*sums)
        yield pa.RecordBatch.from_pylist(
            [
                {"bucket": bucket, "parcel": pack(*(column[rows] for column in sums))}
                for bucket, rows in group_indices(
                    _hash_to_buckets(sums[0], _SUM_BUCKETS)
                )
            ]
        )


def _score_cell(
    rows: Iterator[dict], chain: GibbsChain
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield document ids and partial sums per token batch. The first row is the cell's model."""
    model, root = next(rows), chain.roots[-1]
    counts = Counts.unpacked(model["parcel"])
    probabilities, word_counts = averaged_probabilities(
        counts, model["seatings"], chain
    )
    pair_scores = np.log10(probabilities, out=probabilities)
    model_keys = counts.pairs.keys()
    word_scores = np.log10(
        (word_counts + 0.5) / (root.tokens + 0.5 * (root.vocabulary + 1))
    )
    for row in rows:
        id_deltas, lengths, *arrays = unpack(row["parcel"])
        pairs = Pairs(*arrays).within(counts.pairs.contexts, counts.pairs.words)
        starts = np.cumsum(lengths) - lengths
        lookup_keys, inverse = np.unique(pairs.keys(), return_inverse=True)
        yield (
            np.cumsum(id_deltas),
            lengths,
            np.add.reduceat(word_counts[pairs.word_at] > 0, starts, dtype=np.int64),
            np.add.reduceat(word_scores[pairs.word_at], starts),
            np.add.reduceat(
                pair_scores[np.searchsorted(model_keys, lookup_keys)][inverse], starts
            ),
        )


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize partial sums into rows, pre-aggregating by document within each batch."""
    for sums in coalesce_chunks(
        (unpack(row["parcel"]) for row in iter_rows(batches)), _SUMS_PER_BATCH
    ):
        yield pa.record_batch(_sum_by_document(*sums), ["doc_id", *_SUM_COLUMN_TYPES])


def _sum_by_document(doc_ids: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return [
        unique_ids,
        *(np.bincount(inverse, column).astype(column.dtype) for column in columns),
    ]
