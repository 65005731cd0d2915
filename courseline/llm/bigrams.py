"""Corpus bigram counts, hash-partitioned over a square grid of cells.

A bigram's row is a hash of its context and its column a hash of its word. This spreads a frequent
word over a whole row and column while touching only 2 * side of the side * side cells. Words are
64-bit hashes, and bigrams are shuffled as compressed payloads instead of one row each.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import (
    coalesce_chunks,
    group_indices,
    pack,
    iter_rows,
    run_starts,
    unpack,
)
from courseline.llm.texts import text_chunks, word_hashes

# Maximum payloads per token chunk, so that each stays large enough to compress well.
MAX_FAN_OUT = 1024

# Whitespace is never part of a word, so it is safe to use as the text boundary token.
_BOUNDARY = b" "
_CHUNK_BYTES = 10 << 20
_CHUNK_TOKENS = 1_500_000
_PAIRS_PER_MERGE = 2_000_000


class Tokens(NamedTuple):
    """A batch of tokens, each with its preceding token, document id and training set flag."""

    context: np.ndarray
    word: np.ndarray
    doc_id: np.ndarray
    trains: np.ndarray

    def at(self, indices: np.ndarray) -> "Tokens":
        return Tokens(*(column[indices] for column in self))

    def cells(self, side: int) -> np.ndarray:
        return (self.context % side * side + self.word % side).view(np.int64)


class Pairs(NamedTuple):
    """Bigrams, dictionary-encoded as indices into the sorted distinct `contexts` and `words`."""

    contexts: np.ndarray
    context_at: np.ndarray
    words: np.ndarray
    word_at: np.ndarray

    @classmethod
    def of(cls, context: np.ndarray, word: np.ndarray) -> "Pairs":
        return cls(*_factorize(context), *_factorize(word))

    def keys(self) -> np.ndarray:
        """Return an integer key per bigram that sorts by context and then by word."""
        return self.context_at.astype(np.int64) * len(self.words) + self.word_at

    def within(self, contexts: np.ndarray, words: np.ndarray) -> "Pairs":
        """Reindex the bigrams against larger vocabularies."""
        context_idx = np.searchsorted(contexts, self.contexts)[self.context_at]
        return Pairs(
            contexts,
            context_idx,
            words,
            np.searchsorted(words, self.words)[self.word_at],
        )


class Counts(NamedTuple):
    """Distinct bigrams in key order, with their training set counts in `customers`."""

    pairs: Pairs
    customers: np.ndarray

    @classmethod
    def merged(cls, parts: list["Counts"]) -> "Counts":
        """Merge partial counts, summing over duplicate bigrams."""
        contexts = _sorted_unique(
            np.concatenate([part.pairs.contexts for part in parts])
        )
        words = _sorted_unique(np.concatenate([part.pairs.words for part in parts]))
        keys, key_idx = _factorize(
            np.concatenate([p.pairs.within(contexts, words).keys() for p in parts])
        )
        counts = np.bincount(
            key_idx, np.concatenate([part.customers for part in parts])
        )
        context_idx, word_idx = (
            idx.astype(np.int32) for idx in np.divmod(keys, len(words))
        )
        return cls(
            Pairs(contexts, context_idx, words, word_idx), counts.astype(np.int64)
        )

    def packed(self) -> bytes:
        contexts, context_idx, words, word_idx = self.pairs
        return pack(contexts, np.bincount(context_idx), words, word_idx, self.customers)

    @classmethod
    def unpacked(cls, parcel: bytes) -> "Counts":
        contexts, run_lengths, words, word_idx, counts = unpack(parcel)
        context_idx = np.repeat(np.arange(len(contexts), dtype=np.int32), run_lengths)
        return cls(Pairs(contexts, context_idx, words, word_idx), counts)


def compute_grid_side(texts: DataFrame, cell_bytes: int) -> int:
    """Compute the grid side length so each cell gets bigrams from at most `cell_bytes` of text."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    return math.ceil(math.sqrt(total_bytes / cell_bytes))


def map_tokens(
    texts: DataFrame,
    side: int,
    map_fn: Callable[[Tokens], pa.RecordBatch],
    columns: str,
) -> DataFrame:
    """Tokenize texts and apply `map_fn` to chunks that each span at most MAX_FAN_OUT cells.

    On a larger grid, tokens are first shuffled into successively smaller regions. Each region is
    salted with one `lane` value per cell, so its tokens stay spread across tasks in every shuffle.
    """
    df, read = texts.withColumn("lane", F.spark_partition_id()), _tokenize_texts
    num_stages = max(1, math.ceil(math.log(side**2, MAX_FAN_OUT)))
    fan_out = math.ceil(side ** (2 / num_stages))
    for remaining in range(num_stages - 1, 0, -1):
        partition_fn = partial(
            _partition_by_region, read=read, side=side, region_cells=fan_out**remaining
        )
        df = df.mapInArrow(partition_fn, "region long, lane long, parcel binary")
        df = df.repartition("region", "lane").sortWithinPartitions("region", "lane")
        read = _unpack_tokens
    return df.mapInArrow(
        lambda batches: (map_fn(tokens) for _, tokens in read(batches)), columns
    )


def count_pairs(texts: DataFrame, side: int) -> DataFrame:
    """Count bigrams: one row per `cell`, with its `tokens` count and packed `Counts` in `parcel`.

    Bigrams that occur only in `held_out` texts are included with a count of zero.
    """
    schema = "cell long, tokens long, parcel binary"
    partial_counts = map_tokens(
        texts, side, partial(_partition_pair_counts, side=side), schema
    )
    return partial_counts.groupBy("cell").applyInArrow(_merge_cell_counts, schema)


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    uniques, codes = np.unique(values, return_inverse=True)
    return uniques, codes.astype(np.int32)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _tokenize_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Tokens]]:
    """Yield (lane, tokens) chunks, lowercasing A-Z and ending each text with a boundary token."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        hashes = [
            word_hashes([*text.as_py().lower().split(), _BOUNDARY])
            for text in chunk["text"]
        ]
        lengths = list(map(len, hashes))
        hashes = np.concatenate(hashes)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), lengths)
        is_training = np.repeat(
            ~chunk["held_out"].to_numpy(zero_copy_only=False), lengths
        )
        yield chunk["lane"][0].as_py(), Tokens(
            np.roll(hashes, 1), hashes, doc_ids, is_training
        )


def _unpack_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Tokens]]:
    for (_, lane), rows in groupby(iter_rows(batches), itemgetter("region", "lane")):
        for columns in coalesce_chunks(
            (unpack(row["parcel"]) for row in rows), _CHUNK_TOKENS
        ):
            yield lane, Tokens(*columns)


def _partition_by_region(
    batches: Iterable[pa.RecordBatch], read: Callable, side: int, region_cells: int
) -> Iterator[pa.RecordBatch]:
    for lane, tokens in read(batches):
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "region": region,
                    "lane": lane % region_cells,
                    "parcel": pack(*tokens.at(rows)),
                }
                for region, rows in group_indices(tokens.cells(side) // region_cells)
            ]
        )


def _partition_pair_counts(tokens: Tokens, side: int) -> pa.RecordBatch:
    records = []
    for cell, rows in group_indices(tokens.cells(side)):
        raw_counts = Counts(
            Pairs.of(tokens.context[rows], tokens.word[rows]), tokens.trains[rows]
        )
        payload = Counts.merged([raw_counts]).packed()
        records.append({"cell": cell, "tokens": len(rows), "parcel": payload})
    return pa.RecordBatch.from_pylist(records)


def _merge_cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge counts incrementally, so memory scales with distinct bigrams rather than tokens."""
    parts, num_unmerged, num_tokens = [], 0, 0
    for batch in batches:
        cell = batch["cell"][0].as_py()
        num_tokens += int(batch["tokens"].to_numpy().sum())
        for payload in batch["parcel"]:
            parts.append(Counts.unpacked(payload.as_py()))
            num_unmerged += len(parts[-1].customers)
            if num_unmerged > _PAIRS_PER_MERGE:
                parts, num_unmerged = [Counts.merged(parts)], 0
    payload = Counts.merged(parts).packed()
    yield pa.record_batch({"cell": [cell], "tokens": [num_tokens], "parcel": [payload]})
