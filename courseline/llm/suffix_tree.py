"""A word-level suffix tree, partitioned into independent subtrees by variable-length prefixes."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courseline.llm.arrays import expand_ranges, run_starts
from courseline.llm.staging import lookup_join, with_membership
from courseline.llm.texts import text_bytes, text_chunks, word_hashes
from courseline.sources.scratch import Scratch

_CHUNK_BYTES = 4 << 20
_BATCH_WORDS = 1 << 18
_BUCKET_LEAVES = 500_000
_MIN_BUCKETS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAF_DTYPE = np.dtype([("passage", "<i8"), ("offset", "<i4"), ("first_doc", "<i8")])


def find_maximal_repeats(
    passages: DataFrame, depth: int, group_size: int, waves: int, scratch: Scratch
) -> DataFrame:
    """Find spans of at least `depth` words that occur in more than one document.

    `passages` has one row per `passage` id, with its single-spaced `text`, `n_words`, and the
    `first_doc` and `last_doc` that contain it. Returns `passage`, `start`, `end` (exclusive) and
    the `first_doc` in which the span occurs.

    The tree is truncated at `depth`, so only that many words are shuffled per suffix and no task
    needs the full corpus. A longer repeat reaches a max-depth node from each of its positions, and
    is rebuilt by merging these consecutive leaves. Suffixes are still `depth` times the size of
    their text, so groups are built in `waves`, with only one wave's suffixes on disk at a time.
    """
    suffixes = _partition_suffixes(passages, depth, group_size, scratch, waves)
    n_buckets = max(
        _MIN_BUCKETS, math.ceil(_count_suffixes(passages, depth) / _BUCKET_LEAVES)
    )
    leaves_by_wave = [
        scratch.stage(
            suffixes.filter(F.col("wave") == wave)
            .drop("wave")
            .groupBy("group")
            .applyInArrow(
                lambda group: _bucket_leaves(
                    _find_deepest_leaves(group, depth), n_buckets
                ),
                "bucket long, leaves binary",
            )
        )
        for wave in range(waves)
    ]
    return (
        reduce(DataFrame.unionByName, leaves_by_wave)
        .groupBy("bucket")
        .applyInArrow(
            lambda packed_leaves: _merge_consecutive_leaves(packed_leaves, depth),
            "passage long, first_doc long, start int, end int",
        )
    )


def _count_suffixes(passages: DataFrame, depth: int) -> int:
    return passages.agg(F.sum(F.col("n_words") - depth + 1)).first()[0] or 0


def _prefix_lengths(depth: int) -> list[int]:
    """Return the powers of two below `depth`, followed by `depth`."""
    return [min(1 << step, depth) for step in range((depth - 1).bit_length() + 1)]


def _partition_suffixes(
    passages: DataFrame, depth: int, group_size: int, scratch: Scratch, waves: int = 1
) -> DataFrame:
    """Assign each suffix to a `wave` and a `group` of whole subtrees, about `group_size` suffixes.

    A prefix starts as one word and is extended while too many suffixes share it. Each prefix
    length has its own column, so each additional length costs one more lookup.
    """
    skewed = _find_skewed_prefixes(passages, depth, group_size, scratch)
    lengths = _prefix_lengths(depth)[: len(skewed) + 1]
    texts = passages.select("passage", "first_doc", "last_doc", text_bytes())
    schema = f"{_prefix_schema(lengths)}, last_doc long, passage long, offset int, suffix binary"
    by_wave = [
        texts.mapInArrow(
            partial(
                _extract_suffixes, depth=depth, lengths=lengths, wave=wave, waves=waves
            ),
            schema,
        ).withColumn("wave", F.lit(wave))
        for wave in range(waves)
    ]
    suffixes = reduce(DataFrame.unionByName, by_wave).withColumn(
        "prefix", F.col("prefix_1")
    )
    for length, next_length in pairwise(lengths):
        suffixes = with_membership(
            suffixes, skewed[length], f"prefix_{length}", "unsettled"
        )
        suffixes = suffixes.withColumn(
            "prefix", F.expr(f"if(unsettled, prefix_{next_length}, prefix)")
        )
    if depth in skewed:
        # Each of these is a single max-depth node. Copy its first document to its leaves and salt them.
        salted_prefix = F.nvl2("earliest", F.xxhash64("passage", "offset"), "prefix")
        suffixes = lookup_join(
            suffixes, skewed[depth], [f"prefix_{depth}"], "left"
        ).withColumns(
            {"prefix": salted_prefix, "first_doc": F.coalesce("earliest", "first_doc")}
        )
    n_groups = max(1, math.ceil(2 * _count_suffixes(passages, depth) / group_size))
    group = F.pmod("prefix", F.lit(n_groups)).alias("group")
    return suffixes.select(
        "wave", group, "passage", "offset", "suffix", "first_doc", "last_doc"
    )


def _find_skewed_prefixes(
    passages: DataFrame, depth: int, group_size: int, scratch: Scratch
) -> dict[int, DataFrame]:
    """Return prefixes with over `group_size` suffixes and their `earliest` document, by length."""
    texts = passages.select("first_doc", text_bytes())
    skewed = {}
    for prev_length, length in pairwise([0, *_prefix_lengths(depth)]):
        lengths = [prev_length, length] if prev_length else [length]
        prefixes = texts.mapInArrow(
            partial(_extract_prefixes, depth=depth, lengths=lengths),
            _prefix_schema(lengths),
        )
        if prev_length:
            prefixes = with_membership(
                prefixes, skewed[prev_length], f"prefix_{prev_length}", "unsettled"
            )
            prefixes = prefixes.filter("unsettled")
        hot_prefixes = scratch.stage(
            prefixes.groupBy(f"prefix_{length}")
            .agg(F.count("*").alias("size"), F.min("first_doc").alias("earliest"))
            .filter(F.col("size") > group_size)
        )
        if hot_prefixes.isEmpty():
            break
        skewed[length] = hot_prefixes
    return skewed


def _prefix_schema(lengths: Sequence[int]) -> str:
    return ", ".join(
        [*(f"prefix_{length} long" for length in lengths), "first_doc long"]
    )


def _extract_prefixes(
    batches: Iterable[pa.RecordBatch], depth: int, lengths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Emit the `_prefix_schema` columns for every suffix, without the suffix text."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        _, hashes, row, position = _suffix_starts(chunk["text"], depth)
        for part in _batch_slices(len(row), depth):
            prefixes = _prefix_hashes(hashes, position[part], lengths)
            yield pa.record_batch(
                prefixes | {"first_doc": chunk["first_doc"].take(row[part])}
            )


def _extract_suffixes(
    batches: Iterable[pa.RecordBatch],
    depth: int,
    lengths: Sequence[int],
    wave: int,
    waves: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one wave's suffixes. Waves are assigned by first word, so no subtree spans two."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words, hashes, row, position = _suffix_starts(chunk["text"], depth)
        in_wave = hashes[position] % np.uint64(waves) == wave
        row, position = row[in_wave], position[in_wave]
        offset = (position - words.offsets.to_numpy()[row]).astype(np.int32)
        for part in _batch_slices(len(row), depth):
            columns = _prefix_hashes(hashes, position[part], lengths)
            for name in ("first_doc", "last_doc", "passage"):
                columns[name] = chunk[name].take(row[part])
            values = words.values.take(
                (position[part, None] + np.arange(depth)).ravel()
            )
            ngrams = pa.ListArray.from_arrays(
                np.arange(0, len(values) + 1, depth, np.int32), values
            )
            suffix = pc.binary_join(ngrams, b" ")
            yield pa.record_batch(columns | {"offset": offset[part], "suffix": suffix})


def _suffix_starts(
    texts: pa.Array, depth: int
) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's words, their flattened hashes, and each suffix's row and flat position."""
    words = pc.split_pattern(texts.cast(pa.binary()), " ")
    encoded = words.values.dictionary_encode()
    hashes = word_hashes(encoded.dictionary.to_pylist())[encoded.indices.to_numpy()]
    offsets = words.offsets.to_numpy()
    return (
        words,
        hashes,
        *expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - depth + 1, 0)),
    )


def _batch_slices(n_suffixes: int, depth: int) -> Iterator[slice]:
    step = max(1, _BATCH_WORDS // depth)
    return (slice(start, start + step) for start in range(0, n_suffixes, step))


def _prefix_hashes(
    hashes: np.ndarray, position: np.ndarray, lengths: Sequence[int]
) -> dict[str, np.ndarray]:
    """Hash the word prefix starting at each position, for each of the given `lengths`."""
    columns = {}
    running_hash = np.zeros(len(position), np.uint64)
    for length in range(1, max(lengths) + 1):
        running_hash = (
            running_hash + hashes[length - 1 :][position]
        ) * _HASH_MULTIPLIER
        running_hash ^= running_hash >> np.uint64(32)
        if length in lengths:
            columns[f"prefix_{length}"] = running_hash.view(np.int64)
    return columns


def _find_deepest_leaves(suffixes: pa.Table, depth: int) -> np.ndarray:
    """Build a group's subtrees top-down and return the leaves under their max-depth nodes.

    Identical suffixes share one path. A node's children are its paths grouped by their next word.
    A node whose leaves all belong to one document cannot produce a cross-document repeat, so it is
    pruned.
    """
    distinct = suffixes["suffix"].combine_chunks().dictionary_encode()
    words = pc.split_pattern(distinct.dictionary, " ").flatten().dictionary_encode()
    symbols = words.indices.to_numpy().reshape(-1, depth)
    row_to_path = distinct.indices.to_numpy()
    first_doc, last_doc = _document_ranges(
        row_to_path, suffixes["first_doc"].to_numpy(), suffixes["last_doc"].to_numpy()
    )
    paths = np.arange(len(symbols))
    nodes = np.zeros(len(symbols), np.int64)
    for level in range(depth):
        edges = nodes * len(words.dictionary) + symbols[paths, level]
        nodes = pa.array(edges).dictionary_encode().indices.to_numpy().astype(np.int64)
        min_doc, max_doc = _document_ranges(nodes, first_doc[paths], last_doc[paths])
        is_shared = (min_doc < max_doc)[nodes]
        paths, nodes = paths[is_shared], nodes[is_shared]
    path_to_node = np.full(len(symbols), -1)
    path_to_node[paths] = nodes
    rows = np.flatnonzero(path_to_node[row_to_path] >= 0)
    locations = [suffixes[name].to_numpy()[rows] for name in ("passage", "offset")]
    return np.rec.fromarrays(
        [*locations, min_doc[path_to_node[row_to_path[rows]]]], dtype=_LEAF_DTYPE
    )


def _document_ranges(
    nodes: np.ndarray, first_doc: np.ndarray, last_doc: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum document id under each node. Node ids must be contiguous."""
    min_doc = np.empty(nodes.max(initial=-1) + 1, np.int64)
    min_doc[nodes] = first_doc
    max_doc = min_doc.copy()
    np.minimum.at(min_doc, nodes, first_doc)
    np.maximum.at(max_doc, nodes, last_doc)
    return min_doc, max_doc


def _bucket_leaves(leaves: np.ndarray, n_buckets: int) -> pa.Table:
    """Bucket leaves by passage and pack each bucket into one row, so Spark shuffles fewer rows."""
    hashes = leaves["passage"].astype(np.uint64) * _HASH_MULTIPLIER
    bucket = (hashes >> np.uint64(32)).astype(np.int64) % n_buckets
    order = np.argsort(bucket, kind="stable")
    starts = run_starts(bucket[order])
    offsets = pa.array(np.r_[starts, len(leaves)] * _LEAF_DTYPE.itemsize, pa.int32())
    buffers = [*offsets.buffers(), pa.py_buffer(leaves.take(order).tobytes())]
    packed_leaves = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.table({"bucket": bucket[order[starts]], "leaves": packed_leaves})


def _merge_consecutive_leaves(packed_leaves: pa.Table, depth: int) -> pa.Table:
    """Merge a passage's consecutive leaves that have the same `first_doc` into spans."""
    leaves = np.frombuffer(b"".join(packed_leaves["leaves"].to_numpy()), _LEAF_DTYPE)
    order = np.lexsort((leaves["offset"], leaves["passage"]))
    passage, offset, first_doc = (leaves[name][order] for name in _LEAF_DTYPE.names)
    is_boundary = (
        (np.diff(passage) != 0) | (np.diff(offset) != 1) | (np.diff(first_doc) != 0)
    )
    is_start = np.r_[True, is_boundary]
    is_end = np.r_[is_boundary, True]
    columns = [
        passage[is_start],
        first_doc[is_start],
        offset[is_start],
        offset[is_end] + depth,
    ]
    return pa.table(columns, ["passage", "first_doc", "start", "end"])
