"""Exact substring deduplication: remove passages that already appear in an earlier document.

Duplicates are found with a suffix tree. Most of a corpus is unique and would only add shallow
leaves, so a prefilter first selects candidate passages that could reach a deep node. Each window of
words has an *anchor* (a minimizer): the smallest hash among its half-windows. Equal windows have
equal anchors, so a window whose anchor occurs in no other document can safely be skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courseline.llm.arrays import expand_ranges, run_starts
from courseline.llm.staging import lookup_join, workspace
from courseline.llm.suffix_tree import find_maximal_repeats
from courseline.llm.texts import text_bytes, text_chunks, word_hashes
from courseline.sources.scratch import Scratch, stage

_CHUNK_BYTES = 4 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.int64(),
        "position": pa.int32(),
        "n_words": pa.int32(),
        "text": pa.binary(),
    }
)


def deduplicate_substrings(
    docs: DataFrame, window: int = 13, group_size: int = 100_000, waves: int = 2
) -> DataFrame:
    """Remove every run of `window` words that also appears in a document with a smaller id.

    Returns `doc_id`, `repeats` (word `start`, exclusive `end`, and the `first_doc` containing
    them), `n_words`, `n_removed`, and the remaining words as single-spaced `text`. Matching is
    exact and uses the original input. Each task builds the subtrees of about `group_size` suffixes
    at a time, and more `waves` reduce disk usage; neither setting affects the result.

    Each input row produces one output row. Null text is treated as empty, and texts shorter than
    the window keep all their words. Repeats within a document, or between rows with the same id,
    are kept. Rows with a null id cannot be ordered, so they neither lose words nor cause removals.
    """
    if min(window, group_size, waves) < 1:
        raise ValueError("window, group_size and waves must be positive")
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    with workspace(docs.sparkSession) as scratch:
        occurrences = _find_candidate_passages(
            texts.where("doc_id IS NOT NULL"), window, scratch
        )
        passages = scratch.stage(
            occurrences.groupBy("digest", "n_words", "text")
            .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
            .withColumn("passage", F.monotonically_increasing_id())
        )
        spans = find_maximal_repeats(passages, window, group_size, waves, scratch)
        spans_by_digest = scratch.stage(
            spans.join(passages.select("passage", "digest"), "passage")
        )
        repeat = F.expr(
            "struct(position + start AS start, position + end AS end, first_doc)"
        )
        repeats = stage(
            lookup_join(occurrences.drop("text"), spans_by_digest, ["digest"])
            .where("first_doc < doc_id")
            .groupBy("doc_id", "text_key")
            .agg(F.sort_array(F.collect_set(repeat)).alias("repeats"))
        )
    annotated = texts.join(repeats, ["doc_id", "text_key"], "left").select(
        "doc_id", F.coalesce("repeats", F.array()).alias("repeats"), "text"
    )
    schema = f"{annotated.drop('text').schema.toDDL()}, n_words long, n_removed long, text binary"
    return annotated.mapInArrow(_remove_duplicate_spans, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return the maximal passages whose windows all pass the prefilter, keyed by content hash."""
    anchors = _build_anchor_rows(texts, window)
    by_anchor = Window.partitionBy("anchor")
    in_multiple_docs = F.min("doc_id").over(by_anchor) < F.max("doc_id").over(by_anchor)
    candidates = scratch.stage(
        anchors.withColumn("shared", in_multiple_docs | (F.col("windows") < 0))
        .where("shared")
        .groupBy("doc_id")
        .agg(F.collect_set(F.abs("windows")).alias("windows"))
    )
    return scratch.stage(
        texts.join(candidates, "doc_id")
        .mapInArrow(
            partial(_extract_passages, window=window),
            from_arrow_schema(_PASSAGE_SCHEMA),
        )
        .withColumns(
            {"digest": F.unhex(F.md5("text")), "text": F.col("text").cast("string")}
        )
    )


def _build_anchor_rows(texts: DataFrame, window: int) -> DataFrame:
    """Apply `_compute_anchors` to all texts, independent of row order within a partition.

    A row's shuffle key depends on the other texts in its chunk. Without the sort, a task retried
    after executor loss could send the row to a reducer that has already finished.
    """
    sorted_texts = texts.sortWithinPartitions("doc_id", "text_key").select(
        "doc_id", "text"
    )
    return sorted_texts.mapInArrow(
        partial(_compute_anchors, window=window),
        "anchor long, doc_id long, windows long",
    )


def _compute_anchors(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor; `windows` is first * 2**32 + count.

    An anchor shared by two documents in a chunk has already passed the prefilter, which is flagged
    by a negative `windows`. Only one of its rows keeps the anchor, to match against other chunks,
    and the rest are salted. This avoids skew when a passage appears in most documents.
    """
    half = (window + 1) // 2
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        hashes = [word_hashes(text.split()) for text in chunk["text"].to_pylist()]
        sizes = np.array([len(words) for words in hashes])
        starts = np.cumsum(sizes) - sizes
        row, position = expand_ranges(starts, np.maximum(sizes - window + 1, 0))
        if not len(row):
            continue
        half_hashes = reduce(
            lambda acc, x: acc * _HASH_MULTIPLIER + x,
            _sliding_window_columns(np.concatenate(hashes), half),
        )
        anchor = reduce(
            np.minimum, _sliding_window_columns(half_hashes, window - half + 1)
        )[position]

        runs = np.flatnonzero(
            np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]
        )
        windows = (position[runs] - starts[row[runs]]) << 32 | np.diff(
            runs, append=len(row)
        )
        order = np.argsort(anchor[runs])
        anchor = anchor[runs][order]
        windows = windows[order]
        doc_id = chunk["doc_id"].to_numpy()[row[runs][order]]

        first_idx = run_starts(anchor)
        is_shared = np.minimum.reduceat(doc_id, first_idx) < np.maximum.reduceat(
            doc_id, first_idx
        )
        is_candidate = np.repeat(is_shared, np.diff(first_idx, append=len(anchor)))
        salted_keys = (
            anchor + doc_id.view(np.uint64) + np.uint64(1)
        ) * _HASH_MULTIPLIER
        for keys, spans, rows in (
            (
                anchor,
                windows,
                np.r_[np.flatnonzero(~is_candidate), first_idx[is_shared]],
            ),
            (salted_keys, -windows, np.flatnonzero(is_candidate)),
        ):
            rows = rows[np.argsort(order[rows])]
            columns = [keys[rows].view(np.int64), doc_id[rows], spans[rows]]
            yield pa.record_batch(columns, ["anchor", "doc_id", "windows"])


def _sliding_window_columns(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Yield the columns of the matrix whose rows are the sliding windows of `width` values."""
    return (values[shift : len(values) - width + 1 + shift] for shift in range(width))


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking positions in any range [start, end)."""
    opened, closed = (
        np.bincount(bounds, minlength=size)[:size] for bounds in (starts, ends)
    )
    return np.cumsum(opened - closed) > 0


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        records = []
        for row, windows in zip(
            chunk.drop_columns("windows").to_pylist(), chunk["windows"]
        ):
            words = row["text"].split()
            first, count = np.divmod(windows.values.to_numpy(), 1 << 32)
            mask = _coverage_mask(max(0, len(words) - window + 1), first, first + count)
            for start, stop in np.flatnonzero(
                np.diff(mask, prepend=0, append=0)
            ).reshape(-1, 2):
                passage = words[start : stop + window - 1]
                text = b" ".join(passage)
                records.append(
                    row | {"position": start, "n_words": len(passage), "text": text}
                )
        yield pa.RecordBatch.from_pylist(records, _PASSAGE_SCHEMA)


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        n_words, n_removed, deduped_texts = [], [], []
        for text, repeats in zip(chunk["text"].to_pylist(), chunk["repeats"]):
            kept_words = words = text.split()
            if len(repeats):
                starts, ends = (
                    repeats.values.field(name).to_numpy() for name in ("start", "end")
                )
                kept_words = list(
                    compress(
                        words, (~_coverage_mask(len(words), starts, ends)).tolist()
                    )
                )
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept_words))
            deduped_texts.append(b" ".join(kept_words))
        columns = [chunk["doc_id"], chunk["repeats"], n_words, n_removed, deduped_texts]
        yield pa.record_batch(
            columns, ["doc_id", "repeats", "n_words", "n_removed", "text"]
        )
