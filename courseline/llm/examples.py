"""Draw a bounded sample of labelled texts and select discriminative terms for each category.

The sample's bag-of-words features stay in shared scratch storage. Spark counts and ranks the terms,
and only the entries for the few selected terms are collected for model fitting.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courseline.llm.arrays import group_indices, to_matrix, pack, iter_rows, unpack
from courseline.llm.bags import CHUNK_BYTES, Bags
from courseline.llm.texts import text_chunks, text_or_empty
from courseline.sources.scratch import Scratch

UNKNOWN_LABEL = -1

_TERM_BUCKETS = 32
_TOP_TERMS_SCHEMA = pa.schema(
    dict.fromkeys(["category", "held_out", "term"], pa.int32())
    | dict.fromkeys(["ratio", "surprise"], pa.float64())
)


class Terms(NamedTuple):
    """Sorted terms and the log ratio of their frequencies in positive versus negative texts."""

    terms: np.ndarray
    ratios: np.ndarray


class Examples(NamedTuple):
    """Staged examples, each with a `fold` and per-category `targets` of 1, 0 or UNKNOWN_LABEL.

    `labels` has one row per text. `parcels` has one row per chunk of texts, with serialized `Bags`.
    """

    labels: DataFrame
    parcels: DataFrame
    categories: int
    folds: int

    def telling_terms(self, limit: int) -> dict[tuple[int, int], Terms]:
        """Return the top `limit` terms for the positive class, per category and held-out fold.

        Fold index `folds` is empty, so holding it out selects terms from the full sample.
        """
        doc_counts = np.zeros((self.categories, self.folds, 2))
        targets = self.labels.select(
            "fold", F.posexplode("targets").alias("category", "target")
        )
        strata = targets.where(F.col("target") != UNKNOWN_LABEL).groupBy(
            "category", "fold", "target"
        )
        for category, fold, target, count in strata.count().collect():
            doc_counts[category, fold, target] = count
        candidates = (
            self.parcels.mapInArrow(
                partial(_count_document_frequencies, doc_counts.shape),
                "bucket long, parcel binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _select_top_terms(bucket, doc_counts, limit),
                from_arrow_schema(_TOP_TERMS_SCHEMA),
            )
            .toArrow()
            .sort_by([("surprise", "descending"), ("term", "ascending")])
        )

        def get_top_terms(category: int, held_out: int) -> Terms:
            predicate = (pc.field("category") == category) & (
                pc.field("held_out") == held_out
            )
            selected = candidates.filter(predicate).slice(0, limit).sort_by("term")
            return Terms(selected["term"].to_numpy(), selected["ratio"].to_numpy())

        return {
            key: get_top_terms(*key)
            for key in np.ndindex(self.categories, self.folds + 1)
        }

    def fetch(self, vocabulary: np.ndarray) -> tuple[Bags, np.ndarray, np.ndarray]:
        """Collect the bags (restricted to `vocabulary`), targets and folds of all texts."""
        filtered = self.parcels.mapInArrow(
            partial(_filter_to_vocabulary, vocabulary=vocabulary), "parcel binary"
        )
        parts = [unpack(payload) for (payload,) in filtered.collect()]
        folds = np.concatenate([np.empty(0, int), *(part[0] for part in parts)])
        targets = np.vstack(
            [np.empty((0, self.categories), int), *(part[1] for part in parts)]
        )
        return Bags.stacked([Bags(*part[2:]) for part in parts]), targets, folds


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int,
    max_rows: int,
    max_bytes: int,
    scratch: Scratch,
) -> Examples:
    """Sample up to `max_rows` distinct labelled texts, stopping once `max_bytes` is reached.

    The last text may overshoot the byte limit. Folds are assigned by text hash, so duplicates
    cannot leak between training and validation data.
    """
    target_names = [f"target_{position}" for position in range(len(categories))]
    target_aggs = [F.max(name).alias(name) for name in target_names]
    targets = (labels[name].cast("boolean").cast("int") for name in categories)
    sampled_labels = (
        labels.select(
            "doc_id", *(F.coalesce(target, F.lit(UNKNOWN_LABEL)) for target in targets)
        )
        .toDF("doc_id", *target_names)
        .groupBy("doc_id")
        .agg(*target_aggs)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = scratch.stage(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.array(*target_aggs).alias("targets"))
        .selectExpr("*", "xxhash64(text) AS draw", "octet_length(text) AS bytes")
    )
    preceding_bytes = F.sum("bytes").over(Window.orderBy("draw")) - F.col("bytes")
    within_budget = sample.select("draw", preceding_bytes.alias("before")).where(
        F.col("before") < max_bytes
    )
    cutoff_hash = within_budget.agg(F.max("draw")).first()[0]
    sample = sample.where(F.col("draw") <= cutoff_hash).withColumn(
        "fold", F.pmod("draw", folds)
    )
    packed_examples = scratch.stage(sample.mapInArrow(_pack_examples, "parcel binary"))
    return Examples(
        sample.select("fold", "targets"), packed_examples, len(categories), folds
    )


def _pack_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, CHUNK_BYTES):
        bags = Bags.of(chunk["text"].to_pylist())
        payload = pack(chunk["fold"].to_numpy(), to_matrix(chunk["targets"]), *bags)
        yield pa.record_batch({"parcel": [payload]})


def _unpack_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, Bags]]:
    for row in iter_rows(batches):
        folds, targets, *arrays = unpack(row["parcel"])
        yield folds, targets, Bags(*arrays)


def _count_document_frequencies(
    strata_shape: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count each chunk's document frequencies by category, fold and target, bucketed by term."""
    for folds, targets, bags in _unpack_examples(batches):
        terms, term_indices = np.unique(bags.terms, return_inverse=True)
        doc_freqs = np.zeros((*strata_shape, len(terms)), np.min_scalar_type(bags.size))
        for category, fold, target in np.ndindex(strata_shape):
            in_stratum = ((folds == fold) & (targets[:, category] == target))[bags.rows]
            doc_freqs[category, fold, target] = np.bincount(
                term_indices[in_stratum], minlength=len(terms)
            )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "bucket": bucket,
                    "parcel": pack(terms[indices], doc_freqs[..., indices]),
                }
                for bucket, indices in group_indices(terms % _TERM_BUCKETS)
            ],
            pa.schema({"bucket": pa.int64(), "parcel": pa.binary()}),
        )


def _select_top_terms(bucket: pa.Table, doc_counts: np.ndarray, limit: int) -> pa.Table:
    """Select a bucket's terms that are overrepresented in positive texts relative to negative ones.

    Keeps the `limit` most statistically significant terms per category and held-out fold.
    """
    parts = [unpack(payload.as_py()) for payload in bucket["parcel"]]
    terms = np.unique(np.concatenate([chunk_terms for chunk_terms, _ in parts]))
    doc_freqs = np.zeros((*doc_counts.shape, len(terms)), np.int32)
    for chunk_terms, counts in parts:
        doc_freqs[..., np.searchsorted(terms, chunk_terms)] += counts
    n_categories, n_folds, _ = doc_counts.shape
    results = []
    for category, held_out in np.ndindex(n_categories, n_folds + 1):
        train_mask = np.arange(n_folds) != held_out
        neg_freqs, pos_freqs = doc_freqs[category, train_mask].sum(axis=0)
        n_negative, n_positive = np.maximum(
            doc_counts[category, train_mask].sum(axis=0), 1
        )
        expected = (neg_freqs + 0.5) * n_positive / n_negative
        candidates = np.flatnonzero(pos_freqs > np.maximum(expected, 1))
        log_ratios = np.log(pos_freqs[candidates] / expected[candidates])
        significance = pos_freqs[candidates] * (log_ratios - 1) + expected[candidates]
        top = np.argsort(-significance, kind="stable")[:limit]
        key_columns = [np.full(len(top), category), np.full(len(top), held_out)]
        columns = [
            *key_columns,
            terms[candidates[top]],
            log_ratios[top],
            significance[top],
        ]
        results.append(pa.table(columns, schema=_TOP_TERMS_SCHEMA))
    return pa.concat_tables(results)


def _filter_to_vocabulary(
    batches: Iterable[pa.RecordBatch], vocabulary: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for folds, targets, bags in _unpack_examples(batches):
        yield pa.record_batch(
            {"parcel": [pack(folds, targets, *bags.among(vocabulary))]}
        )
