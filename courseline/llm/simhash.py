"""Near-duplicate document detection using SimHash and sharded BK-trees.

Fingerprints within a small Hamming distance match on whole blocks of bits. Each fingerprint is
therefore assigned to one *bucket* per combination of blocks, and is only queried against the trees
of its own buckets. Buckets are hashed into bounded *shards*, whose trees are built on the executors.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from courseline.llm.arrays import merge_roots, pack, iter_rows, unpack
from courseline.llm.bk_tree import BKForest
from courseline.llm.components import connected_components
from courseline.llm.staging import lookup_join, workspace
from courseline.llm.texts import text_bytes
from courseline.operators.skew import salted_join
from courseline.sources.scratch import Scratch, stage

SHINGLE_SEED = 42

_EXPECTED_BUCKET_SIZE = 64
_BYTES_PER_TREE_NODE = 40


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of a UTF-8 text as a signed integer, or 0 if it has no words.

    A bit is set if it is set in the XXH64 of over half the shingles, counting duplicates. Shingles
    are ASCII case-insensitive, and a text shorter than `shingle_words` forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return (
        np.packbits(2 * bits.sum(axis=0, dtype=np.int32) > len(bits))
        .view(np.int64)
        .item()
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 8192,
) -> DataFrame:
    """Cluster documents by transitively linking fingerprints within `max_distance` bits.

    Returns one row per `doc_id` with its `fingerprint`, its `component_id` (the smallest id in its
    cluster) and `n_rows`, the number of input rows with that id. Each task holds the trees of about
    `tree_size` fingerprints at a time; this setting does not affect the result.

    Null and empty texts have fingerprint 0 and are clustered like any other. For duplicate ids, the
    text with the smallest hash is used. Rows with a null id are dropped, and an empty input returns
    an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 31"
        )

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes, "int64")
            )

    with workspace(docs.sparkSession) as scratch:
        hashed_docs = scratch.stage(
            docs.select(
                F.col("doc_id").cast("long"),
                _tiebreak_hash().alias("order"),
                text_bytes(),
            )
            .filter("doc_id IS NOT NULL")
            .mapInArrow(
                compute_fingerprints, "doc_id long, order long, fingerprint long"
            )
            .groupBy("doc_id")
            .agg(
                F.expr("min_by(fingerprint, order) AS fingerprint"),
                F.expr("count(*) AS n_rows"),
            )
        )
        nodes = scratch.stage(
            hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        edges = _find_duplicate_edges(nodes, max_distance, tree_size, scratch)
        doc_nodes = salted_join(hashed_docs, nodes, ["fingerprint"])
        return stage(
            lookup_join(
                doc_nodes, connected_components(edges, scratch), ["node"], "left"
            ).selectExpr(
                "doc_id",
                "fingerprint",
                "coalesce(component_id, node) AS component_id",
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `cluster_by_simhash` cluster.

    All columns are preserved, and rows sharing an id are deduplicated. Rows with a null id belong
    to no cluster and are all kept.
    """
    clusters = cluster_by_simhash(docs, shingle_words, max_distance)
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    duplicate_ids = clusters.filter("doc_id != component_id OR n_rows > 1").select(
        "doc_id"
    )
    unique_rows = lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti")
    repeated_canonical_ids = clusters.filter(
        "doc_id = component_id AND n_rows > 1"
    ).select("doc_id")
    deduplicated_rows = (
        lookup_join(rows, repeated_canonical_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(
            F.min_by(
                "row", F.struct(_tiebreak_hash("row.text"), F.to_json("row"))
            ).alias("row")
        )
    )
    return unique_rows.unionByName(deduplicated_rows).select("row.*")


def block_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` match on at least one.

    Differing bits affect at most `max_distance` blocks, so each mask covers all but that many. More
    blocks give more and wider masks; enough are used to limit collisions of unrelated fingerprints.
    """
    required_bits = math.log2(max(n_fingerprints / _EXPECTED_BUCKET_SIZE, 1))
    per_mask = next(
        (n for n in (1, 2, 3) if 64 * n / (n + max_distance) >= required_bits), 3
    )
    blocks = np.array_split(np.int64(1) << np.arange(64), per_mask + max_distance)
    return [
        int(np.bitwise_or.reduce(np.hstack(combo)))
        for combo in combinations(blocks, per_mask)
    ]


def _tiebreak_hash(text: str = "text") -> Column:
    return F.xxhash64(text_bytes(text))


def _find_duplicate_edges(
    nodes: DataFrame, max_distance: int, tree_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges with the same connected components as the set of all near-duplicate pairs."""
    forests = scratch.stage(
        _build_shard_forests(nodes, max_distance, tree_size, scratch)
    )
    # The parts of a skewed shard also search each other's trees. These are broadcast if their
    # combined size fits the broadcast threshold, and shuffled otherwise.
    split_forests = forests.filter("parts > 1")
    part_pairs = lookup_join(
        split_forests.selectExpr("shard", "part AS probe_part", "forest AS probes"),
        split_forests.select("shard", "part", "forest"),
        ["shard"],
        row_bytes=tree_size * _BYTES_PER_TREE_NODE,
    ).filter("probe_part < part")
    searches = forests.selectExpr("forest", "forest AS probes").unionByName(
        part_pairs.select("forest", "probes")
    )
    return searches.mapInArrow(
        partial(_search_forests, radius=max_distance), "node long, parent long"
    )


def _build_shard_forests(
    nodes: DataFrame, max_distance: int, tree_size: int, scratch: Scratch
) -> DataFrame:
    """Build one row of BK-trees per shard, or per part of a shard skewed by similar texts."""
    n_nodes = nodes.count()
    masks = block_masks(max_distance, n_nodes)
    n_shards = max(1, math.ceil(2 * n_nodes * len(masks) / tree_size))
    bucketed = (
        nodes.withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
        .selectExpr(
            "node", "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
        )
        .withColumn("shard", F.pmod("bucket", F.lit(n_shards)))
    )
    n_parts = F.ceil(F.count("*") / tree_size).alias("parts")
    skewed_shards = scratch.stage(
        bucketed.groupBy("shard").agg(n_parts).filter("parts > 1")
    )
    return (
        lookup_join(bucketed, skewed_shards, ["shard"], "left")
        .fillna({"parts": 1})
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .groupBy("shard", "part", "parts")
        .applyInArrow(
            _build_bk_forest, "shard long, part long, parts long, forest binary"
        )
    )


def _build_bk_forest(bucketed: pa.Table) -> pa.Table:
    fingerprints = bucketed["fingerprint"].to_numpy().view(np.uint64)
    forest = BKForest.build(bucketed["bucket"].to_numpy(), fingerprints)
    key = bucketed.select(["shard", "part", "parts"]).slice(0, 1)
    return key.append_column(
        "forest", pa.array([pack(bucketed["node"].to_numpy(), *forest)])
    )


def _search_forests(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each forest, merging matches incrementally to emit at most one edge per node."""
    for row in iter_rows(batches):
        nodes, *arrays = unpack(row["forest"])
        probe_nodes, buckets, fingerprints, *_ = unpack(row["probes"])
        ids, inverse = np.unique(
            np.concatenate([probe_nodes, nodes]), return_inverse=True
        )
        roots = np.arange(len(ids))
        for probes, matches in BKForest(*arrays).search(buckets, fingerprints, radius):
            roots = merge_roots(
                roots, inverse[probes], inverse[len(probe_nodes) + matches]
            )
        has_parent = ids[roots] != ids
        yield pa.record_batch(
            {"node": ids[has_parent], "parent": ids[roots][has_parent]}
        )
