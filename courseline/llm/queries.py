"""Run each corpus operator on the full tables in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courseline.llm import (
    embedding_dedup,
    language_model,
    licenses,
    mixing,
    nearest,
    packing,
    pii,
    simhash,
    substrings,
    toxicity,
)
from courseline.llm.pii_labelers import PII_KINDS
from courseline.llm.tokens import read_tokenizer
from courseline.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, name))


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the two labeled categories: low quality first, then toxic."""
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic"
    )
    documents = read_table(spark, data_dir, "documents")
    categories = ["low_quality", "toxic"]
    return toxicity.train_chain(documents, labels, categories, by_form=["low_quality"])


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with token id checksums."""
    pieces = packing.pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return simhash.cluster_by_simhash(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing word 13-grams seen in earlier documents."""
    return substrings.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized training mixture with rebalanced sources, one row per sampled copy."""
    mixture = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.select(
        "document.doc_id", "document.source", *mixture.drop("document").columns
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on 80% of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and its toxic and low-quality probabilities."""
    documents = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, train_toxicity_chain(spark, data_dir)
    ).select(
        "doc_id",
        (F.col("toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
        F.col("toxic").alias("toxic_probability"),
        F.col("low_quality").alias("low_quality_probability"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents")).drop("ids")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-matched spans."""
    detected = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    counts = (
        F.expr(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    return detected.withColumn(
        "certain", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *counts,
        F.sha2(_format_spans("certain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and its cluster representative."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrase_hits)) AS n_base",
        "array_min(phrase_hits.word) AS first_word",
        "array_max(phrase_hits.word) AS last_word",
        "array_join(array_sort(array_distinct(phrase_hits.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th vector, excluding itself."""
    vectors = nearest.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return nearest.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors)


def _format_spans(spans_col: str) -> Column:
    """Format spans as comma-separated kind:start:end entries, sorted by kind and start offset."""

    def with_sort_key(span: Column) -> Column:
        text = F.format_string("%s:%d:%d", span["kind"], span["start"], span["end"])
        kind_index = F.array_position(F.lit(list(PII_KINDS)), span["kind"])
        return F.struct(kind_index, span["start"], text.alias("text"))

    return F.array_join(
        F.sort_array(F.transform(spans_col, with_sort_key))["text"], ","
    )
