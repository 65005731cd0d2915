"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUTPUT

Each stage takes (spark, docs, data_dir) and processes the full output of the previous stage. Results
are written to Parquet and read back, so losing an executor recomputes at most one stage.
All stages process untruncated text, accept nulls in any column, and return empty output for empty
input. All but the last pass extra columns through unchanged, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from courseline.llm import mixing, pii, queries, simhash, toxicity
from courseline.session import build_session
from courseline.sources.folders import Folder
from courseline.sources.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in `data_dir`.

    Scores depend only on the text, so duplicates get the same result. Null and empty texts are kept.
    """
    chain = queries.train_toxicity_chain(spark, data_dir)
    return toxicity.drop_toxic(docs, chain, ["toxic"], queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of SimHash near-duplicates.

    Identical rows are deduplicated, null and empty texts form one group, and all null-id rows are kept.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute the length of modified texts.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pii.mask_personal_data(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample sources that exceed their temperature weight and keep the others in full.

    Samples without replacement to preserve deduplication. A null source is treated as a separate
    source, and a null or empty text counts as one token. Duplicate rows are kept or dropped together.
    """
    return mixing.mix_sources(docs, repeat=False).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens.

    All rows are packed, including duplicates. A null or empty text yields only the end token.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the packing manifest.

    Each stage writes to a subfolder of `output_dir` named after it, which must not already exist.
    Without `output_dir`, results are kept in the shared scratch folder until the application ends.
    """
    folder = Folder(spark, output_dir) if output_dir else Scratch(spark)
    docs = queries.read_table(spark, data_dir, "documents")
    for name, apply_stage in STAGES:
        result = apply_stage(spark, docs, data_dir)
        result.write.parquet((folder / name).path)
        docs = spark.read.schema(result.schema).parquet((folder / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("courseline-corpus"), args.data, args.output)


if __name__ == "__main__":
    main()
