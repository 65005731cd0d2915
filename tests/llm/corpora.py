"""Synthetic documents and shared helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names used by the operators that may collide with input columns.
CLASHING_COLUMNS = """
    _salt anchor block candidates carried cell component_id count draw epoch fingerprint found gap
    held_out lane n_tokens n_words node parcel partition row row_id score shard spans toxic unit
    vector weight words
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO",
    "é 😀 İ \x00 x\x1fy",
    "z" * 100_000,
]


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a 3-partition DataFrame from (doc_id, text[, source]) rows, plus CLASHING_COLUMNS."""
    df = make_df(spark, "doc_id long, text string, source string", rows)
    return with_clashing_columns(df.repartition(3))


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a heavily skewed word frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(n)) for n in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
