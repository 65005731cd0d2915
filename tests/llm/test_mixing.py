"""Tests for the temperature solver and weighted source sampling."""

import math
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from courseline.llm.mixing import mix_sources, solve_temperature
from tests.comparing import collect_row_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, split_words

SIZES = np.array([1e3, 1e4, 1e6])
SOURCES = np.array([2.0, 3.0, 1.0])


def weights_at(temperature):
    return SIZES**temperature.exponent / temperature.normaliser


def test_exponent_meets_target_entropy():
    weights = weights_at(solve_temperature(SIZES, SOURCES, 1, 2.0, math.inf))
    assert weights @ SOURCES == pytest.approx(1)
    assert -(weights * np.log2(weights)) @ SOURCES == pytest.approx(2.0)


def test_max_epochs_overrides_target_entropy():
    temperature = solve_temperature(SIZES, SOURCES, 0.5, 2.0, 3)
    assert max(weights_at(temperature) * temperature.budget / SIZES) == pytest.approx(3)


@pytest.mark.parametrize("entropy, exponent", [(0, 1), (9, 0)])
def test_unreachable_entropy_clamps_exponent(entropy, exponent):
    temperature = solve_temperature(SIZES, SOURCES, 1, entropy, math.inf)
    assert temperature.exponent == pytest.approx(exponent, abs=1e-9)


def test_sampling_meets_source_budgets_evenly_and_deterministically(spark, rng):
    sources = ["web"] * 900 + ["books"] * 90 + [""] * 20 + [None] * 20
    rows = [(n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [
        (5000, "twice", "web")
    ] * 2
    docs_df = documents(spark, rows)

    mixture_df = mix_sources(docs_df, max_epochs=30, block_tokens=500)

    assert mixture_df.select("document.*").columns == docs_df.columns
    columns = (
        "document.doc_id",
        "document.text",
        "document.source",
        "epoch",
        "position",
        "weight",
    )
    sampled = collect_row_counts(mixture_df, *columns)
    token_counts = Counter()
    weights = {}
    copies = Counter()
    for doc_id, text, source, _, _, weight in sampled.elements():
        token_counts[source] += len(split_words(text)) + 1
        weights[source] = weight
        copies[doc_id, text, source] += 1
    budget = sum(len(split_words(text)) + 1 for _, text, _ in rows)
    assert sum(weights.values()) == pytest.approx(1) and weights["web"] < 0.6
    for source, weight in weights.items():
        assert token_counts[source] == pytest.approx(weight * budget, abs=21)
        counts = [copies[row] for row in rows[:-2] if row[2] == source]
        assert max(counts) - min(counts) <= 1
    single_partition_df = mix_sources(
        docs_df.coalesce(1), max_epochs=30, block_tokens=500
    )
    assert collect_row_counts(single_partition_df, *columns) == sampled


@pytest.mark.parametrize(
    "given, kept_of_web",
    [
        ({"web": 100, "books": 100}, [100]),
        ({"web": 500, None: 1}, range(495, 501)),
        (
            {"web": 600, "books": 100, "news": 100, "code": 100, None: 1},
            range(250, 400),
        ),
    ],
)
def test_pipeline_downsamples_only_overrepresented_sources(spark, given, kept_of_web):
    rows = [
        (n, "a few words", source) for n, source in enumerate(Counter(given).elements())
    ]

    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect()

    source_counts = Counter(row.source for row in mixed)
    assert len({row.doc_id for row in mixed}) == len(mixed)
    assert source_counts["web"] in kept_of_web and source_counts == given | {
        "web": source_counts["web"]
    }


def test_handles_empty_input_and_rejects_infeasible_budget(spark):
    assert mix_sources(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(documents(spark, []), budget_share=2, max_epochs=1)
