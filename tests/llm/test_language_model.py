"""Tests for the Pitman-Yor sampler's distribution and the language model's normalisation and fit."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from courseline.llm import bigrams
from courseline.llm.arrays import pack, unpack
from courseline.llm.language_model import score_documents
from courseline.llm.seating import PitmanYor, log_stirling
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, documents, split_words


def compute_mean_and_std(log_weights):
    table_counts = np.arange(1, len(log_weights) + 1)
    weights = np.exp(log_weights - log_weights.max())
    mean = table_counts @ weights / weights.sum()
    return mean, math.sqrt((table_counts - mean) ** 2 @ weights / weights.sum())


def test_pack_unpack_round_trip():
    arrays = [
        np.array([0, 2**64 - 1], "u8"),
        np.arange(-3, 3),
        np.arange(0),
        np.eye(3),
        np.ones(1, "i4"),
    ]
    for actual, expected in zip(unpack(pack(*arrays)), arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("customers", [2, 9, 64, 65, 1500])
@pytest.mark.parametrize("pull", [0.05, 4.0, 300.0])
def test_table_counts_match_stirling_distribution(customers, pull):
    process = PitmanYor(0.8, 1.0)
    rng = np.random.default_rng(0)
    samples = process.draw_tables(
        np.full(20_000, customers), np.full(20_000, pull), rng
    )
    stirling = log_stirling(0.8, customers)[customers, 1:]
    mean, std = compute_mean_and_std(stirling + np.arange(customers) * math.log(pull))
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.1)


def test_parallel_sampler_matches_sequential_gibbs_sampler(rng):
    process = PitmanYor(0.6, 2.0)
    customers = np.array([12, 5, 1])
    base_probs = np.array([0.3, 0.05, 0.2])
    sizes = [[count] for count in customers]
    sequential_samples = []
    for _ in range(3000):
        for dish in np.repeat(range(3), customers):
            dish_tables = sizes[dish]
            dish_tables[rng.choices(range(len(dish_tables)), dish_tables)[0]] -= 1
            dish_tables[:] = filter(None, dish_tables)
            new_table_weight = (
                process.strength + process.discount * sum(map(len, sizes))
            ) * base_probs[dish]
            weights = [size - process.discount for size in dish_tables] + [
                new_table_weight
            ]
            dish_tables.append(0)
            dish_tables[rng.choices(range(len(dish_tables)), weights)[0]] += 1
            dish_tables[:] = filter(None, dish_tables)
        sequential_samples.append(list(map(len, sizes)))

    np_rng = np.random.default_rng(0)
    parallel_samples = [np.ones(3, int)]
    for _ in range(800):
        new_table_weights = (
            process.draw_openness(parallel_samples[-1].sum(), np_rng) * base_probs
        )
        parallel_samples.append(
            process.draw_tables(customers, new_table_weights, np_rng)
        )
    assert np.mean(parallel_samples, axis=0) == pytest.approx(
        np.mean(sequential_samples, axis=0), rel=0.07
    )


def test_model_has_exact_counts_is_normalised_and_beats_unigram_baseline(spark, rng):
    def generate_markov_text():
        state = rng.randrange(12)
        return " ".join(
            f"W{(state := (state + rng.choice([1, 1, 1, 2])) % 12)}" for _ in range(40)
        )

    training = [
        *EDGE_CASE_TEXTS[:-1],
        *(generate_markov_text() for _ in range(150)),
        *["la " * 200] * 30,
    ]
    counts = Counter(
        word for text in training for word in [*split_words(ascii_lower(text)), None]
    )
    # Each probe ends in an out-of-vocabulary word, so end-of-text backs off to the unigram level.
    next_words = [word for word in counts if word] + ["unseen"]
    probes = [
        f"{context} {word} unseen"
        for context in ("w3", "unseen")
        for word in next_words
    ]
    texts = [*probes, "w3", "unseen", *(generate_markov_text() for _ in range(20))]
    rows = [
        *enumerate(training, 1000),
        *enumerate(texts),
        (-1, "w1"),
        (-1, "w1"),
        (None, "lost"),
    ]

    scored_df = score_documents(
        documents(spark, rows), F.col("doc_id") < 1000, samples=1, cell_bytes=6000
    )

    actual = {row.doc_id: row for row in scored_df.collect()}
    total = sum(counts.values())
    assert actual.pop(-1).n_tokens == 4 and len(actual) == len(rows) - 3
    for doc_id, text in rows[:-3]:
        freqs = [counts[word] for word in [*split_words(ascii_lower(text)), None]]
        base_score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1))) for n in freqs
        )
        assert actual[doc_id][1:5] == (
            doc_id < 1000,
            len(freqs),
            np.count_nonzero(freqs),
            total,
        )
        assert actual[doc_id].base_score == pytest.approx(base_score, rel=1e-12)

    # The probability ratio of a probe pair is proportional to P(word | w3) / P_unigram(word). It is
    # the same for all words that never followed w3 in training, and larger for the two that did.
    scores = np.array([actual[n].score for n in range(len(probes))]).reshape(2, -1)
    lift = dict(zip(next_words, scores[0] - scores[1]))
    assert lift.pop("w4") > lift.pop("w5") > max(lift.values()) + 1
    assert max(lift.values()) == pytest.approx(min(lift.values()), abs=1e-9)
    held_out = [actual[n] for n in range(len(probes) + 2, len(texts))]
    assert all(
        row.score > row.base_score and 1.3 < row.perplexity < 3.5 for row in held_out
    )


def test_text_probabilities_sum_to_one_with_multi_hop_fan_out(spark, monkeypatch):
    monkeypatch.setattr(bigrams, "MAX_FAN_OUT", 2)
    training = [(-n, text) for n, text in enumerate(["", "", "a", "a a"] * 60, 1)]
    all_texts = [
        " ".join(bin(n)[3:]).replace("0", "a").replace("1", "b") for n in range(1, 4096)
    ]
    docs_df = documents(spark, [*training, *enumerate(all_texts)])
    process = PitmanYor(0.3, 1.0)
    scored_df = score_documents(
        docs_df, F.col("doc_id") >= 0, process, process, 0, cell_bytes=10_000
    )
    assert (
        0.998
        < scored_df.filter("held_out").agg(F.sum(F.pow(10, "score"))).first()[0]
        <= 1
    )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(
        documents(spark, []), F.lit(None), burn_in=0, samples=1
    ).isEmpty()
    scored_df = score_documents(
        documents(spark, [(1, "a " * 50_000)]), F.lit(True), burn_in=0, samples=1
    )
    assert scored_df.collect() == [(1, True, 50_001, 0, 0, 0.0, 0.0, 1.0)]
