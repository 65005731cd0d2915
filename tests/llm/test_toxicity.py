"""Tests for the classifier chain's held-out accuracy. The abusive words are synthetic test data."""

import math
from collections import Counter

import pytest

from courseline.llm.bags import Bags
from courseline.llm.examples import sample_examples
from courseline.llm.toxicity import drop_toxic, score_toxicity, train_chain
from courseline.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import collect_row_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

INSULTS = ["blorf", "snarg", "grutch"]
THREATS = ["zappinate", "zappinator", "zappinating"]
CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, severe int"


def generate_labelled_examples(rng, first_id, count):
    for doc_id in range(first_id, first_id + count):
        is_insult = rng.random() < 0.3
        is_threat = rng.random() < 0.3
        words = generate_text(rng, rng.randrange(5, 150)).split()
        words += rng.choices(INSULTS, k=2 * is_insult) + rng.choices(
            THREATS, k=2 * is_threat
        )
        rng.shuffle(words)
        yield doc_id, " ".join(words), int(is_insult), int(is_threat), int(
            is_insult and is_threat
        )


def test_chain_learns_each_category_and_conditions_on_previous_categories(spark, rng):
    train_rows = list(generate_labelled_examples(rng, 0, 900))
    test_rows = list(generate_labelled_examples(rng, 1000, 200))
    labels = [(row[0], *row[2:]) for row in train_rows]
    labels += [labels[0], (1, None, None, None), (None, 1, 1, 1), (99_999, 1, 1, 1)]
    docs_df = documents(spark, [row[:2] for row in train_rows + train_rows[:5]])

    chain = train_chain(
        docs_df, make_df(spark, LABELS_SCHEMA, labels), CATEGORIES, max_examples=700
    )

    assert min(chain.accuracy.values()) > 0.95
    assert (chain.links[2].earlier_weights > 1).all()
    scored = score_toxicity(
        documents(spark, [row[:2] for row in test_rows]), chain
    ).collect()
    predictions = {
        row.doc_id: tuple(round(probability) for probability in row[1:])
        for row in scored
    }
    assert sum(predictions[row[0]] == row[2:] for row in test_rows) >= 196

    clean_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (1, "twice"),
        (1, "twice"),
    ]
    clean_rows.append((2, generate_text(rng, 30_000)))
    toxic_rows = [
        (3, f"{generate_text(rng, 30_000)} BLORF, snarg!"),
        (4, "zappinated zappinates zappinably"),
    ]
    mixed_df = documents(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(mixed_df, chain, ["insult", "threat"])
    assert filtered_df.columns == mixed_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _ in clean_rows
    )


def test_only_by_form_categories_use_capitalisation_and_repetition_features(spark, rng):
    def generate_example(doc_id):
        text = generate_text(rng, rng.randrange(30, 150))
        is_spam = rng.random() < 0.3
        if is_spam:
            text = rng.choice(
                [
                    text.upper(),
                    text.replace(" ", "!! "),
                    f"{generate_text(rng, 1)} " * 40,
                ]
            )
        return doc_id, text, int(is_spam)

    train_rows = [*map(generate_example, range(400))]
    test_rows = [*map(generate_example, range(400, 600))]
    labels = [(doc_id, is_spam, is_spam) for doc_id, _, is_spam in train_rows]
    chain = train_chain(
        documents(spark, [row[:2] for row in train_rows]),
        make_df(spark, "doc_id long, by_words int, spam int", labels),
        ["by_words", "spam"],
        by_form=["spam"],
    )

    assert chain.accuracy["by_words"] < 0.85 and chain.accuracy["spam"] > 0.98
    assert not chain.links[0].form_weights.any()
    scored = score_toxicity(
        documents(spark, [row[:2] for row in test_rows]), chain
    ).collect()
    assert {row.doc_id: round(row.spam) for row in scored} == {
        row[0]: row[2] for row in test_rows
    }


def test_feature_selection_matches_reference_and_excludes_held_out_fold(spark, rng):
    examples = list(generate_labelled_examples(rng, 0, 120))
    docs_df = documents(spark, [row[:2] for row in examples])
    labels_df = make_df(spark, LABELS_SCHEMA, [(row[0], *row[2:]) for row in examples])
    with Scratch(spark) as scratch:
        actual = sample_examples(
            docs_df, labels_df, ["insult"], 2, 200, 1 << 20, scratch
        ).telling_terms(30)

    fold_by_doc = dict(
        docs_df.selectExpr("doc_id", "pmod(xxhash64(text), 2)").collect()
    )
    for held_out in range(3):
        train_rows = [row for row in examples if fold_by_doc[row[0]] != held_out]
        negative, positive = (
            Bags.of([row[1] for row in train_rows if row[2] == n]) for n in (0, 1)
        )
        negative_counts, ranked = Counter(negative.terms.tolist()), []
        for term, count in Counter(positive.terms.tolist()).items():
            expected = (negative_counts[term] + 0.5) * positive.size / negative.size
            if count > max(expected, 1):
                ranked.append(
                    (-(count * (math.log(count / expected) - 1) + expected), term)
                )
        assert actual[0, held_out].terms.tolist() == sorted(
            term for _, term in sorted(ranked)[:30]
        )


@pytest.mark.parametrize("labels", [[], [(1, 0, None, 0)]])
def test_no_documents_are_flagged_without_positive_examples(spark, labels):
    docs_df = documents(spark, [(1, None), (2, "blorf")])
    chain = train_chain(
        docs_df,
        make_df(spark, LABELS_SCHEMA, labels),
        CATEGORIES,
        by_form=CATEGORIES[:2],
    )
    assert drop_toxic(docs_df, chain, CATEGORIES).count() == 2
    assert score_toxicity(documents(spark, []), chain).isEmpty()
