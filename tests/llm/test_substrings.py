"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import re
from collections import Counter

import pytest

from courseline.llm import staging, substrings, suffix_tree
from courseline.llm.substrings import deduplicate_substrings
from courseline.sources.scratch import Scratch
from tests.building import make_df
from tests.comparing import collect_row_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words


def brute_force_deduplicate(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_by_ngram = {}
    rows_with_ids = [row for row in rows if row[0] is not None]
    for doc_id, text in sorted(rows_with_ids, key=lambda row: -row[0]):
        first_doc_by_ngram.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed.update(range(i, i + window))
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated_text


@pytest.mark.parametrize("window, group_size", [(13, 40), (2, 100_000)])
def test_deduplication_matches_brute_force(spark, rng, window, group_size):
    common = generate_text(rng, 14)
    short = generate_text(rng, 12)
    long = generate_text(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "la " * 300,
        "la " * 13,
        long,
        long[9000:9600],
        common.upper(),
    ]
    texts += [generate_text(rng, 60, vocabulary=3) for _ in range(15)]
    for _ in range(70):
        middle = rng.choice(
            [common, common, common, short, common.replace(" ", "\n\t")]
        )
        texts.append(
            f"{generate_text(rng, rng.randrange(9), 4)} {middle} {generate_text(rng, rng.randrange(9), 4)}"
        )
    rows = list(zip(rng.sample(range(-(2**62), 2**62, 2**50), len(texts)), texts))
    rows += [
        rows[-1],
        (rows[-2][0], f"other {common}"),
        (None, common),
        (7, generate_text(rng, 20) * 3),
    ]

    result_df = deduplicate_substrings(documents(spark, rows), window, group_size)

    columns = ("doc_id", "n_words", "n_removed", "text")
    assert collect_row_counts(result_df, *columns) == Counter(
        brute_force_deduplicate(rows, window)
    )


def test_reports_maximal_repeat_with_first_document_id(spark, rng):
    passage = generate_text(rng, 55)
    rows = [(4, f"a {passage} b"), (6, f"c d {passage} e"), (9, passage)]
    actual = dict(
        deduplicate_substrings(documents(spark, rows))
        .select("doc_id", "repeats")
        .collect()
    )
    assert actual == {4: [], 6: [(2, 57, 4)], 9: [(0, 55, 4)]}


@pytest.mark.parametrize("literals", [staging.MAX_LITERALS, 0])
def test_suffix_group_size_is_bounded_with_skewed_prefixes(
    spark, monkeypatch, literals
):
    monkeypatch.setattr(staging, "MAX_LITERALS", literals)
    rows = [(n, f"the same old words the w{n} the x y z", 10, n, n) for n in range(600)]
    schema = "passage long, text string, n_words int, first_doc long, last_doc long"
    with Scratch(spark) as scratch:
        suffixes_df = suffix_tree._partition_suffixes(
            make_df(spark, schema, rows), 4, 50, scratch
        )
        sizes = Counter(row.group for row in suffixes_df.collect())
    assert sum(sizes.values()) == 600 * 7 and max(sizes.values()) <= 100


def capture_materialized_steps(spark, monkeypatch, rows, group_size):
    """Return the maximal repeats and the optimized plan and row count of each materialized step."""
    steps = []
    schema = "passage long, text string, n_words int, first_doc long, last_doc long"
    with Scratch(spark) as scratch:

        def stage_and_record(df):
            staged_df = Scratch.stage(scratch, df)
            steps.append(
                (df._jdf.queryExecution().optimizedPlan().toString(), staged_df.count())
            )
            return staged_df

        monkeypatch.setattr(scratch, "stage", stage_and_record)
        passages_df = make_df(spark, schema, rows).coalesce(2)
        repeats_df = suffix_tree.find_maximal_repeats(
            passages_df, 13, group_size, 2, scratch
        )
        return (
            collect_row_counts(repeats_df, "passage", "start", "end", "first_doc"),
            steps,
        )


def test_skewed_prefix_is_looked_up_once_across_extensions(spark, monkeypatch):
    rows = [(n, f"a b c d e f g h own{n // 2} i j k l", 13, n, n) for n in range(60)]

    repeats, steps = capture_materialized_steps(spark, monkeypatch, rows, group_size=50)

    assert repeats == Counter((n, 0, 13, n - n % 2) for n in range(60))
    last_plan, _ = steps[-1]
    assert list(Counter(re.findall(r"= (-?\d{12,})", last_plan)).values()) == [
        1,
        1,
        1,
        1,
    ]
    assert all(plan.count("MapInArrow") == 1 for plan, _ in steps)


def test_long_repeat_is_not_materialized_as_one_row_per_word(spark, monkeypatch):
    text = " ".join(f"w{n}" for n in range(50_000))
    rows = [(0, text, 50_000, 3, 3), (1 << 33, f"other {text}", 50_001, 8, 8)]

    repeats, steps = capture_materialized_steps(
        spark, monkeypatch, rows, group_size=100_000
    )

    assert repeats == Counter([(0, 0, 50_000, 3), (1 << 33, 1, 50_001, 3)])
    assert sum(row_count for _, row_count in steps) <= 8


def test_task_retry_emits_same_anchors_regardless_of_row_order(spark, rng):
    passage = generate_text(rng, 30)
    rows = [(n // 2, n, f"{generate_text(rng, 20)} {passage}") for n in range(40)]

    def collect_anchors(rows):
        texts_df = make_df(
            spark, "doc_id long, text_key long, text string", rows
        ).coalesce(1)
        texts_df = texts_df.withColumn("text", texts_df["text"].cast("binary"))
        return collect_row_counts(substrings._build_anchor_rows(texts_df, 13))

    assert collect_anchors(rows) == collect_anchors(rng.sample(rows, len(rows)))


def test_handles_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()
