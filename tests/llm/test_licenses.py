"""Tests for license detection, including a brute-force check of the filtered containment join."""

from collections import Counter

import pytest

from courseline.llm.licenses import containment_join, scan_licenses
from tests.building import make_df
from tests.comparing import collect_row_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, rng, threshold):
    notices = [
        (f"n{n}", generate_text(rng, rng.randint(2, 12), 30).split()) for n in range(12)
    ]
    vocab = {word for _, words in notices for word in words}
    blocks = [
        sorted(vocab & {*generate_text(rng, rng.randrange(50), 30).split()})
        for _ in range(400)
    ]
    blocks_df = make_df(spark, "block long, tokens array<string>", enumerate(blocks))

    result_df = containment_join(blocks_df, notices, threshold)

    scored_pairs = (
        (block_id, label, len({*block} & {*words}) / len({*words}))
        for block_id, block in enumerate(blocks)
        for label, words in notices
    )
    expected = Counter(pair for pair in scored_pairs if pair[2] >= threshold)
    assert (
        expected
        and collect_row_counts(result_df, "block", "label", "containment") == expected
    )


def test_detects_wrapped_and_modified_notice_at_any_offset(spark, rng):
    notice = "PERMISSION is hereby\n * granted, free of charge,\n * to anyone obtaining a copy"
    rows = [
        (n, f"{generate_text(rng, n)} {notice} {generate_text(rng, n % 3 * 9)}")
        for n in [*range(50), 30_000]
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert {(*row.labels, row.score) for row in actual} == {("mit", 11 / 13)}


def test_detects_full_license_text_without_relaxing_name_matching(spark, rng):
    # Both licenses are synthetic test data.
    clauses = [f"clause{n}" for n in range(150)]
    templates = [("long", " ".join(clauses)), ("short", "Tiny Open License")]
    amended = " ".join([*clauses[:70], "except", "on", "sundays", *clauses[85:]])
    rows = [
        (n, f"{generate_text(rng, n)} {amended} {generate_text(rng, 300)}")
        for n in range(0, 600, 37)
    ]
    scattered_name = (
        f"tiny {generate_text(rng, 40)} open {generate_text(rng, 40)} license"
    )
    name_rows = [(-1, scattered_name), (-2, f"{amended} under the Tiny Open License")]

    actual = scan_licenses(documents(spark, rows + name_rows), templates).collect()

    expected = {doc_id: (["long"], 0.9) for doc_id, _ in rows}
    expected |= {-1: ([], 0.0), -2: (["long", "short"], 1.0)}
    assert {row.doc_id: (row.labels, row.score) for row in actual} == expected


def test_phrase_hits_use_word_offsets_and_edge_cases_get_no_labels(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (1, "é CC-BY; cc by.All rights\nreserved cc")
    ] * 2
    actual = scan_licenses(documents(spark, rows)).collect()
    assert sorted(row.n_words for row in actual) == [0, 0, 0, 1, 1, 2, 4, 9, 9]
    for row in actual:
        hits = [("cc-by", 1), ("cc-by", 3), ("reserved", 5)] if row.doc_id else []
        assert row.phrase_hits == hits
        assert (row.labels, row.score) == (
            sorted({label for label, _ in hits}),
            bool(hits),
        )
    assert scan_licenses(documents(spark, [])).isEmpty()
