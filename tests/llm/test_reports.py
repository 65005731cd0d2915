"""Test the reports against plain Python references on sample and edge-case documents."""

import hashlib
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from courseline.llm import queries
from courseline.llm.tokens import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    find_connected_components,
    split_words,
)

# The addresses and numbers are synthetic test data.
EDGE_CASE_PII_TEXTS = [
    "a@b.c.d@e.f x@y.z-@q.r 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.0255 😀 +1 (555) 010-0199.",
    "4111 1111 1111 1111 1, 4111-1111-1111-1111; ++49 30 1234567+12345678 +1234567",
    "CC\u00a0BY cc_by İcc by ALL\nRIGHTS-reserved; general public general public license cc",
    "<|endoftext|> It's ÀÉ, straße. ǅ ſ ª º µ e\u0301 \u2028 don't 'll a\x85b 漢字",
]


@pytest.fixture(scope="module")
def texts(sample_tables):
    sample = pq.read_table(sample_tables / "sf0.001" / "documents.parquet").to_pydict()
    edge_cases = enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_PII_TEXTS], 2**40)
    return dict(zip(sample["doc_id"], sample["text"])) | dict(edge_cases)


@pytest.fixture(scope="module")
def data_dir(texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(table, corpus_dir / "documents.parquet")
    return str(corpus_dir)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_simhash_report(spark, texts, data_dir):
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = (
        (a, b)
        for a, b in combinations(hashes, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 3
    )
    roots = find_connected_components(hashes, edges)
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in sorted(texts)
    ]
    assert (
        sorted(queries.simhash_near_duplicates(spark, data_dir).collect()) == expected
    )


def test_language_model_report(spark, texts, data_dir):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    normaliser = counts.total() + 0.5 * (len(counts) + 1)

    actual = queries.language_model_scores(spark, data_dir).collect()

    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        freqs = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / normaliser) for c in freqs)
        )
        assert -math.inf < row.score < 0


def test_packing_report(spark, texts, data_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer(queries.TOKENIZER_FILE))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in sorted(queries.packed_sequences(spark, data_dir).collect()):
        by_document[chunk.doc_id].append(chunk)
        by_sequence[chunk.sequence_id].append((chunk.offset, chunk.length))

    assert by_document.keys() == texts.keys()
    for doc_id, chunks in by_document.items():
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        boundaries = list(accumulate((chunk.length for chunk in chunks), initial=0))
        assert boundaries == [*(chunk.start for chunk in chunks), len(ids)]
        for chunk, start, end in zip(chunks, boundaries, boundaries[1:]):
            checksum = zlib.crc32(struct.pack(f"<{chunk.length}I", *ids[start:end]))
            assert (chunk.ids_crc32, chunk.doc_tokens) == (checksum, len(ids))
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 2048
        )


def reference_pii_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    )
    for kind, pattern, is_valid in rules:
        # The naive email regex takes quadratic time on a long word.
        matches = re.finditer(pattern, text) if kind != "email" or "@" in text else ()
        yield [
            f"{kind}:{match.start()}:{match.end()}"
            for match in matches
            if is_valid(match[0])
        ]


def test_pii_report(spark, texts, data_dir):
    actual = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        spans_by_kind = list(reference_pii_spans(texts[row.doc_id] or ""))
        expected_spans = [span for spans in spans_by_kind for span in spans]
        digest = hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert row[1:6] == (*map(len, spans_by_kind), digest)
        assert set(expected_spans) <= set(row.spans.split(","))


def test_license_report(spark, texts, data_dir):
    phrases = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    actual = queries.license_labels(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for row in actual:
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(texts[row.doc_id])
        )
        hits = {
            offset: label
            for phrase, label in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + phrase.count(" ") + 1] == phrase.split()
        }
        hit_stats = (len(hits), min(hits, default=None), max(hits, default=None))
        assert row[1:6] == (
            len(words),
            *hit_stats,
            ",".join(sorted(set(hits.values()))),
        )
        assert set(hits.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
