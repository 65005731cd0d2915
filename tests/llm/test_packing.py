"""Tests that sequence packing preserves token IDs and fills sequences close to capacity."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courseline.llm.packing import (
    assemble_sequences,
    split_document,
    pack_harmonic_bins,
    pack_documents,
)
from courseline.llm.tokens import TextEncoder, serialize_ids, read_tokenizer
from tests.comparing import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR"
)


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(file_name):
    tokenizer_json = read_tokenizer(file_name)
    encoder = TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    parts = st.sampled_from(
        [*" \n\x0b\x1c\x85 ́'Σİ.7😀", "'s", "the", "Ab", "Éß,", "<|endoftext|>"]
    )

    @settings(max_examples=200)
    @given(st.lists(st.lists(parts | st.text(max_size=4)).map("".join), min_size=1))
    def check_encoding(texts):
        expected = [
            serialize_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]
        assert (
            encoder.encode(pa.array(["skipped", *texts]).cast("binary")[1:]) == expected
        )

    check_encoding()


def test_full_bin_document_count_matches_harmonic_size_class(rng):
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    chunks = [
        chunk
        for n in lengths
        for chunk in split_document(0, serialize_ids([0] * n), 100, max_waste=1)
    ]
    assert [chunk.length for chunk in chunks] == lengths
    bins = list(pack_harmonic_bins(chunks, 100))
    full_bins = [
        bin_ for bin_ in bins if {100 // chunk.length for chunk in bin_} == {len(bin_)}
    ]
    assert len(bins) - len(full_bins) < 20
    assert sum(map(len, bins)) == len(chunks)
    assert all(sum(chunk.length for chunk in bin_) <= 100 for bin_ in bins)


def test_documents_round_trip_through_densely_packed_sequences(spark, rng):
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(300)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    chunks_df = pack_documents(
        documents(spark, rows), tokenizer_json, end_id=1, capacity=256
    )
    chunks_df = chunks_df.coalesce(1).cache()

    sequences = {
        row.sequence_id: row for row in assemble_sequences(chunks_df, 0, 256).collect()
    }
    actual, lengths = Counter(), defaultdict(int)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[chunk.offset :][
            : chunk.length
        ]
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_id)
            for indexed_id in enumerate(ids, chunk.start)
        )
    chunks_df.unpersist()

    expected = Counter()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(ids), *indexed_id) for indexed_id in enumerate(ids)
        )
    assert actual == expected
    assert max(lengths.values()) == 256 and sum(lengths.values()) > 0.98 * 256 * len(
        lengths
    )
    for row in sequences.values():
        assert len(row.ids) == 4 * (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 256
        )


def test_packing_avoids_shuffle_and_handles_empty_input(spark):
    empty_df = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    chunks_df = pack_documents(empty_df, read_tokenizer("word_bpe_49k.json"), end_id=1)
    assert "Exchange" not in get_physical_plan(chunks_df) and chunks_df.isEmpty()
