"""Text features for linear models: a sparse bag of words and a few style features."""

import string
from collections.abc import Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

# Word prefixes of these lengths also count as terms, so unseen inflections share a stem's weight.
STEM_BYTES = (4, 6)
# Approximate amount of text that a task vectorizes at a time.
CHUNK_BYTES = 2 << 20

_PUNCTUATION = string.punctuation.encode()
_TO_SPACES = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_SYMBOLS = _PUNCTUATION.translate(None, b".,'\"-")
_BYTE_CLASSES = (_SYMBOLS, string.ascii_uppercase.encode(), string.digits.encode())


class Bags(NamedTuple):
    """Sparse document-term matrix: `terms[i]` occurs `counts[i]` times in text `rows[i]`.

    `forms` has one row of style features per text: the square roots of the symbol, uppercase and
    digit ratios, the relative frequency of the most common term, and the distinct term ratio.
    """

    forms: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Bags":
        """Vectorize texts into hashed words and stems, ignoring case and ASCII punctuation."""
        normalized = pa.array(
            [text.lower().encode().translate(_TO_SPACES) for text in texts], "string"
        )
        tokenized = pc.ascii_split_whitespace(normalized)
        words = tokenized.flatten().view(pa.binary())
        is_word = pc.not_equal(words, b"")
        encoded = words.filter(is_word).dictionary_encode()
        distinct_words = encoded.dictionary.to_pylist()
        hashes = [np.fromiter(map(xxh32_intdigest, distinct_words), np.int64)]
        for stem_size in STEM_BYTES:
            stems = pc.binary_slice(
                encoded.dictionary, 0, stem_size
            ).dictionary_encode()
            stem_hashes = map(
                xxh32_intdigest, stems.dictionary.to_pylist(), repeat(stem_size)
            )
            hashes.append(np.fromiter(stem_hashes, np.int64)[stems.indices.to_numpy()])
        terms = np.stack(hashes)[:, encoded.indices.to_numpy()]
        terms |= tokenized.value_parent_indices().filter(is_word).to_numpy() << 32
        entries, counts = np.unique(terms, return_counts=True)
        rows = (entries >> 32).astype(np.int32)
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        return cls(
            _compute_style_features(texts, rows, counts),
            rows,
            entries.astype(np.int32),
            counts,
        )

    @classmethod
    def stacked(cls, parts: Sequence["Bags"]) -> "Bags":
        """Concatenate matrices, renumbering their rows consecutively."""
        parts = [cls.of([]), *parts]
        offsets = np.cumsum([0, *(part.size for part in parts)]).tolist()
        reindexed = (
            part._replace(rows=part.rows + offset)
            for part, offset in zip(parts, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    @property
    def size(self) -> int:
        return len(self.forms)

    def among(self, vocabulary: np.ndarray) -> "Bags":
        """Keep only the entries whose term is in `vocabulary`."""
        in_vocab = pc.is_in(self.terms, pa.array(vocabulary)).to_numpy(
            zero_copy_only=False
        )
        return Bags(
            self.forms, self.rows[in_vocab], self.terms[in_vocab], self.counts[in_vocab]
        )

    def features(
        self, vocabulary: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row indices, indices into the sorted `vocabulary`, and log-scaled counts."""
        known = self.among(vocabulary)
        return (
            known.rows,
            np.searchsorted(vocabulary, known.terms),
            np.log2(1.0 + known.counts),
        )


def _compute_style_features(
    texts: Sequence[str], rows: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    byte_ratios = np.zeros((len(texts), len(_BYTE_CLASSES)))
    for ratios, text in zip(byte_ratios, map(str.encode, texts)):
        if text:
            ratios[:] = [
                1 - len(text.translate(None, chars)) / len(text)
                for chars in _BYTE_CLASSES
            ]
    num_terms = np.maximum(np.bincount(rows, counts, len(texts)), 1)
    max_counts = np.zeros(len(texts), counts.dtype)
    np.maximum.at(max_counts, rows, counts)
    num_distinct = np.bincount(rows, minlength=len(texts))
    return np.sqrt(
        np.column_stack([byte_ratios, max_counts / num_terms, num_distinct / num_terms])
    )
