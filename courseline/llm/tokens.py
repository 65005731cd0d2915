"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4

_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 256

# A plain word consists of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ",."
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"


def read_tokenizer(file_name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `folder`, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def serialize_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


class TextEncoder:
    """Encodes UTF-8 texts in the `serialize_ids` format, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently, so words are cached and
    only cache misses (about a tenth of typical text) are tokenized. If it also normalizes plain
    words character by character, these are preprocessed with a lookup table and passed directly to
    its model. Both properties are detected with probe texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split_word = self._tokenizer.model.tokenize
        self._words = self._ids = pa.array([], pa.binary())
        probe_text = b" It's  12 words,\n\n\t(more or\r\nless)\x0b\x0c. "
        self._by_word = self._whole(probe_text) == b"".join(
            map(self._whole, probe_text.split())
        )
        self._symbols = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._symbols |= {
            ord(mark): f" {self._prepared(mark)}" for mark in _PUNCTUATION
        }
        stems = ("the", "McCoy", _LETTERS, _LETTERS[::-1])
        probes = [
            f"{stem}{mark}".encode() for stem in stems for mark in ("", *_PUNCTUATION)
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._keeps_plain_words = self._by_model(probes) == self._by_pipeline(
            probes
        ) and not any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added_tokens
        )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        if not self._by_word:
            return [self._whole(text) for text in texts.to_pylist()]
        word_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, unique_words: pa.BinaryArray) -> pa.BinaryArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            self._words = self._ids = pa.array([], pa.binary())
        hits = pc.index_in(self._words, unique_words)
        cache_idx = np.full(len(unique_words), -1)
        cache_idx[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        is_plain = pc.match_substring_regex(
            unique_words.take(misses).view(pa.string()), _PLAIN_WORD
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & self._keeps_plain_words
        for indices, tokenize in (
            (misses[is_plain], self._by_model),
            (misses[~is_plain], self._by_pipeline),
        ):
            cache_idx[indices] = len(self._words) + np.arange(len(indices))
            words = unique_words.take(indices)
            starts = range(0, len(words), _WORDS_PER_CALL)
            new_ids = (
                tokenize(words.slice(start, _WORDS_PER_CALL).to_pylist())
                for start in starts
            )
            self._words = pa.concat_arrays([self._words, words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _whole(self, text: bytes) -> bytes:
        decoded = text.decode(errors="replace")
        return serialize_ids(
            self._tokenizer.encode(decoded, add_special_tokens=False).ids
        )

    def _prepared(self, text: str) -> str:
        """Normalize and pre-tokenize a text into the form the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = " ".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _by_model(self, words: list[bytes]) -> pa.BinaryArray:
        tokens, offsets = [], [0]
        for word in b"\n".join(words).decode().translate(self._symbols).split("\n"):
            for part in word.split():
                tokens += self._split_word(part)
            offsets.append(len(tokens))
        return _split_ids_at_offsets([token.id for token in tokens], np.array(offsets))

    def _by_pipeline(self, words: list[bytes]) -> pa.BinaryArray:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        return _split_ids_at_offsets(
            encoding.ids, np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        )


def _split_ids_at_offsets(ids: list[int], offsets: np.ndarray) -> pa.BinaryArray:
    """Return the serialized ids between each pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * ID_BYTES).astype(np.int32)),
        pa.py_buffer(serialize_ids(ids)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
