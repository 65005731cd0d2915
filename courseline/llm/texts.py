"""Text helpers. Words are delimited by ASCII whitespace, consistent with `bytes.split`."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courseline.llm.arrays import bounded_slices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: str | Column = "text") -> Column:
    """Cast the text to UTF-8 bytes, aliased as `text`, so tasks can split it without decoding."""
    return text_or_empty(text).cast("binary").alias("text")


def word_count(text: str | Column = "text") -> Column:
    """Count the words in the text, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of `texts` of up to roughly `max_bytes` each, for sequential processing.

    Arrow's allocator retains freed memory and workers are reused across tasks, so unused memory is
    released after each slice. Otherwise the executor would hold it indefinitely.
    """
    for row_slice in bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes):
        yield row_slice
        pa.default_memory_pool().release_unused()


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with up to roughly `max_bytes` of `text` each."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word, stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
