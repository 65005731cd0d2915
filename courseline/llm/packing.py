"""Pack tokenized documents into training sequences with the Harmonic bin packing algorithm.

A piece whose length lies in (capacity / (k + 1), capacity / k] has size class k, and a sequence of
class k holds exactly k such pieces. Sequences are independent, so each task packs its documents in
a single streaming pass without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courseline.llm.texts import text_bytes, text_chunks
from courseline.llm.tokens import ID_BYTES, TextEncoder, serialize_ids
from courseline.sources.scratch import stage

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INTEGER_COLUMNS), ("ids", pa.binary())]
)
_CHUNK_BYTES = 6 << 20
_PIECES_PER_BATCH = 2048
_SEQUENCE_BITS = 33


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_waste: float = 0.01,
) -> DataFrame:
    """Tokenize and split documents, and pack them into sequences of at most `capacity` tokens.

    `tokenizer` is a definition from `read_tokenizer`, and `end_id` is appended to every document.
    A document is split only if the unused space in its slot would exceed the fraction `max_waste`
    of its tokens; with `max_waste` >= 1, only documents longer than a sequence are split. Returns
    one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`
    (little-endian, 32 bits each). Sequence ids are unique but not consecutive.

    Every row is packed, including duplicates and rows with a null id. Null or empty text yields
    only the end token, and long text spans as many sequences as needed. Empty input gives an empty
    result.
    """
    if capacity < 1 or max_waste < 0:
        raise ValueError("capacity must be positive and max_waste must not be negative")
    # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, []))
    end_token = serialize_ids([end_id])

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        definition, encoder_cache = encoder_broadcast.value
        if not encoder_cache:
            encoder_cache.append(TextEncoder(definition))
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            encoded = encoder_cache[0].encode(chunk["text"])
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
                yield from split_document(doc_id, ids + end_token, capacity, max_waste)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, group in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            rows = _assign_sequence_offsets(
                pack_harmonic_bins(iter_pieces(group), capacity),
                partition_id << _SEQUENCE_BITS,
            )
            while batch_rows := list(islice(rows, _PIECES_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*batch_rows))), schema=_PIECE_SCHEMA
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    texts = texts.withColumn("partition", F.spark_partition_id())
    return texts.mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `n_tokens`, `offsets` and `ids`.

    The ids are padded to `capacity`, unless the token count is already a power of two. Pieces are
    staged before aggregation because a retried task may read its documents in a different order and
    pack them differently. Mixing output from both attempts would duplicate or drop pieces.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    by_sequence = stage(pieces).groupBy("sequence_id")
    sequences = by_sequence.agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = F.expr(f"if(bit_count(n_tokens) = 1, int(n_tokens), {capacity})")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.rpad(ids, padded_length * ID_BYTES, F.lit(serialize_ids([pad_id]))).alias(
            "ids"
        ),
    )


def split_document(
    doc_id: int | None, ids: bytes, capacity: int, max_waste: float
) -> Iterator[Piece]:
    """Split a document into slot-sized pieces until the remainder fits within `max_waste`."""
    doc_tokens = len(ids) // ID_BYTES
    start = 0
    while remaining := doc_tokens - start:
        size_class = capacity // remaining
        fits_slot = (
            size_class > 0
            and capacity // size_class - remaining <= max_waste * doc_tokens
        )
        length = remaining if fits_slot else capacity // (size_class + 1)
        end = start + length
        yield Piece(
            doc_id, start, length, doc_tokens, ids[start * ID_BYTES : end * ID_BYTES]
        )
        start = end


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces with one open bin per size class, emitting a class-k bin once it has k pieces.

    There are fewer than 2 * sqrt(capacity) classes. Pieces left in open bins at the end are
    repacked by first-fit decreasing, so that a task does not leave one underfilled bin per class.
    """
    open_bins = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    pending = [piece for pieces in open_bins.values() for piece in pieces]
    pending.sort(key=lambda piece: -piece.length)
    while pending:
        current_bin = []
        deferred = []
        remaining_capacity = capacity
        for piece in pending:
            if piece.length <= remaining_capacity:
                current_bin.append(piece)
                remaining_capacity -= piece.length
            else:
                deferred.append(piece)
        yield current_bin
        pending = deferred


def _assign_sequence_offsets(
    bins: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(bins, first_id):
        offset = 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            yield doc_id, start, length, doc_tokens, sequence_id, offset, ids
            offset += length
