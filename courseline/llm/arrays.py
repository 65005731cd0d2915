"""NumPy and Arrow helpers for code that runs on executors."""

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the integer ranges [start, start + count) into (range index, value) arrays."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - (np.cumsum(counts) - counts))[range_idx],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group indices by non-negative key, with both keys and indices in ascending order."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = run_starts(keys[order])
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size is at most `limit` plus one item's size."""
    starts = run_starts((np.cumsum(sizes, dtype=np.int64) - sizes) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def coalesce_chunks(
    chunks: Iterable[Sequence[np.ndarray]], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate small chunks of equal-length columns into chunks of about `target_rows` rows."""
    buffer, num_rows = [], 0
    for columns in chunks:
        buffer.append(columns)
        num_rows += len(columns[0])
        if num_rows >= target_rows:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, num_rows = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find on (`left`, `right`); map each node to its component's minimum."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each may hold a large payload."""
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield batch.slice(row_idx, 1).to_pylist()[0]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays into a compressed payload that is shuffled as a single binary value.

    Before compression, integers are downcast and values are split into byte planes.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = []
    for array in arrays:
        storage_dtype = array.dtype
        if storage_dtype.kind in "iu" and array.min(initial=0) >= 0:
            storage_dtype = np.min_scalar_type(array.max(initial=0))
        planes = (
            array.astype(storage_dtype)
            .ravel()
            .view(np.uint8)
            .reshape(-1, storage_dtype.itemsize)
            .T
        )
        packed.append(
            (
                array.dtype.char,
                storage_dtype.char,
                array.shape,
                compress(planes.copy().ravel()),
            )
        )
    return pickle.dumps(packed)


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize the arrays from a payload produced by `pack`."""
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = []
    for dtype, storage_dtype, shape, payload in pickle.loads(parcel):
        planes = np.frombuffer(decompress(payload), np.uint8).reshape(
            np.dtype(storage_dtype).itemsize, -1
        )
        arrays.append(
            np.stack(planes, axis=1).view(storage_dtype).astype(dtype).reshape(shape)
        )
    return arrays
