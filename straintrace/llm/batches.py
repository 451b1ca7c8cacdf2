"""Ragged-array indexing helpers for executor-side kernels."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BoundaryPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to `limit`. An oversized entry gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode_segments(
    texts: pa.Array, is_boundary: BoundaryPredicate
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts where `is_boundary(previous_byte, next_byte)` and dictionary-encode the segments.

    Boundaries must fall between characters. Returns the distinct segments, the dictionary index of
    every segment in order, and each text's offset into those indices. Words repeat, so processing
    each distinct segment is much cheaper than processing every occurrence.
    """
    data, offsets = to_raw_bytes(texts)
    boundary_mask = np.zeros(len(data) + 1, bool)
    boundary_mask[1:-1] = is_boundary(data[:-1], data[1:])
    boundary_mask[offsets] = True
    boundaries = np.flatnonzero(boundary_mask)
    encoded = from_raw_bytes(data, boundaries).dictionary_encode()
    segments = encoded.dictionary.cast(pa.string())
    return segments, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)


def get_distinct_segments(
    texts: pa.Array, is_boundary: BoundaryPredicate
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the result of `dictionary_encode_segments` with the segments as Python strings."""
    segments, indices, offsets = dictionary_encode_segments(texts, is_boundary)
    return segments.to_numpy(zero_copy_only=False).tolist(), indices, offsets


def expand_segments(
    values: list[bytes],
    indices: np.ndarray,
    offsets: np.ndarray,
    dtype: np.dtype | type,
) -> tuple[np.ndarray, np.ndarray]:
    """Replace each segment index with the corresponding packed array from `values`.

    Returns the concatenated elements and each text's offset into them.
    """
    lengths = (
        np.fromiter(map(len, values), np.int64, len(values)) // np.dtype(dtype).itemsize
    )
    output_lengths = lengths[indices]
    elements = np.frombuffer(b"".join(values), dtype)
    return (
        elements[concat_ranges(lengths_to_offsets(lengths)[indices], output_lengths)],
        lengths_to_offsets(output_lengths)[offsets],
    )
