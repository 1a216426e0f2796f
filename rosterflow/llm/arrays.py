"""NumPy helpers for ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def build_list_array(lengths: ArrayLike, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and integer values."""
    lengths = np.maximum(stops - starts, 0)
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def find_matching_indices(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probes` and `sorted_keys`, respectively, of all pairs of equal values."""
    return expand_ranges(
        np.searchsorted(sorted_keys, probes, "left"),
        np.searchsorted(sorted_keys, probes, "right"),
    )


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning a representative index per distinct value and a code per element."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    return representative_indices, codes


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is faster than the hashing used by `np.unique`."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [
            sorted_values[:1],
            sorted_values[1:].compress(sorted_values[1:] != sorted_values[:-1]),
        ]
    )


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    offsets = np.flatnonzero(is_boundary)
    return offsets[:-1], np.diff(offsets)


def count_longer_than(lengths: np.ndarray) -> list[int]:
    """Count the lengths greater than 0, 1 and so on.

    For runs sorted by descending length, entry i is the number of leading runs that have an element at index i.
    """
    return (len(lengths) - np.bincount(lengths)[:-1].cumsum()).tolist()


def compress(values: np.ndarray) -> bytes:
    """Losslessly compress a numeric array by splitting it into byte planes and compressing each with zstd."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    frames = (pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes)
    return b"".join([values.nbytes.to_bytes(4), *frames])


def decompress(compressed: pa.BinaryScalar, dtype: DTypeLike) -> np.ndarray:
    """Decompress the output of `compress` into a flat array."""
    payload = compressed.as_py()
    planes = np.frombuffer(
        pa.decompress(payload[4:], int.from_bytes(payload[:4]), "zstd", asbytes=True),
        np.uint8,
    )
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).ravel().view(dtype)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on all bits of the unsigned 64-bit input."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
