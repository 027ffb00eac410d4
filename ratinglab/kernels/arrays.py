"""Conversions between Arrow columns and NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, width)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split flat `values` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Serialize `values` into byte strings, with `lengths` giving the element count of each."""
    offsets = (np.concatenate([[0], np.cumsum(lengths)]) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_bytes(byte_strings: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize byte strings into one flat array, skipping nulls."""
    non_null = byte_strings.drop_null().combine_chunks().cast(pa.binary())
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(non_null)], non_null), b"")
    return np.frombuffer(joined[0].as_buffer(), dtype)


def compress(values: np.ndarray) -> bytes:
    """Compress `values` losslessly with delta encoding (signed ints), byte shuffling and zstd."""
    if values.dtype.kind == "i":
        values = np.diff(values, prepend=values.dtype.type(0))
    planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def decompress(buffer: pa.Buffer, dtype: type) -> np.ndarray:
    """Decode the output of `compress` into an array of `dtype`."""
    n_bytes = int.from_bytes(buffer[:8].to_pybytes(), "little")
    itemsize = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(buffer[8:], n_bytes, "zstd"), np.uint8)
    values = (
        np.stack(planes.reshape(itemsize, n_bytes // itemsize), axis=1)
        .ravel()
        .view(dtype)
    )
    return np.cumsum(values, dtype=dtype) if values.dtype.kind == "i" else values


def group_slices(keys: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal values in sorted `keys`."""
    ends = [*(np.flatnonzero(np.diff(keys)) + 1), len(keys)] if len(keys) else []
    return [slice(start, end) for start, end in zip([0, *ends], ends, strict=False)]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
