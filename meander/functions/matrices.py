"""Conversions between Arrow columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meander.session import pickle_modules_by_value

pickle_modules_by_value(__name__)

ArrowColumn = pa.Array | pa.ChunkedArray

_CACHE_LINE_BYTES = 64


def empty_matrix(n_rows: int, n_cols: int) -> np.ndarray:
    """Allocate an uninitialized float32 matrix, cache-line aligned for faster NumPy operations."""
    buffer = np.empty(4 * n_rows * n_cols + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        (n_rows, n_cols), np.float32, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )


def to_matrix(list_column: ArrowColumn) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(list_column).to_numpy().reshape(len(list_column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_matrix(matrix: np.ndarray, dtype: type = np.float16) -> pa.Array:
    """Serialize each row to bytes, which Spark copies in bulk rather than element by element.

    With ``np.int8``, each row is stored as a float32 scale followed by its quantized values.
    """
    if dtype is np.int8:
        magnitudes = np.abs(matrix)
        scales = np.maximum(
            magnitudes.max(axis=1, keepdims=True) / 127, 1e-30, dtype=np.float32
        )
        quantized = np.rint(np.divide(matrix, scales, out=magnitudes), out=magnitudes)
        matrix = np.hstack([scales.view(np.int8), quantized.astype(np.int8)])
    values = matrix.astype(dtype, order="C")
    offsets = np.arange(len(values) + 1, dtype=np.int32) * (
        values.itemsize * values.shape[1]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def unpack_matrix(packed: ArrowColumn, dtype: type = np.float16) -> np.ndarray:
    """Deserialize a non-empty column produced by ``pack_matrix`` into a float32 matrix."""
    row_bytes = len(packed[0].as_py())
    rows = packed.cast(pa.binary(row_bytes))
    if isinstance(rows, pa.ChunkedArray):
        rows = rows.combine_chunks()
    shape = len(rows), row_bytes // np.dtype(dtype).itemsize
    values = np.ndarray(shape, dtype, rows.buffers()[1], rows.offset * row_bytes)
    if dtype is np.int8:
        return values[:, 4:] * values[:, :4].copy().view(np.float32)
    return values.astype(np.float32)


def compress_numbers(values: np.ndarray) -> bytes:
    """Losslessly compress 64-bit values. XOR deltas zero out bits shared by adjacent values."""
    deltas = values.view(np.int64).copy()
    deltas[1:] ^= values.view(np.int64)[:-1]
    byte_planes = np.ascontiguousarray(deltas.view(np.uint8).reshape(-1, 8).T).ravel()
    return len(byte_planes).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def decompress_numbers(compressed: ArrowColumn) -> np.ndarray:
    """Decompress a column of ``compress_numbers`` outputs into one concatenated int64 array."""
    chunks = [np.empty(0, np.int64)]
    for data in compressed.to_pylist():
        byte_planes = np.frombuffer(
            pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd"), np.uint8
        )
        deltas = np.stack(byte_planes.reshape(8, -1), axis=1).view(np.int64).ravel()
        chunks.append(np.bitwise_xor.accumulate(deltas))
    return np.concatenate(chunks)
