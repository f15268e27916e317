"""NumPy utilities for ragged arrays: many short sequences stored as one flat array with offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given ranges into a single index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their byte offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize non-negative integer arrays into one compressed blob to avoid per-element overhead in Spark."""
    downcast = [
        values.astype(np.min_scalar_type(values.max(initial=0)).newbyteorder("<"))
        for values in arrays
    ]
    header = np.array(
        [
            len(downcast),
            *(size for values in downcast for size in (values.itemsize, len(values))),
        ],
        "<i8",
    )
    # Group bytes by significance to improve compression.
    planes = b"".join(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
        for values in downcast
    )
    return header.tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> list[np.ndarray]:
    """Deserialize the output of :func:`pack` into int64 arrays."""
    shapes = np.frombuffer(
        data, "<i8", 2 * int.from_bytes(data[:8], "little"), 8
    ).reshape(-1, 2)
    offsets = lengths_to_offsets(shapes.prod(axis=1))
    planes = np.frombuffer(
        pa.decompress(data[8 + shapes.nbytes :], int(offsets[-1]), "zstd"), np.uint8
    )
    return [
        np.stack(array_bytes.reshape(shape), axis=1)
        .view(f"<u{shape[0]}")
        .ravel()
        .astype(np.int64)
        for array_bytes, shape in zip(
            np.split(planes, offsets[1:-1]), shapes, strict=True
        )
    ]
