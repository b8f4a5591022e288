"""Utilities for splitting a task's stream of Arrow batches into blocks that fit in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding roughly ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        for start, stop in pairwise(
            find_run_boundaries(cumulative_bytes // target_bytes)
        ):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None and len(pending):
        yield pending


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null binary ``values`` and the offsets delimiting each value."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, since sorted or small values differ only in their low bytes."""
    arrays = [values.astype("<i8").view("<u8") for values in arrays]
    byte_widths = [
        (int(values.max(initial=0)).bit_length() + 7) // 8 for values in arrays
    ]
    compressor = zstandard.ZstdCompressor(1).compressobj()
    chunks = [
        compressor.compress(
            np.array([len(arrays), *map(len, arrays), *byte_widths], "<u4").tobytes()
        )
    ]
    for values, byte_width in zip(arrays, byte_widths):
        for plane in values.view(np.uint8).reshape(-1, 8).T[:byte_width]:
            chunks += [
                compressor.compress(plane.tobytes()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packed: bytes) -> list[np.ndarray]:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    num_arrays = int.from_bytes(data[:4], "little")
    arrays, offset = [], 4 + 8 * num_arrays
    for length, byte_width in (
        np.frombuffer(data, "<u4", 2 * num_arrays, 4).reshape(2, -1).T.tolist()
    ):
        value_bytes = np.zeros((length, 8), np.uint8)
        for byte_index in range(byte_width):
            value_bytes[:, byte_index] = np.frombuffer(
                data, np.uint8, length, offset + byte_index * length
            )
        arrays.append(value_bytes.view("<i8").ravel())
        offset += length * byte_width
    return arrays
