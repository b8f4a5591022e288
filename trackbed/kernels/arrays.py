"""Helpers for building Arrow arrays and record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_list_array(values: pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def assign_group_ids(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group ID to each run of consecutive rows with equal ``keys``, which must be non-null."""
    is_group_start = np.zeros(len(batch), bool)
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.cumsum(is_group_start)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], batch_size: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of about ``batch_size`` rows with group IDs, keeping groups intact. Input must be sorted by ``keys``."""
    buffer, new_row_count = [], 0
    for chunk in (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    ):
        buffer.append(chunk)
        if (new_row_count := new_row_count + len(chunk)) >= batch_size:
            combined = pa.concat_batches(buffer)
            group_ids = assign_group_ids(combined, keys)
            if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
                yield combined[:last_group_start], group_ids[:last_group_start]
            buffer = [combined[last_group_start:]]
            new_row_count = 0
    if buffer:
        combined = pa.concat_batches(buffer)
        yield combined, assign_group_ids(combined, keys)


def vectorize(
    func: Callable, return_type: pa.DataType
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a scalar function so that it applies element-wise to an Arrow array."""

    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], return_type)

    return apply_to_batch


def cut_tiles(
    elevations: np.ndarray, tile_size: int, top: int, left: int, **layers: np.ndarray
) -> dict[str, pa.Array]:
    """Split a raster window starting at row ``top`` and column ``left`` into tiles.

    NaN elevations become null. Additional ``layers`` are tiled in the same way.
    """
    origins = [
        (row, col)
        for row in range(0, elevations.shape[0], tile_size)
        for col in range(0, elevations.shape[1], tile_size)
    ]
    shapes = np.array(
        [
            elevations[row : row + tile_size, col : col + tile_size].shape
            for row, col in origins
        ],
        np.int32,
    )
    tile_indices = (
        np.array(origins, np.int32) + np.array([top, left], np.int32)
    ) // tile_size

    def tile_layer(layer: np.ndarray) -> pa.ListArray:
        cells = np.concatenate(
            [
                layer[row : row + tile_size, col : col + tile_size].ravel()
                for row, col in origins
            ]
        )
        return to_list_array(pa.array(cells, from_pandas=True), shapes.prod(axis=1))

    return {
        "tile_row": pa.array(tile_indices[:, 0]),
        "tile_col": pa.array(tile_indices[:, 1]),
        "width": pa.array(shapes[:, 1]),
        "height": pa.array(shapes[:, 0]),
        **{
            name: tile_layer(layer)
            for name, layer in {"elevations": elevations, **layers}.items()
        },
    }
