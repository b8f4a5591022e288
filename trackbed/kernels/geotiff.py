"""Decoder for single-band float32 GeoTIFFs, in strips or tiles, uncompressed or DEFLATE-compressed.

Each file is first split into windows that hold their still-compressed blocks. Windows are then
decompressed independently, so a large image can be decoded by many tasks in parallel.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import cut_tiles
from trackbed.kernels.binary import UnreadableFileError, numbers, take, unpack

WINDOWS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("path", "sheet_id", "reason"), pa.string()),
        **dict.fromkeys(("x0", "y0", "cell", "nodata"), pa.float64()),
        **dict.fromkeys(("width", "height", "block_width", "block_height"), pa.int32()),
        **dict.fromkeys(("top", "left", "bottom", "right"), pa.int32()),
        "deflated": pa.bool_(),
        "blocks": pa.list_(pa.binary()),
    }
)

# Tag IDs and field types from the TIFF 6.0 and GeoTIFF specifications.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_BANDS = 277
_PREDICTOR = 317
_SAMPLE_FORMAT = 339
_STRIP_OFFSETS = 273
_STRIP_ROWS = 278
_STRIP_SIZES = 279
_TILE_WIDTH = 322
_TILE_HEIGHT = 323
_TILE_OFFSETS = 324
_TILE_SIZES = 325
_PIXEL_SCALE = 33550
_TIE_POINT = 33922
_NODATA = 42113
_FIELD_TYPES = {1: "u1", 2: "u1", 3: "<u2", 4: "<u4", 5: "<u8", 11: "<f4", 12: "<f8"}
_PLAIN, _DEFLATE = (1,), (8, 32946)


def cut_windows(
    batches: Iterator[pa.RecordBatch], tile_size: int, side: int
) -> Iterator[pa.RecordBatch]:
    """Split files (``path, name, content``) into windows of roughly ``side * side`` cells.

    An unreadable file produces a single row with the failure ``reason``.
    """
    for batch in batches:
        rows = []
        for file in batch.to_pylist():
            try:
                windows = list(_iter_windows(file["content"], tile_size, side))
            except UnreadableFileError as error:
                windows = [{"reason": str(error)}]
            except (LookupError, ValueError, ZeroDivisionError):
                windows = [{"reason": "bad_tags"}]
            rows += [
                {"path": file["path"], "sheet_id": file["name"], **window}
                for window in windows
            ]
        yield pa.RecordBatch.from_pylist(rows, WINDOWS_SCHEMA)


def decode_windows(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Decode windows into tiles. ``intact`` is false if any block of the window failed to decode."""
    for batch in batches:
        for window in batch.to_pylist():
            try:
                heights, is_intact = _decode_window(**window), True
            except (zlib.error, ValueError):
                heights, is_intact = np.full((1, 1), np.nan), False
            tiles = cut_tiles(heights, tile_size, window["top"], window["left"])
            metadata = {"sheet_id": window["sheet_id"], "intact": is_intact}
            yield pa.record_batch(
                {
                    name: pa.repeat(value, len(tiles["width"]))
                    for name, value in metadata.items()
                }
                | tiles
            )


def _parse_tags(content: bytes) -> dict[int, list]:
    if take(content, 0, 4) != b"II*\0":
        raise UnreadableFileError("unsupported_layout")
    (ifd_offset,) = unpack("<I", content, 4)
    (n_entries,) = unpack("<H", content, ifd_offset)
    entries = take(content, ifd_offset + 2, 12 * n_entries + 4)
    tags = {_COMPRESSION: [1], _BANDS: [1], _PREDICTOR: [1], _SAMPLE_FORMAT: [1]}
    for pos in range(0, 12 * n_entries, 12):
        tag, field_type, length, offset = unpack("<HHII", entries, pos)
        if dtype := _FIELD_TYPES.get(field_type):
            is_inline = length * np.dtype(dtype).itemsize <= 4
            tags[tag] = numbers(
                dtype, *((entries, pos + 8) if is_inline else (content, offset)), length
            ).tolist()
    return tags


def _iter_windows(content: bytes, tile_size: int, side: int) -> Iterator[dict]:
    tags = _parse_tags(content)
    is_float_band = [
        tags[tag] for tag in (_BITS, _SAMPLE_FORMAT, _BANDS, _PREDICTOR)
    ] == [[32], [3], [1], [1]]
    if not is_float_band or tags[_COMPRESSION][0] not in _PLAIN + _DEFLATE:
        raise UnreadableFileError("unsupported_layout")
    width, height = tags[_WIDTH][0], tags[_HEIGHT][0]
    if _TILE_WIDTH in tags:
        block_width, block_height = tags[_TILE_WIDTH][0], tags[_TILE_HEIGHT][0]
        byte_ranges = list(zip(tags[_TILE_OFFSETS], tags[_TILE_SIZES]))
    else:
        block_width, block_height = width, min(
            tags.get(_STRIP_ROWS, [height])[0], height
        )
        byte_ranges = list(zip(tags[_STRIP_OFFSETS], tags[_STRIP_SIZES]))
    cell_size = tags[_PIXEL_SCALE][0]
    tie_col, tie_row, _, x, y = tags[_TIE_POINT][:5]
    metadata = {
        "x0": x - tie_col * cell_size,
        "y0": y + tie_row * cell_size,
        "cell": cell_size,
        "nodata": float(bytes(tags.get(_NODATA, b"nan")).rstrip(b"\0")),
        "width": width,
        "height": height,
        "block_width": block_width,
        "block_height": block_height,
        "deflated": tags[_COMPRESSION][0] in _DEFLATE,
    }
    window_width = tile_size * ceil(max(block_width, side) / tile_size)
    window_height = tile_size * ceil(
        max(block_height, side * side / window_width) / tile_size
    )
    for top, left in product(
        range(0, height, window_height), range(0, width, window_width)
    ):
        bottom = min(top + window_height, height)
        right = min(left + window_width, width)
        blocks = product(
            _block_range(top, bottom, block_height),
            _block_range(left, right, block_width),
        )
        data = [
            bytes(take(content, *byte_ranges[row * ceil(width / block_width) + col]))
            for row, col in blocks
        ]
        yield {
            **metadata,
            "top": top,
            "left": left,
            "bottom": bottom,
            "right": right,
            "blocks": data,
        }


def _decode_window(
    top, left, bottom, right, block_width, block_height, blocks, deflated, nodata, **_
) -> np.ndarray:
    decoded = (
        np.frombuffer(zlib.decompress(block) if deflated else block, "<f4")
        for block in blocks
    )
    rows = _block_range(top, bottom, block_height)
    cols = _block_range(left, right, block_width)
    mosaic = np.block(
        [[next(decoded).reshape(-1, block_width) for _ in cols] for _ in rows]
    )
    window = mosaic[top % block_height :, left % block_width :][
        : bottom - top, : right - left
    ]
    if window.shape != (bottom - top, right - left):
        raise ValueError("A block holds too few cells.")
    return np.where(window == np.float32(nodata), np.nan, window.astype(np.float64))


def _block_range(start: int, end: int, block_size: int) -> range:
    return range(start // block_size, ceil(end / block_size))
