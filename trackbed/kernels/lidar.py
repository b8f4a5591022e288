"""Decoder for point clouds stored as uncompressed LAS files inside ZIP archives."""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator
from typing import IO

import numpy as np
import pyarrow as pa

from trackbed.kernels.binary import UnreadableFileError, numbers, unpack

POINTS_PER_CHUNK = 65_536

CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet_id": pa.string(),
        "reason": pa.string(),
        "first_seq": pa.int64(),
        **dict.fromkeys("xyz", pa.list_(pa.float64())),
    }
)

_HEADER_BYTES = 227
_BUFFER_BYTES = 32 << 20


def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode archives (``path, name, content``) into bounded chunks of points.

    An unreadable archive produces a single row with the failure ``reason``.
    """
    pending, n_points = [], 0
    for batch in batches:
        for file in batch.to_pylist():
            for chunk in _iter_chunks(file["content"], file["name"]):
                pending.append(
                    {"path": file["path"], "sheet_id": file["name"], **chunk}
                )
                n_points += len(chunk.get("x", ())) + 1
                if n_points >= POINTS_PER_CHUNK:
                    yield pa.RecordBatch.from_pylist(pending, CHUNKS_SCHEMA)
                    pending, n_points = [], 0
    yield pa.RecordBatch.from_pylist(pending, CHUNKS_SCHEMA)


def _iter_chunks(content: bytes, sheet_id: str) -> Iterator[dict]:
    try:
        las_file, file_size = _open_entry(content, f"{sheet_id}.las")
        header = las_file.read(_HEADER_BYTES)
        data_offset, point_format, record_size, n_points = unpack("<I4xBHI", header, 96)
        if not header.startswith(b"LASF") or point_format > 5 or record_size < 12:
            raise UnreadableFileError("unsupported_point_format")
        if data_offset + n_points * record_size > file_size:
            raise UnreadableFileError("cut_short")
    except UnreadableFileError as error:
        yield {"reason": str(error)}
        return
    scales, offsets = numbers("<f8", header, 131, 6).reshape(2, 3)
    record_dtype = np.dtype(
        {"names": list("xyz"), "formats": ["<i4"] * 3, "itemsize": record_size}
    )
    las_file.seek(data_offset)
    for start in range(0, n_points, POINTS_PER_CHUNK):
        records = np.frombuffer(
            las_file.read(min(POINTS_PER_CHUNK, n_points - start) * record_size),
            record_dtype,
        )
        scaled = {
            axis: records[axis] * scale + offset
            for axis, scale, offset in zip("xyz", scales, offsets)
        }
        yield {"first_seq": start, **scaled}


def _open_entry(content: bytes, name: str) -> tuple[IO[bytes], int]:
    """Return an open ZIP entry and its size, validating it in full first so a corrupt entry emits no points."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        entry = archive.open(name)
        head = entry.read(_BUFFER_BYTES)
        size = len(head) + sum(map(len, iter(lambda: entry.read(_BUFFER_BYTES), b"")))
    except KeyError:
        raise UnreadableFileError("missing_entry") from None
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        RuntimeError,
        ValueError,
        OSError,
    ):
        raise UnreadableFileError("broken_archive") from None
    return io.BytesIO(head) if size == len(head) else archive.open(name), size
