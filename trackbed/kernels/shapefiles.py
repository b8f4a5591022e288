"""Split shapefiles into record ranges and decode their PolyLineZ shapes (.shp) and attributes (.dbf)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trackbed.kernels.arrays import to_list_array
from trackbed.kernels.binary import UnreadableFileError, numbers, take, unpack

_NULL_SHAPE, _POLYLINE_Z = 0, 13
_MEASURE_NODATA_THRESHOLD = -1e38
_EMPTY_POINTS = np.empty((4, 0))
_SHP_HEADER_BYTES = 100

PARTS_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "extension": pa.string(),
        "first_record": pa.int32(),
        "content": pa.binary(),
        "n_records": pa.int64(),
        "reason": pa.string(),
    }
)


def cut_files(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate files (``name, extension, content``) and split them into raw parts of up to ``size`` records.

    Each file also yields a summary row with a null ``first_record`` and either ``n_records`` or a failure ``reason``.
    """
    for file in (file for batch in batches for file in batch.to_pylist()):
        split_fn = _split_shp if file["extension"] == "shp" else _split_dbf
        content = file.pop("content")
        try:
            n_records, parts = split_fn(content, size)
        except UnreadableFileError as error:
            yield pa.RecordBatch.from_pylist(
                [file | {"reason": str(error)}], PARTS_SCHEMA
            )
            continue
        yield pa.RecordBatch.from_pylist(
            [file | {"n_records": n_records}], PARTS_SCHEMA
        )
        for idx, part in enumerate(parts):
            yield pa.RecordBatch.from_pylist(
                [file | {"first_record": idx * size + 1, "content": part}], PARTS_SCHEMA
            )


def decode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode paired parts (``path, first_record, shp, dbf, encoding``), skipping records flagged as deleted."""
    for part in (part for batch in batches for part in batch.to_pylist()):
        shapes = (
            _parse_shape(record) for _, record in _iter_shape_records(part["shp"], 0)
        )
        numbered = enumerate(
            zip(_iter_dbf_records(part["dbf"], part["encoding"]), shapes),
            part["first_record"],
        )
        if not (
            records := [
                (record_no, row, *shape)
                for record_no, (row, shape) in numbered
                if row is not None
            ]
        ):
            continue
        record_numbers, attributes, sizes, points = zip(*records)
        x, y, z, m = np.concatenate(points, axis=1)
        vertices = pa.StructArray.from_arrays(
            [x, y, z, pa.array(m, mask=m < _MEASURE_NODATA_THRESHOLD)], list("xyzm")
        )
        yield pa.record_batch(
            {
                "path": pa.repeat(part["path"], len(records)),
                "record_no": pa.array(record_numbers, pa.int32()),
                "attributes": pa.array(attributes, pa.map_(pa.string(), pa.string())),
                "geom": to_list_array(
                    to_list_array(vertices, np.concatenate(sizes)),
                    list(map(len, sizes)),
                ),
            }
        )


def _split_shp(shp: bytes, size: int) -> tuple[int, Iterator[bytes]]:
    (n_words,) = unpack(">i", shp, 24)
    shp, starts = take(shp, 0, max(2 * n_words, _SHP_HEADER_BYTES)), []
    for start, record in _iter_shape_records(shp, _SHP_HEADER_BYTES):
        _parse_shape(record)
        starts.append(start)
    return len(starts), (
        bytes(shp[start:stop]) for start, stop in pairwise([*starts[::size], len(shp)])
    )


def _split_dbf(dbf: bytes, size: int) -> tuple[int, Iterator[bytes]]:
    """Split a DBF file into standalone tables, each with a copy of the header updated with its record count."""
    n_records, header_size, record_size = unpack("<IHH", dbf, 4)
    body = take(dbf, header_size, n_records * record_size)

    def build_part(start: int) -> bytes:
        records = body[start * record_size : (start + size) * record_size]
        return (
            dbf[:4]
            + min(size, n_records - start).to_bytes(4, "little")
            + dbf[8:header_size]
            + records
        )

    return n_records, map(build_part, range(0, n_records, size))


def _iter_shape_records(shp: bytes, offset: int) -> Iterator[tuple[int, bytes]]:
    while offset < len(shp):
        record = take(shp, offset + 8, 2 * unpack(">i", shp, offset + 4)[0])
        yield offset, record
        offset += 8 + len(record)


def _parse_shape(record: bytes) -> tuple[list[int], Sequence[np.ndarray]]:
    """Return the vertex count of each piece in a record, and array views of its x, y, z and m values."""
    (shape_type,) = unpack("<i", record, 0)
    if shape_type not in (_NULL_SHAPE, _POLYLINE_Z):
        raise UnreadableFileError("unsupported_shape_type")
    return _parse_polyline(record) if shape_type == _POLYLINE_Z else ([], _EMPTY_POINTS)


def _parse_polyline(record: bytes) -> tuple[list[int], Sequence[np.ndarray]]:
    n_pieces, n_points = unpack("<ii", record, 36)
    sizes = np.diff(numbers("<i4", record, 44, n_pieces), append=n_points)
    if sizes.sum() != n_points or (sizes < 0).any():
        raise UnreadableFileError("bad_piece_offsets")
    xy_offset = 44 + 4 * n_pieces
    z_offset = xy_offset + 16 * n_points + 16
    m_offset = z_offset + 8 * n_points + 16
    xy = numbers("<f8", record, xy_offset, 2 * n_points)
    m = (
        numbers("<f8", record, m_offset, n_points)
        if len(record) > m_offset
        else np.full(n_points, -np.inf)
    )
    return sizes.tolist(), (
        xy[::2],
        xy[1::2],
        numbers("<f8", record, z_offset, n_points),
        m,
    )


def _iter_dbf_records(
    dbf: bytes, encoding: str
) -> Iterator[dict[str, str | None] | None]:
    """Yield each record's trimmed strings keyed by lowercase field name, or None if it is flagged as deleted."""
    n_records, header_size, record_size = unpack("<IHH", dbf, 4)
    body = take(dbf, header_size, n_records * record_size)
    fields, start = {}, 1
    for offset in range(32, header_size - 32, 32):
        name, size = unpack("11s5xB", dbf, offset)
        if name.startswith(b"\r"):
            break
        fields[name.partition(b"\0")[0].decode("latin-1").strip().lower()] = slice(
            start, start + size
        )
        start += size
    for idx in range(n_records):
        record = bytes(take(body, idx * record_size, record_size))
        values = {
            name: record[span].decode(encoding, "replace").strip(" ") or None
            for name, span in fields.items()
        }
        yield None if record.startswith(b"*") else values
