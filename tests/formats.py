"""Test data builders for the file formats that the library reads."""

import io
import json
import struct
import zipfile
import zlib
from itertools import accumulate

import numpy as np


def save(folder, files):
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def build_shp(shapes, measured=True):
    """Build a PolyLineZ .shp file. Each shape is a list of parts with ``(x, y, z, m)`` points, or None for a null shape."""
    body = b""
    for record_number, parts in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if parts is not None:
            points = np.array(
                [point for part in parts for point in part], "<f8"
            ).reshape(-1, 4)
            part_offsets = [0, *accumulate(map(len, parts))][:-1]
            record = struct.pack(
                f"<i32x2i{len(parts)}i", 13, len(parts), len(points), *part_offsets
            )
            record += points[:, :2].tobytes() + bytes(16) + points[:, 2].tobytes()
            record += bytes(16) + points[:, 3].tobytes() if measured else b""
        body += struct.pack(">2i", record_number, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 13)
        + body
    )


def build_dbf(widths, rows, encoding="utf-8", deleted=()):
    header = struct.pack(
        "<B3xIHH20x", 3, len(rows), 33 + 32 * len(widths), 1 + sum(widths.values())
    )
    fields = b"".join(
        struct.pack("11sc4xB15x", name.encode(), b"C", width)
        for name, width in widths.items()
    )
    records = b"".join(
        (b"*" if record_number in deleted else b" ")
        + b"".join(
            str(value).encode(encoding).ljust(width)
            for value, width in zip(row, widths.values())
        )
        for record_number, row in enumerate(rows, 1)
    )
    return header + fields + b"\r" + records + b"\x1a"


def build_las(
    points, point_format=0, padding=0, scale=0.01, offset=(-700_000, -1_000_000, 0)
):
    record_size = (20, 28)[point_format]
    header = struct.pack(
        "<4s20x2B68xHI4xBHI20x",
        b"LASF",
        1,
        2,
        227,
        227 + padding,
        point_format,
        record_size,
        len(points),
    )
    records = np.zeros((len(points), record_size // 4), "<i4")
    records[:, :3] = np.rint((np.reshape(points, (-1, 3)) - offset) / scale)
    return (
        header
        + struct.pack("<6d48x", scale, scale, scale, *offset)
        + bytes(padding)
        + records.tobytes()
    )


def build_zip(entries):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_geotiff(
    heights,
    x0,
    y0,
    strip_rows=None,
    tile_side=None,
    deflate=False,
    nodata="-9999",
    compress=zlib.compress,
):
    heights = np.asarray(heights, "<f4")
    height, width = heights.shape
    if tile_side:
        padded = np.pad(heights, ((0, -height % tile_side), (0, -width % tile_side)))
        tile_origins = [
            (row, col)
            for row in range(0, height, tile_side)
            for col in range(0, width, tile_side)
        ]
        blocks = [
            padded[row : row + tile_side, col : col + tile_side]
            for row, col in tile_origins
        ]
    else:
        blocks = [
            heights[row : row + strip_rows] for row in range(0, height, strip_rows)
        ]
    blocks = [
        compress(block.tobytes()) if deflate else block.tobytes() for block in blocks
    ]
    byte_counts = list(map(len, blocks))
    offsets = list(accumulate([8, *byte_counts[:-1]]))
    tile_tags = (
        {322: [tile_side], 323: [tile_side], 324: offsets, 325: byte_counts}
        if tile_side
        else {}
    )
    integer_tags = {
        256: [width],
        257: [height],
        258: [32],
        259: [8 if deflate else 1],
        339: [3],
    }
    integer_tags |= tile_tags or {273: offsets, 278: [strip_rows], 279: byte_counts}
    tags = {tag: (4, np.array(values, "<u4")) for tag, values in integer_tags.items()}
    tags |= {
        33550: (12, np.array([30.0, 30, 0])),
        33922: (12, np.array([0.0, 0, 0, x0, y0, 0])),
    }
    tags[42113] = 2, np.frombuffer(nodata.encode() + b"\0", "u1")
    data = b"".join(blocks)
    ifd = struct.pack("<H", len(tags))
    for tag, (field_type, values) in sorted(tags.items()):
        value_or_offset = values.tobytes()
        if len(value_or_offset) > 4:
            value_or_offset, data = (
                struct.pack("<I", 8 + len(data)),
                data + value_or_offset,
            )
        ifd += struct.pack("<HHI4s", tag, field_type, len(values), value_or_offset)
    return b"II*\0" + struct.pack("<I", 8 + len(data)) + data + ifd + bytes(4)


def response_body(*elements, **json_options):
    return json.dumps({"version": 0.6, "elements": list(elements)}, **json_options)


def osm_element(kind, key, line=None, at=None, members=None, **tags):
    """Build an OSM element, omitting fields that are None."""
    fields = {
        "type": kind,
        "id": key,
        "tags": tags or None,
        "geometry": _geometry(line),
        "members": members,
    }
    fields |= dict(zip(("lon", "lat"), at or ()))
    return {name: value for name, value in fields.items() if value is not None}


def osm_member(kind, ref, line=None):
    return {"type": kind, "ref": ref, "role": ""} | (
        {} if line is None else {"geometry": _geometry(line)}
    )


def _geometry(line):
    return line and [{"lat": point[1], "lon": point[0]} for point in line]
