"""Binary parsing of polygon shapefiles, per the ESRI Shapefile Technical Description (1998) and the dBASE format."""

import codecs
import struct
from collections.abc import Iterator

import numpy as np

from inventmap.functions.rings import Shape, assign_holes_to_shells, signed_area
from inventmap.sources.spans import Span

# Exceptions raised by corrupt files. File system errors are excluded so that Spark retries them.
DECODE_ERRORS = (ValueError, LookupError, struct.error)

# The .shp magic number and header size, and the shape type codes for Null, Polygon, PolygonZ and PolygonM.
_FILE_CODE, _HEADER_BYTES = 9994, 100
_NULL_SHAPE, _POLYGON_SHAPES = 0, (5, 15, 25)


def read_index_offsets(shp: Span, shx: Span | None) -> np.ndarray | None:
    """Return record start offsets plus the final end offset, or None unless the index covers the .shp file exactly."""
    if shx is None or shx.length < _HEADER_BYTES or (shx.length - _HEADER_BYTES) % 8:
        return None
    starts, lengths = (
        2
        * np.frombuffer(shx.read(), ">u4", offset=_HEADER_BYTES)
        .astype(np.int64)
        .reshape(-1, 2)
        .T
    )
    offsets = np.append(_HEADER_BYTES, starts + 8 + lengths)
    return (
        offsets
        if np.array_equal(offsets, np.append(starts, _declared_file_size(shp)))
        else None
    )


def offsets_match_records(
    shp: Span, offsets: np.ndarray, record_indices: np.ndarray
) -> bool:
    """Return whether each given record has a header with the expected record number and length at its offset."""
    with shp.open() as file:
        headers = [
            struct.unpack(">II", file.read_at(8, offsets[i])) for i in record_indices
        ]
    return headers == [
        (i + 1, (offsets[i + 1] - offsets[i] - 8) // 2) for i in record_indices
    ]


def walked_offsets(shp: Span) -> np.ndarray:
    """Compute the same offsets as :func:`read_index_offsets` by scanning the record headers sequentially."""
    offsets = [_HEADER_BYTES]
    file_size = _declared_file_size(shp)
    with shp.open() as file:
        while offsets[-1] < file_size:
            offsets.append(
                offsets[-1]
                + 8
                + 2 * struct.unpack(">4xI", file.read_at(8, offsets[-1]))[0]
            )
    return np.array(offsets)


def _declared_file_size(shp: Span) -> int:
    file_code, num_words = struct.unpack(">i20xI", shp.part(0, 28).read())
    if file_code != _FILE_CODE or 2 * num_words > shp.length:
        raise ValueError("the .shp file is cut short or is no shapefile")
    return 2 * num_words


def read_dbf_header(dbf: Span) -> tuple[bytes, int, int]:
    """Return the header bytes, record count and record size of a .dbf attribute table."""
    num_records, header_bytes, record_bytes = struct.unpack(
        "<4xIHH", dbf.part(0, 12).read()
    )
    return dbf.part(0, header_bytes).read(), num_records, record_bytes


def parse_dbf_records(header: bytes, records: bytes) -> np.ndarray:
    """Parse .dbf records into a structured array of byte strings."""
    names, formats = ["deletion mark"], ["S1"]
    for offset in range(32, len(header) - 31, 32):
        name, width = struct.unpack_from("11s5xB", header, offset)
        if name.startswith(b"\r"):
            break
        names.append(name.partition(b"\0")[0].decode("latin-1").strip())
        formats.append(f"S{width}")
    (record_bytes,) = struct.unpack_from("<H", header, 10)
    return np.frombuffer(
        records,
        np.dtype({"names": names, "formats": formats, "itemsize": record_bytes}),
    )


def encoding(cpg: Span | None) -> str:
    """Resolve the encoding name or code page number in a .cpg file to a codec name, defaulting to Latin-1."""
    name = (cpg.read() if cpg else b"").decode("utf-8-sig").strip().removeprefix(
        "ANSI "
    ) or "latin-1"
    if name.isdigit():
        name = f"iso8859-{name[4:]}" if name.startswith("8859") else f"cp{name}"
    return codecs.lookup(name).name


def shapes(records: bytes) -> Iterator[tuple[Shape | None, str | None]]:
    """Decode consecutive .shp records, yielding each shape with an optional problem message."""
    start = 0
    while start < len(records):
        end = start + 8 + 2 * struct.unpack_from(">4xI", records, start)[0]
        record = memoryview(records)[start + 8 : end]
        start = end
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == _NULL_SHAPE:
            yield None, None
        elif shape_type in _POLYGON_SHAPES:
            num_rings, num_points = struct.unpack_from("<II", record, 36)
            ring_starts = np.frombuffer(record, "<i4", num_rings, 44)
            vertices = np.frombuffer(
                record, "<f8", 2 * num_points, 44 + 4 * num_rings
            ).reshape(-1, 2)
            yield _assemble_polygons(
                [ring for ring in np.split(vertices, ring_starts[1:]) if len(ring)]
            )
        else:
            raise ValueError(f"shape type {shape_type} is no polygon")


def _assemble_polygons(rings: list[np.ndarray]) -> tuple[Shape, str | None]:
    """Treat clockwise rings as shells and assign each other ring as a hole to its smallest enclosing shell, if any."""
    shells, holes = [], []
    for ring in rings:
        (shells if signed_area(ring) < 0 else holes).append(ring)
    polygons = assign_holes_to_shells(shells, holes)
    num_orphan_holes = len(rings) - sum(map(len, polygons))
    return polygons, (
        f"holes outside every shell were left out: {num_orphan_holes}"
        if num_orphan_holes
        else None
    )
