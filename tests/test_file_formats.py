"""The HTML, CSV, GeoJSON and shapefile readers. All broken input here is made up for the tests."""

import csv
import io
import json
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from inventmap.plans.geography.boundary_files import read_geojson, read_shapefiles
from inventmap.sources import geojson
from inventmap.sources.csv_files import parse_csv_files
from inventmap.sources.html_tables import extract_largest_table
from inventmap.sources.tables import read_downloads, read_table
from tests.support import boundary_row, box, ring, sorted_tuples


def download_rows(files: dict[str, bytes]) -> list[dict]:
    return [
        {"file_path": path, "file_bytes": content} for path, content in files.items()
    ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ("<TR><TD>1<TD>2<tr><td>3", [["1", "2"], ["3", None]]),
        ("<tr><td>1<td>2<td>beyond<tr></tr>", [["1", "2"], [None, None]]),
        (
            "<tr><td rowspan=2>x<td>1<tr><td>2<tr><td>3",
            [["x", "1"], ["x", "2"], ["3", None]],
        ),
        ("<tr><td>1<td ROWSPAN='9'>x<tr><td>2", [["1", "x"], ["2", "x"]]),
        ('<tr><td colspan="2" rowspan="2">x<tr>', [["x", "x"], ["x", "x"]]),
        (
            "<tr><td>1<td rowspan=2>x<tr><td rowspan=2 colspan=2>y<tr>",
            [["1", "x"], ["y", "x"], ["y", "y"]],
        ),
        (
            "<tbody><tr><td rowspan=0>x<td>1<tr><td>2<tbody><tr><td>3",
            [["x", "1"], ["x", "2"], ["3", None]],
        ),
        ("<tr><td colspan=junk>1<td data-colspan=2>2", [["1", "2"]]),
        (
            '<tr style="color:red; DISPLAY: none"><td rowspan=2>x<tr><td>1<td>2',
            [["1", "2"]],
        ),
        ('<tr title="display:none"><td title="a>b">1<td>2 < 3', [["1", "2 < 3"]]),
        (
            "<tr><td> <a href=#>Ca&ntilde;on</a>&nbsp;\n&amp; <b>Co</b> <td>&nbsp;",
            [["Cañon & Co", None]],
        ),
        (
            "<tr><td>0<!-- <td>x -->07<script>'<td>'</script></td>stray<td>&lt;td&gt;",
            [["007", "<td>"]],
        ),
        ("</tr><td>1<td>2", [["1", "2"]]),
        (
            '<tr><td><a title="<!--">1</a><td><a title="<td><tr>">2<tr><td>3',
            [["1", "2"], ["3", None]],
        ),
        (
            "<tr><td>1<!--><td>2<!---><tr><td>3<!-- x --!>4<td>5<!-- never closed",
            [["1", "2"], ["34", "5"]],
        ),
        ("<tr><td><![if !x]>12<![endif]><td><?php 1 ?>3</ >4</>", [["12", "34"]]),
        (
            "<tr><td>1<td>2<caption>A title</caption><tr><td>3",
            [["1", "2"], ["3", None]],
        ),
        (
            "<tr><td><textarea><td>&amp;</TEXTAREA >!<td><xmp><b>&amp;</xmp>",
            [["<td>&!", "<b>&amp;"]],
        ),
        (
            "<tr><td>&am<b></b>p;<td>1<style>a::after { content: '<!--' }</style>2",
            [["&amp;", "12"]],
        ),
    ],
)
def test_html_row_parsing_matches_browser_layout(rows, expected):
    assert extract_largest_table(
        f"<p>text<table><tr><th>a<th>b{rows}</table><td>after"
    ) == [["a", "b"], *expected]


def test_extracts_largest_table_and_breaks_ties_by_document_order():
    small = "<table><tr><th>s<tr><td>1"
    wide = "<table><tr><th>w<th>w<tr><td>1"
    tall = "<table><tr><th>t<tr><tr>"
    assert extract_largest_table("</table>".join([small, wide, tall]))[0] == ["w", "w"]
    assert (
        extract_largest_table("<tablet><tr><td>x")
        == extract_largest_table("<table></table>")
        == [[]]
    )


@pytest.mark.parametrize("element", ["textarea", "script", "title", "iframe"])
def test_tables_in_raw_text_elements_are_ignored(element):
    page = f"<{element}><table><tr><th>a<th>b<tr><tr></table></{element}><table><tr><th>real<tr><td>1<td class='cut"
    assert extract_largest_table(page) == [["real"], ["1"]]


def test_download_directories_are_read_recursively(spark, tmp_path):
    root = tmp_path / "in" / "my data"
    for path in ("in/a.csv", "in/older/in/b.csv", "other/c.csv"):
        (root / path).parent.mkdir(parents=True)
        (root / path).write_text(path)
    actual = sorted_tuples(
        read_downloads(spark, str(root), "in"), "file_path", "file_bytes"
    )
    assert actual == [
        (path, path.encode()) for path in ("in/a.csv", "in/older/in/b.csv")
    ]


def test_csv_numeric_columns_accept_only_decimal_and_scientific_notation(spark, data):
    data.add(
        "source_files",
        download_rows({"in/a.csv": b"N\n9F\n7d\n0x1p3\nNaN\nInfinity\n 5 \n-.5\n1e2"}),
    )
    parsed_df = parse_csv_files(read_downloads(spark, data.path, "in"), {"N": "double"})
    assert sorted_tuples(parsed_df.dropna(), "N") == [(-0.5,), (5.0,), (100.0,)]


def test_csv_columns_are_resolved_by_name_per_file(spark, data):
    values = [
        "plain",
        "Cañon, CO",
        'say "hi"',
        '"',
        "two\r\nlines",
        " padded ",
        ",",
        "x" * 100_000,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("extra", "N", "NAME"), *(("-", n, value) for n, value in enumerate(values))]
    )
    ragged_csv = 'NAME,N\n\n5" pipe,1.5\n"",\nshort\nlong,9,9'
    files = {
        "in/a.csv": buffer.getvalue(),
        "in/b.csv": ragged_csv,
        "in/c.csv": "N\n11\n",
        "in/d.csv": "",
        "e.csv": ragged_csv,
    }
    data.add(
        "source_files",
        download_rows({path: text.encode("latin-1") for path, text in files.items()}),
    )
    parsed_df = parse_csv_files(
        read_downloads(spark, data.path, "in"),
        {"NAME": "string", "N": "bigint"},
        "ISO-8859-1",
    )
    other_file_rows = [
        ('5" pipe', None),
        (None, None),
        ("short", None),
        ("long", 9),
        (None, 11),
    ]
    assert sorted_tuples(parsed_df, "NAME", "N") == sorted_tuples(
        [(value, n) for n, value in enumerate(values)] + other_file_rows
    )


def test_byte_order_mark_is_stripped_from_csv_header(spark, data):
    data.add(
        "source_files", download_rows({"in/a.csv": "NAME\nCañon".encode("utf-8-sig")})
    )
    assert sorted_tuples(
        parse_csv_files(read_downloads(spark, data.path, "in"), {"NAME": "string"})
    ) == [("in/a.csv", "Cañon")]


def test_geojson_round_trip(spark, data, tmp_path):
    areas = [
        boundary_row(f"{n:05d}", f'Área "{n}" 100%', [box(n, 0, n + 0.1, 1e-7)])
        for n in range(20)
    ]
    areas.append(
        boundary_row(
            "99999", "Isles", [box(0, 0, 9, 9), box(1, 1, 2, 2)], [box(10, 10, 11, 11)]
        )
    )
    boundaries_df = read_table(
        spark, data.add("area_boundaries", areas).path, "area_boundaries"
    )
    layer_df = boundaries_df.withColumn(
        "geometry_json", geojson.geometry_json(col("polygons"))
    )
    geojson.write_collections(
        geojson.build_feature_collections(layer_df, bytes_per_collection=500),
        str(tmp_path / "layer"),
    )

    output_files = {
        f"layers/{path.name}": path.read_bytes()
        for path in Path(tmp_path / "layer").glob("*.geojson")
    }
    assert len(output_files) > 1 and {
        json.loads(content)["type"] for content in output_files.values()
    } == {"FeatureCollection"}
    columns = ("geoid", "area_name", "polygons")
    round_trip_df = read_geojson(
        spark, data.add("source_files", download_rows(output_files)).path
    )
    assert sorted_tuples(round_trip_df, *columns) == sorted_tuples(
        boundaries_df, *columns
    )


def test_irregular_geojson_features_are_retained(spark, data, warehouse):
    polygon_3d = {
        "type": "Polygon",
        "coordinates": [[[0, 0, 5], [1, 0, 5], [0, 1, 5], [0, 0, 5]]],
    }
    features = [
        {
            "properties": {"GEOID": "42"},
            "geometry": {"type": "Point", "coordinates": [1, 2]},
        },
        {"properties": None, "geometry": polygon_3d},
        {"properties": {"NAME": "Nowhere"}, "geometry": None},
    ]
    content = json.dumps(
        {"type": "FeatureCollection", "features": features}, indent=1
    ).encode()
    files = {
        "layers/a.geojson": content,
        "layers/cut.geojson": content[:-1],
        "layers/b.json": content,
    }
    result_df = read_geojson(
        spark, data.add("source_files", download_rows(files)).path, warehouse.root
    )
    assert sorted_tuples(result_df.drop("file_path")) == [
        (1, "42", None, None),
        (2, None, None, [[ring((0, 0), (1, 0), (0, 1))]]),
        (3, None, "Nowhere", None),
    ]
    assert sorted_tuples(warehouse.read("unreadable_layers")) == [
        ("layers/cut.geojson",)
    ]


def shp(*shapes: list | None) -> bytes:
    body = b""
    for record_number, rings in enumerate(shapes, 1):
        record = struct.pack("<i", 0)
        if rings:
            ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            record = struct.pack(
                f"<i32x2i{len(rings)}i",
                5,
                len(rings),
                sum(map(len, rings)),
                *ring_offsets,
            )
            record += b"".join(
                struct.pack("<2d", vertex["x"], vertex["y"])
                for vertices in rings
                for vertex in vertices
            )
        body += struct.pack(">2i", record_number, len(record) // 2) + record
    return struct.pack(">i20xi72x", 9994, 50 + len(body) // 2) + body


def dbf(encoding: str, *rows: tuple[str, str, str]) -> bytes:
    fields = struct.pack("11sc4xB15x", b"NAME", b"C", 20) + struct.pack(
        "11sc4xB15x", b"GEOID", b"C", 7
    )
    body = b"".join(
        deletion_flag.encode()
        + name.encode(encoding).ljust(20)
        + geoid.encode().ljust(7)
        for deletion_flag, geoid, name in rows
    )
    return struct.pack("<4xIHH20x", len(rows), 97, 28) + fields + b"\r" + body


def test_shapefile_holes_are_assigned_to_smallest_enclosing_shell(spark, data):
    outer_shell = box(0, 0, 9, 9)[::-1]
    outer_hole = box(1, 1, 8, 8)
    inner_shell = box(2, 2, 7, 7)[::-1]
    inner_hole = box(3, 3, 4, 4)
    touching_hole = ring((0, 0), (0.5, 0.2), (0.2, 0.5))
    files = {
        "boundaries/a.shp": shp(
            [outer_shell],
            [inner_hole, outer_shell, inner_shell, outer_hole, touching_hole],
            None,
        ),
        "boundaries/a.dbf": dbf(
            "utf-8",
            ("*", "1", "Deleted"),
            (" ", " 42", "Cañon"),
            (" ", "1234567", "Void"),
        ),
        "boundaries/a.cpg": b"UTF-8\r\n",
    }
    assert sorted_tuples(
        read_shapefiles(spark, data.add("source_files", download_rows(files)).path)
    ) == [
        (
            "boundaries/a.shp",
            2,
            "00042",
            "Cañon",
            [[outer_shell, outer_hole, touching_hole], [inner_shell, inner_hole]],
        ),
        ("boundaries/a.shp", 3, "1234567", "Void", None),
    ]


def test_orphan_hole_is_reported(spark, data, warehouse):
    shell = box(0, 0, 1, 1)[::-1]
    files = {
        "boundaries/a.shp": shp([shell, box(5, 5, 6, 6)]),
        "boundaries/a.dbf": dbf("utf-8", (" ", "1", "A")),
    }
    result_df = read_shapefiles(
        spark, data.add("source_files", download_rows(files)).path, warehouse.root
    )
    assert sorted_tuples(result_df, "polygons") == [([[shell]],)]
    errors = sorted_tuples(warehouse.read("unreadable_shapefiles"))
    assert errors == [
        ("boundaries/a.shp", 1, "holes outside every shell were left out: 1")
    ]


def test_unreadable_shapefiles_are_reported_without_failing_the_job(
    spark, data, warehouse
):
    shp_bytes = shp([box(0, 0, 1, 1)[::-1]])
    dbf_bytes = dbf("latin-1", (" ", "1", "Cañon"))
    file_sets = {
        "plain": {"shp": shp_bytes, "dbf": dbf_bytes},
        "numbered": {"shp": shp_bytes, "dbf": dbf_bytes, "cpg": b"1252"},
        "no_dbf": {"shp": shp_bytes},
        "no_shp": {"dbf": dbf_bytes},
        "cut_shp": {"shp": shp_bytes[:-8], "dbf": dbf_bytes},
        "cut_dbf": {"shp": shp_bytes, "dbf": dbf_bytes[:-8]},
        "unequal": {"shp": shp(None, None), "dbf": dbf_bytes},
        "wrong_encoding": {"shp": shp_bytes, "dbf": dbf_bytes, "cpg": b"UTF-8"},
        "unknown_encoding": {"shp": shp_bytes, "dbf": dbf_bytes, "cpg": b"nonsense"},
    }
    files = {
        f"boundaries/{stem}.{extension}": content
        for stem, parts in file_sets.items()
        for extension, content in parts.items()
    }
    result_df = read_shapefiles(
        spark, data.add("source_files", download_rows(files)).path, warehouse.root
    )
    actual = sorted_tuples(result_df, "file_path", "area_name")
    assert actual == [
        ("boundaries/numbered.shp", "Cañon"),
        ("boundaries/plain.shp", "Cañon"),
    ]
    unreadable_paths = sorted_tuples(
        warehouse.read("unreadable_shapefiles"), "file_path"
    )
    assert unreadable_paths == sorted(
        (f"boundaries/{stem}.shp",) for stem in list(file_sets)[2:]
    )
