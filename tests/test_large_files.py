"""One large CSV file, shapefile or GeoJSON file is read by several tasks. All broken input is made up for the tests."""

import csv
import io
import json
import struct
from unittest import mock

import pytest
from pyspark.sql.functions import regexp_replace, spark_partition_id

from inventmap.sources import geojson, shapefile_format, shapefiles, spans
from inventmap.sources.csv_files import parse_csv_files
from inventmap.sources.tables import read_downloads
from tests.support import DataFolder, box, records, session_settings, sorted_tuples
from tests.test_file_formats import dbf, download_rows, shp
from tests.test_scaling import final_plan


def in_folder(spark, data: DataFolder, files: dict[str, bytes]):
    for path, content in files.items():
        (data.root / "plain" / path).parent.mkdir(parents=True, exist_ok=True)
        (data.root / "plain" / path).write_bytes(content)
    return read_downloads(spark, f"{data.path}/plain", "in")


def in_table(spark, data: DataFolder, files: dict[str, bytes]):
    return read_downloads(
        spark, data.add("source_files", download_rows(files)).path, "in"
    )


def count_nonempty_partitions(df) -> int:
    return len(set(sorted_tuples(df.withColumn("task", spark_partition_id()), "task")))


parametrize_storage = pytest.mark.parametrize("stored", [in_folder, in_table])


def make_csv_bytes(*rows: tuple, encoding: str = "latin-1") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode(encoding)


@parametrize_storage
def test_large_csv_file_is_parsed_in_parallel(spark, data, stored):
    rows = [(f'Cañon "{number}", CO', number) for number in range(5000)]
    files_df = stored(
        spark, data, {"in/large.csv": make_csv_bytes(("NAME", "N"), *rows)}
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        result_df = parse_csv_files(
            files_df, {"NAME": "string", "N": "bigint"}, "ISO-8859-1"
        )
        assert count_nonempty_partitions(result_df) > 1 and sorted_tuples(
            result_df, "NAME", "N"
        ) == sorted_tuples(rows)
        plan = final_plan(result_df)
    assert ("FileScan csv" in plan and "Exchange" not in plan) == (stored is in_folder)


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-8"])
def test_csv_file_scan_matches_in_memory_parsing(spark, data, encoding):
    files = {
        "in/a.csv": make_csv_bytes(
            ("NAME", "N"), ("Cañon", 1), ("NAME", "N"), ("#x", ""), (" padded ", " 2 ")
        ),
        "in/a+b [1] {x,y} 100%.csv": make_csv_bytes(
            ("NAME", "N", "other"), ("x" * 100_000, 3, "")
        ),
        "in/deeper/turned.csv": make_csv_bytes(
            ("n", "N", "NAME", "NAME"), (0, 4, "first", "second")
        ),
        "in/marked.csv": make_csv_bytes(("NAME",), ("Cañon",), encoding="utf-8-sig"),
        "in/ragged.csv": b'\n  \nNAME,N\n\n5" pipe,1.5\r"",\r\n \t\nshort\nlong,9,9\n"a""b"c,7',
        "in/line_ends.csv": make_csv_bytes(
            ("N", "NAME"), (5, "two\r\nlines"), (6, '"\n,\n')
        ),
        "in/unclosed.csv": b'NAME,N\n"open,8\nnext,9\n',
        "in/other.csv": b"X\n1\n",
        "in/only_header.csv": b"NAME,N",
        "in/blank.csv": b" \n",
    }
    column_types = {"NAME": "string", "N": "bigint"}
    scanned_df, in_memory_df = (
        parse_csv_files(stage_files(spark, data, files), column_types, encoding)
        for stage_files in (in_folder, in_table)
    )
    assert (
        sorted_tuples(scanned_df) == sorted_tuples(in_memory_df)
        and len(sorted_tuples(in_memory_df)) == 17
    )
    assert ("in/line_ends.csv", "two\r\nlines", 5) in sorted_tuples(in_memory_df)
    assert final_plan(scanned_df).count("FileScan csv") == 4


def shx(shp_bytes: bytes) -> bytes:
    entries, offset = b"", 100
    while offset < len(shp_bytes):
        (length_in_words,) = struct.unpack_from(">4xi", shp_bytes, offset)
        entries = entries + struct.pack(">2i", offset // 2, length_in_words)
        offset = offset + 8 + 2 * length_in_words
    return shp_bytes[:100] + entries


SHAPES = [
    None if number % 7 == 0 else [box(number, 0, number + 1, 1)[::-1]]
    for number in range(1, 301)
]
SHP_BYTES = shp(*SHAPES)
DBF_BYTES = dbf(
    "latin-1",
    *(
        ("*" if number % 5 == 0 else " ", str(number), f"Nº {number}")
        for number in range(1, 301)
    ),
)
LIVE_RECORDS = [
    ("in/a.shp", number, f"{number:05d}", f"Nº {number}", rings and [rings])
    for number, rings in enumerate(SHAPES, 1)
    if number % 5
]


@parametrize_storage
def test_large_shapefile_is_decoded_in_parallel(spark, data, stored):
    files_df = stored(
        spark,
        data,
        {"in/a.shp": SHP_BYTES, "in/a.shx": shx(SHP_BYTES), "in/a.dbf": DBF_BYTES},
    )
    chunks_df = shapefiles.split_into_chunks(files_df, run_bytes=2000)
    decoded_df = shapefiles.decode_chunks(chunks_df).drop("problem")
    assert count_nonempty_partitions(decoded_df) > 1 and sorted_tuples(
        decoded_df
    ) == sorted_tuples(LIVE_RECORDS)

    byte_ranges = [chunk["shp"] for chunk in records(chunks_df)]
    assert (
        sum(span["length"] for span in byte_ranges) == len(SHP_BYTES) - 100
        and max(span["length"] for span in byte_ranges) < 2000
    )
    assert {span["content"] is None for span in byte_ranges} == {stored is in_folder}


def test_chunks_embed_content_of_files_only_spark_can_open(spark, data):
    files_df = in_folder(spark, data, {"in/a.shp": SHP_BYTES, "in/a.dbf": DBF_BYTES})
    remote_files_df = files_df.withColumn(
        "location", regexp_replace("location", "^file:", "unknown://host")
    )
    assert sorted_tuples(
        shapefiles.decode_shapefiles(remote_files_df, run_bytes=9000)[0]
    ) == sorted_tuples(LIVE_RECORDS)


def test_valid_index_avoids_sequential_scan_and_invalid_index_is_ignored():
    def plan_chunks(shx_bytes: bytes | None) -> list[dict]:
        file_spans = (
            content and spans.Span(None, 0, len(content), content)
            for content in (SHP_BYTES, shx_bytes, DBF_BYTES, None)
        )
        return shapefiles._plan_chunks(2000, *file_spans)

    with mock.patch.object(
        shapefile_format, "walked_offsets", side_effect=AssertionError("walked")
    ):
        expected = plan_chunks(shx(SHP_BYTES))
    for shx_bytes in (
        None,
        shx(SHP_BYTES)[:-8],
        shx(SHP_BYTES)[:-3],
        b"junk" * 625,
        shx(shp(*reversed(SHAPES))),
        shx(shp(None)),
    ):
        assert plan_chunks(shx_bytes) == expected
    assert plan_chunks(shx(shp(*sorted(SHAPES, key=bool)))) == expected


def test_corrupt_chunk_rejects_entire_shapefile_without_affecting_others(spark, data):
    corrupt_shp = SHP_BYTES[:-128] + struct.pack("<i", 3) + SHP_BYTES[-124:]
    files = {
        "in/a.shp": SHP_BYTES,
        "in/a.dbf": DBF_BYTES,
        "in/b.shp": corrupt_shp,
        "in/b.shx": shx(SHP_BYTES),
        "in/b.dbf": DBF_BYTES,
    }
    files |= {
        "in/empty.shp": shp(),
        "in/empty.shx": shx(shp()),
        "in/empty.dbf": dbf("latin-1"),
    }
    decoded_df, errors_df = shapefiles.decode_shapefiles(
        in_folder(spark, data, files), run_bytes=2000
    )
    assert sorted_tuples(decoded_df) == sorted_tuples(LIVE_RECORDS)
    assert sorted_tuples(errors_df) == [
        ("in/b.shp", None, "shape type 3 is no polygon")
    ]


@parametrize_storage
def test_large_feature_collection_is_parsed_in_parallel(spark, data, stored):
    shapes = [box(number, 0, number + 0.1, 1e-7) for number in range(400)]
    geometries = [
        {"type": "Polygon", "coordinates": [[[v["x"], v["y"]] for v in shape]]}
        for shape in shapes
    ]
    features = [
        {"properties": {"GEOID": str(n)}, "geometry": geometry}
        for n, geometry in enumerate(geometries)
    ]
    files = {
        "in/a.geojson": json.dumps({"features": features}).encode(),
        "in/none.geojson": b'{"features": []}',
    }
    result_df = geojson.parse_features(stored(spark, data, files))
    assert count_nonempty_partitions(result_df) > 1
    assert sorted_tuples(result_df) == sorted_tuples(
        [
            ("in/a.geojson", n + 1, str(n), None, [[shape]])
            for n, shape in enumerate(shapes)
        ]
    )
    post_shuffle_plan, _, pre_shuffle_plan = final_plan(result_df).partition("Exchange")
    assert (
        "ArrayType(DoubleType" in post_shuffle_plan
        and "ArrayType(DoubleType" not in pre_shuffle_plan
    )
