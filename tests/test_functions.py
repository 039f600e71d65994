"""Edge-case tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from inventmap.functions import codes, dates, text, urls
from inventmap.functions.json import parse_strict_json
from inventmap.functions.numeric import round_half_even
from inventmap.functions.projection import is_valid_coordinate, unproject, project
from tests.brute_force.planar import albers
from tests.support import day


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (text.pad_key, {"42": "00042", "": "00000", "1234567": "1234567", None: None}),
        (text.legacy_key, {"131100": "31100", " 42\t": "00042", "31080": "31080"}),
        (
            text.name_key,
            {
                "Cañon City, CO": "CA ON CITY CO",
                " beta--city ": "BETA CITY",
                "Straße": "STRASSE",
            },
        ),
        (text.name_words, {"Lake City-Lake, XX": ["LAKE", "CITY", "XX"], "--": []}),
        (
            text.is_digits,
            {"007": True, "7\n": False, "7a": False, "": False, "٧": False},
        ),
        (
            text.plain_number,
            {
                "1,234": 1234,
                "0.25": 0.25,
                "12*": None,
                "-": None,
                "1e3": None,
                "NaN": None,
            },
        ),
        (
            text.leading_year,
            {
                "2019-00-00": 2019,
                "20190107": 2019,
                "unknown": None,
                "": None,
                " 201": None,
            },
        ),
        (codes.patent_of, {"US-D123-S1": "D123", "US-1": None, "US-1-2-B2": None}),
    ],
)
def test_text_functions(evaluate, function, cases):
    assert evaluate(function, cases) == list(cases.values())


def test_value_replacements_are_not_chained(evaluate):
    assert evaluate(
        lambda key: text.replace_values(key, {"a": "b", "b": "c"}), ["a", "z", None]
    ) == ["b", "z", None]


def test_rounding_scales_first_and_has_no_negative_zero(evaluate):
    actual = evaluate(
        lambda value: round_half_even(value, 3),
        [0.0625, 0.1875, 0.5015, -0.0001],
        "double",
    )
    assert list(map(str, actual)) == ["0.062", "0.188", "0.501", "0.0"]


def test_patent_with_any_space_code_is_categorized_as_space(evaluate):
    code_lists = [
        ["B64C1/00", "B64G1/10"],
        [None, "B64U"],
        ["b64g", " B64G"],
        [None],
        [],
        None,
    ]
    assert (
        evaluate(codes.category_of, code_lists, "array<string>")
        == ["Space", "Aviation"] + ["Other"] * 4
    )


def test_first_owner_uses_code_point_order(evaluate):
    owner_lists = [["Zed", "acme", "Ärzte"], ["Acme", ""], ["Acme", None], [], None]
    assert evaluate(codes.first_owner, owner_lists, "array<string>") == [
        "Zed",
        None,
        None,
        None,
        None,
    ]


def test_invalid_packed_dates_parse_to_null(evaluate):
    packed_dates = [20240229, 20230229, 20190000, 2019011, 201901011, 0, None]
    assert (
        evaluate(dates.packed_date, packed_dates, "bigint")
        == [date(2024, 2, 29)] + [None] * 6
    )


def test_weeks_begin_on_monday_in_utc(evaluate):
    actual = evaluate(
        lambda ts: dates.week_start(dates.utc_day(ts)),
        [day(0), day(6.999), day(-0.001)],
        "timestamp",
    )
    assert actual == [date(2024, 1, 1), date(2024, 1, 1), date(2023, 12, 25)]


def test_generates_url_variants(evaluate):
    assert evaluate(
        urls.url_spellings, ["http://www.a.example/?b=x://www.c", "a.example"]
    ) == [
        [
            f"{prefix}a.example/?b=x://www.c"
            for prefix in ("http://www.", "www.", "", "https://")
        ],
        ["a.example", "a.example", "a.example", "https://a.example"],
    ]


def test_raw_capture_url_rewrites_only_first_matching_segment(evaluate):
    actual = evaluate(
        lambda url: urls.raw_capture_url(url, lit("7")),
        ["é/web/7/b/web/7/", "a/web/77/"],
    )
    assert actual == ["é/web/7id_/b/web/7/", "a/web/77/"]


def test_strict_json_parsing_rejects_malformed_documents(evaluate):
    def parse_field(body):
        return parse_strict_json(body, "struct<a:string,b:array<string>>")["a"]

    valid = [
        '{"a": "x"}',
        ' {"b": 3, "a": "x"}\n',
        '{"c": {"closed": false}, "a": "\\u0078"}',
    ]
    # Each synthetic document is malformed in a different way.
    malformed = [
        '{"a": "x"',
        '{"a": "x", "b": ["y',
        '{"a": "x"} more',
        '{"a": "x"}}',
        '{"a": "x"},{}',
        "{'a': 'x'}",
    ]
    malformed += [
        '{"a": "x",}',
        '{"a": "x", "c": NaN}',
        '{"a": "x", "b": ["y" "z"]}',
        "<h1>x</h1>",
        "",
        None,
    ]
    assert evaluate(parse_field, valid + malformed) == ["x"] * len(valid) + [
        None
    ] * len(malformed)


def test_projection_round_trips_worldwide(spark):
    coordinates = [
        (float(x), float(y))
        for x in (-180, -96, -70.5, 0, 84, 84.5, 180)
        for y in (-90, -45, 0, 23, 89.9, 90)
    ]
    x, y = project(col("lon"), col("lat"))
    round_trip_df = spark.createDataFrame(coordinates, "lon double, lat double").select(
        "*", x, y, *unproject(x, y)
    )
    for lon, lat, *actual in round_trip_df.collect():
        assert actual[:2] == pytest.approx(albers(lon, lat), abs=1e-6)
        assert abs(actual[2]) <= 180 and abs((actual[2] - lon + 180) % 360 - 180) < 1e-9
        assert actual[3] == pytest.approx(lat, abs=1e-9)


def test_projection_origin_maps_to_zero(spark):
    assert spark.range(1).select(
        *project(lit(-96.0), lit(23.0))
    ).first() == pytest.approx((0, 0), abs=1e-6)


def test_out_of_range_and_non_finite_latitudes_are_invalid(evaluate):
    latitudes = [90.0, 90.1, float("nan"), float("-inf")]
    assert (
        evaluate(
            lambda latitude: is_valid_coordinate(lit(0.0), latitude),
            latitudes,
            "double",
        )
        == [True] + [False] * 3
    )
