"""Model tests covering known solutions, degenerate inputs and data leakage from held-out years."""

import math
import random

import pytest

from inventmap.plans.models import areas
from inventmap.plans.models.patents import space_classifier
from tests.support import (
    DataFolder,
    assert_same_rows,
    boundary_row,
    population_estimate_row,
    panel_row,
    publication_row,
    sorted_tuples,
)


def add_sized_areas(data, count_fn, kinds=("M1", "M2")):
    rng = random.Random(6)
    area_specs = [
        (
            f"{n:05d}",
            rng.randint(10**4, 10**7),
            rng.randint(10**8, 10**11),
            kinds[n % 2],
        )
        for n in range(12)
    ]
    data.add(
        "area_panel",
        [
            panel_row(geoid, "", 2012, count_fn(*features))
            for geoid, *features in area_specs
        ],
    )
    data.add(
        "population_estimates",
        [
            population_estimate_row(geoid, population)
            for geoid, population, *_ in area_specs
        ],
    )
    return data.add(
        "area_boundaries",
        [
            boundary_row(geoid, "", aland=land_area, lsad=kind)
            for geoid, _, land_area, kind in area_specs
        ],
    )


def test_scaling_fit_recovers_power_law(spark, data):
    add_sized_areas(data, lambda population, *_: 3 * population**1.2)
    constant_rows = [panel_row(f"{n:05d}", "", 2000, 2, "constant") for n in range(9)]
    small_sample_rows = [
        panel_row(f"{n:05d}", "", 2000, 2 + n, "few") for n in range(4)
    ]
    fits_df = areas.population_scaling_fit(
        spark, data.add("area_panel", constant_rows + small_sample_rows).path
    )
    assert_same_rows(fits_df, [("244", 2012, 12, math.log(3), 1.2, 1.0)])


def test_count_model_recovers_exact_coefficients(spark, data):
    add_sized_areas(
        data,
        lambda population, land_area, kind: population**1.1
        * land_area**-0.3
        * (2 if kind == "M1" else 1),
    )
    coefficients = dict(
        sorted_tuples(
            areas.patenting_drivers_model(spark, data.path), "term", "coefficient"
        )
    )
    del coefficients["intercept"]
    assert coefficients == pytest.approx(
        {"log_population": 1.1, "log_land": -0.3, "metro": math.log(2)}, abs=1e-9
    )


def test_count_model_converges_when_optimum_is_far_from_initial_values(spark, data):
    populations = {f"{n:05d}": 10_000 + 90 * n for n in range(12)}
    data.add(
        "area_panel",
        [
            panel_row(geoid, "", 2012, (population / 10_000) ** 30)
            for geoid, population in populations.items()
        ],
    )
    data.add(
        "population_estimates",
        [population_estimate_row(*area) for area in populations.items()],
    )
    boundary_attrs = [
        {"aland": 10**9 * (1 + n * 5 % 7), "lsad": f"M{1 + n % 2}"} for n in range(12)
    ]
    data.add(
        "area_boundaries",
        [
            boundary_row(geoid, "", **attrs)
            for geoid, attrs in zip(populations, boundary_attrs)
        ],
    )
    coefficients = dict(
        sorted_tuples(
            areas.patenting_drivers_model(spark, data.path), "term", "coefficient"
        )
    )
    assert coefficients.pop("intercept") > 130
    assert coefficients == pytest.approx(
        {"log_population": 30, "log_land": 0, "metro": 0}, abs=1e-8
    )


def test_count_model_raises_when_max_iterations_exceeded(spark, data, monkeypatch):
    monkeypatch.setattr("inventmap.models.regression._MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        areas.patenting_drivers_model(
            spark, add_sized_areas(data, lambda population, *_: population).path
        )


@pytest.mark.parametrize(
    "kinds", [("M1", "M1"), ("M1", "M2")], ids=["collinear", "separated"]
)
def test_count_model_returns_null_coefficients_without_unique_finite_maximum(
    spark, data, kinds
):
    add_sized_areas(
        data, lambda population, _, kind: population / 1e5 if kind == "M1" else 0, kinds
    )
    assert (
        sorted_tuples(
            areas.patenting_drivers_model(spark, data.path),
            "coefficient",
            "observations",
        )
        == [(None, 12)] * 4
    )


def test_held_out_year_does_not_leak_into_forecasts(spark, data):
    def get_forecasts():
        return sorted_tuples(
            areas.area_count_forecast(spark, data.path), "cbsa_geoid", "forecast"
        )

    rng = random.Random(8)
    history = [
        panel_row(str(n), "", year, rng.randint(0, n))
        for n in range(40)
        for year in range(2000, 2015)
    ]
    data.add("area_panel", [*history, panel_row("1", "", 2011, 1e7)])
    baseline = get_forecasts()
    data.add(
        "area_panel",
        [
            panel_row(geoid, "", year, 999)
            for geoid in ("1", "new")
            for year in (2015, 2016)
        ],
    )
    assert get_forecasts() == baseline
    assert all(
        0 <= forecast <= int(geoid) for geoid, forecast in baseline if geoid != "1"
    )


def test_forecast_trains_on_early_years_and_tracks_steep_growth(spark, data):
    def get_forecast():
        return dict(
            sorted_tuples(
                areas.area_count_forecast(spark, data.path), "cbsa_geoid", "forecast"
            )
        )["rising"]

    data.add(
        "area_panel",
        [panel_row("rising", "", 2013, 100), panel_row("rising", "", 2014, 200)],
    )
    baseline = get_forecast()
    assert baseline >= 200
    data.add(
        "area_panel",
        [
            panel_row(str(n), "", 1980 + offset, 16 >> offset)
            for n in range(20)
            for offset in range(5)
        ],
    )
    assert 150 < get_forecast() < baseline


@pytest.mark.parametrize(
    ("mixes", "expected"),
    [
        ({"1": (0, 0)}, []),
        ({"1": (1, 2), "2": (3, 6)}, [("1", "1"), ("2", "1")]),
        (
            {"1": (1, 0), "2": (0, 4), "3": (5, 0), "4": (2, 2)},
            [("1", "1"), ("2", "2"), ("3", "1"), ("4", "4")],
        ),
    ],
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, data, mixes, expected):
    rows = [
        panel_row(geoid, "", 2000, n, code)
        for geoid, mix in mixes.items()
        for n, code in zip(mix, (f"7.{geoid}", "70"))
    ]
    clusters_df = areas.area_technology_clusters(
        spark, data.add("area_panel", rows).path
    )
    assert_same_rows(
        clusters_df.drop("total_patents"), [(*row, 0.0) for row in expected]
    )


def test_labels_of_scored_rows_do_not_leak_into_scores(spark, tmp_path):
    training_rows = [
        publication_row(
            f"T{n}",
            ["B64G", "H04B"] if n % 2 else ["B64C", "F02C"],
            grant_date=20100105,
        )
        for n in range(40)
    ]

    def get_scores(aerospace_code):
        feature_codes = {"radio": ["H04B"], "engine": ["F02C"], "blank": []}
        label_codes = [aerospace_code, aerospace_code.lower()]
        scoring_rows = [
            publication_row(number, label_codes + codes, None)
            for number, codes in feature_codes.items()
        ]
        data = DataFolder(tmp_path / aerospace_code).add(
            "publications", training_rows + scoring_rows
        )
        return dict(
            sorted_tuples(
                space_classifier(spark, data.path), "publication_number", "space_score"
            )
        )

    scores = get_scores("B64G")
    assert scores == pytest.approx(get_scores("B64C"), abs=1e-12)
    assert scores["engine"] < 0.2 < scores["blank"] < 0.8 < scores["radio"]


def test_scores_default_to_half_without_training_rows(spark, data):
    scores_df = space_classifier(
        spark, data.add("publications", [publication_row("A", ["B64G"])]).path
    )
    assert_same_rows(scores_df, [("A", 2020, True, 0.5)])
