"""Test the models and approximate jobs against exact results and held-out data, on the full input tables."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from inventmap.plans.attribution.technologies import (
    approx_area_inventors,
    estimate_inventors_in_years,
)
from inventmap.plans.models import areas
from inventmap.plans.models.patents import space_classifier
from inventmap.plans.panel.dashboard import approx_map_breaks
from inventmap.plans.publications.categories import approx_heavy_owners
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    session_settings,
    sorted_tuples,
)


@pytest.fixture(scope="module")
def panel(data_dir):
    return pd.read_parquet(f"{data_dir}/area_panel.parquet")


def test_approx_map_breaks(spark, data_dir, panel):
    positive_df = panel[panel.patent_count > 0]
    rows = sorted_tuples(approx_map_breaks(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (y, pct)
        for y in sorted(set(positive_df.grant_year))
        for pct in (15, 40, 70, 99)
    ]
    for year, pct, value_count, break_value in rows:
        values = sorted(positive_df.patent_count[positive_df.grant_year == year])
        min_rank = math.floor((pct / 100 - 0.002) * len(values))
        max_rank = math.ceil((pct / 100 + 0.002) * len(values))
        assert value_count == len(values)
        assert break_value in values[max(min_rank - 1, 0) : max_rank]


def test_approx_heavy_owners(spark, data_dir):
    exact = defaultdict(Counter)
    for row in records(run_sql(data_dir, "coded_publications")):
        if (row["grant_date"] or 0) > 0 and row["first_owner"]:
            for subsection in {
                entry["code"][:3]
                for entry in row["cpc"] or ()
                if entry and entry["code"] is not None
            }:
                exact[subsection][row["first_owner"]] += 1
    estimates = {
        (row["subsection"], row["assignee"]): row
        for row in records(approx_heavy_owners(spark, data_dir))
    }
    for subsection, owner_counts in exact.items():
        subsection_total = owner_counts.total()
        for owner, patent_count in owner_counts.items():
            if row := estimates.pop((subsection, owner), None):
                assert (
                    patent_count >= 0.01 * subsection_total
                    and row["subsection_rows"] == subsection_total
                )
                assert abs(row["patents"] - patent_count) <= 0.005 * subsection_total
            else:
                assert patent_count < 0.02 * subsection_total
    assert not estimates


def test_approx_area_inventors(spark, data_dir, warehouse):
    exact = defaultdict(set)
    for row in records(run_sql(data_dir, "placed_inventors")):
        periods = [str(row["grant_year"]), "all"] + ["nineties"] * (
            1990 <= row["grant_year"] <= 1999
        )
        for period in periods if row["inventor_id"] is not None else ():
            exact[row["cbsa_geoid"], period].add(row["inventor_id"])
    estimates = {
        row[:2]: row[2]
        for row in sorted_tuples(approx_area_inventors(spark, data_dir, warehouse.root))
    }
    estimates |= {
        (geoid, "nineties"): count
        for geoid, count in sorted_tuples(
            estimate_inventors_in_years(warehouse, (1990, 1999))
        )
    }
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - len(inventors)) <= max(0.05 * len(inventors), 1)
        for key, inventors in exact.items()
    )


def test_count_model_solves_the_likelihood_equations(spark, data_dir):
    sums, population = (
        run_sql(data_dir, name).to_pandas()
        for name in ("area_year_sums", "yearly_population")
    )
    land = pd.read_parquet(
        f"{data_dir}/area_boundaries.parquet", columns=["geoid", "aland", "lsad"]
    )
    train_df = (
        sums.merge(population)
        .merge(land, left_on="cbsa_geoid", right_on="geoid")
        .query("population > 0 < aland")
    )
    train_df = train_df.assign(
        mean=train_df.groupby(["class_code", "grant_year"]).patent_count.transform(
            "mean"
        )
    ).query("mean > 0")
    design_matrix = pd.DataFrame(
        {
            "intercept": 1.0,
            "log_population": np.log(train_df.population / 1e6),
            "log_land": np.log(train_df.aland / 1e10),
            "metro": (train_df.lsad == "M1") * 1.0,
        }
    )
    fitted = areas.patenting_drivers_model(spark, data_dir).toPandas().set_index("term")
    assert set(fitted.observations) == {len(train_df)}
    residual = train_df.patent_count - train_df["mean"] * np.exp(
        design_matrix @ fitted.coefficient
    )
    assert (design_matrix.T @ residual).abs().max() < 1e-9 * train_df.patent_count.sum()


def test_area_count_forecast(spark, data_dir, panel, warehouse):
    by_year = panel.pivot_table(
        "patent_count", ["class_code", "cbsa_geoid"], "grant_year", "sum"
    )
    series = by_year[by_year.loc[:, :2014].notna().any(axis=1)].fillna(0)
    result = areas.area_count_forecast(spark, data_dir, warehouse.root)
    assert_same_rows(
        result.drop("forecast"),
        list(series[[2014, 2015]].reset_index().itertuples(False, None)),
    )

    forecasts = result.toPandas()
    mae, naive_mae = (
        (forecasts[column] - forecasts.actual_count).abs().mean()
        for column in ("forecast", "last_count")
    )
    assert (forecasts.forecast >= 0).all() and np.isfinite(forecasts.forecast).all()
    assert mae < naive_mae * (0.95 if len(forecasts) >= 500 else 1.2)
    assert_same_rows(
        warehouse.read("forecast_errors"),
        [(len(forecasts), float(mae), float(naive_mae))],
    )


def test_area_technology_clusters(spark, data_dir, panel):
    by_class = panel.assign(main=panel.class_code.str.split(".").str[0]).pivot_table(
        "patent_count", "cbsa_geoid", "main", "sum", fill_value=0
    )
    totals = by_class.sum(axis=1)[lambda total: total > 0]
    profiles = by_class.loc[totals.index].div(totals, axis=0)
    actual = (
        areas.area_technology_clusters(spark, data_dir)
        .toPandas()
        .set_index("cbsa_geoid")
        .sort_index()
    )
    assert actual.total_patents.to_dict() == totals.to_dict()

    centroids = profiles.groupby(actual.cluster_id).mean()
    distances = centroids.T.apply(
        lambda centroid: np.sqrt(((profiles - centroid) ** 2).sum(axis=1))
    )
    assert list(centroids.index) == [
        members.index.min() for _, members in actual.groupby("cluster_id")
    ]
    assert len(centroids) == 6
    assert np.allclose(
        actual.centre_distance,
        [distances.at[pair] for pair in actual.cluster_id.items()],
        0,
        1e-9,
    )
    assert (actual.centre_distance <= distances.min(axis=1) + 1e-6).all()


def test_clusters_are_independent_of_partitioning(spark, data_dir):
    baseline = sorted_tuples(areas.area_technology_clusters(spark, data_dir))
    partition_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, partition_conf):
        assert_same_rows(areas.area_technology_clusters(spark, data_dir), baseline)


def test_space_classifier(spark, data_dir, warehouse):
    held_out_query = """
        SELECT publication_number, grant_year, category = 'Space' AS is_space FROM ({})
        WHERE is_us_grant AND category <> 'Other' AND grant_year BETWEEN 2020 AND 2024"""
    result = space_classifier(spark, data_dir, warehouse.root)
    assert_same_rows(
        result.drop("space_score"),
        run_sql(data_dir, "latest_publications", held_out_query),
    )

    scored = result.toPandas()
    space_scores, aviation_scores = (
        scored.space_score[scored.is_space == label].to_numpy()
        for label in (True, False)
    )
    auc = (1 + np.sign(space_scores[:, None] - aviation_scores).mean()) / 2
    assert scored.space_score.between(0, 1).all()
    assert auc >= 0.8 or len(space_scores) < 50
    assert warehouse.read(
        "space_model_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)
