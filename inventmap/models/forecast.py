"""Forecast next year's patent count per class and area with an autoregression pooled over all series and years."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    sort_array,
    sqrt,
)

from inventmap.functions.numeric import sum_where
from inventmap.models.regression import linear_combination, normal_equations
from inventmap.operators.joins import lookup_join
from inventmap.operators.metrics import area_year_sums
from inventmap.runtime import materialize

LAGS = tuple(f"lag_{lag}" for lag in range(1, 7))
FEATURES = (*LAGS, "class_drift")

_SERIES_KEYS = ["class_code", "cbsa_geoid"]

# Additive smoothing for both halves of a class's history, to avoid extreme growth rates in small classes.
_GROWTH_PRIOR = 30.0
# A series' influence on the fit saturates at roughly this yearly count.
_INFLUENCE_SCALE = 20.0
# Corrections are clipped to this many standard deviations of Poisson noise, to avoid extrapolating from
# typical series to very large ones.
_MAX_DEVIATIONS = 3
_IRLS_ITERATIONS = 3
_RIDGE_PENALTY = 10.0


def forecast_counts(panel: DataFrame, target_year: int) -> DataFrame:
    """Return last_count, actual_count and ``forecast`` for every series with a row before the target year.

    The model adjusts last year's count using the series' recent counts and its class's recent growth. It is
    trained on all years before the target year and no others, so actual_count is a valid holdout. No counts
    are modified or dropped: outliers, such as spikes caused by duplicate rows, are only downweighted.
    """
    year = col("grant_year")
    yearly_counts = materialize(area_year_sums(panel.filter(year <= target_year)))
    examples = materialize(
        _build_examples(yearly_counts.filter(year < target_year)).filter(
            year <= target_year
        )
    )
    coefficients = _fit(examples.filter(year < target_year))

    typical_count = greatest(col(LAGS[0]), sort_array(array(*LAGS), asc=False)[1])
    limit = _MAX_DEVIATIONS * sqrt(typical_count)
    correction = least(
        greatest(linear_combination(FEATURES, coefficients), -limit), limit
    )
    corrections = examples.filter(year == target_year).select(
        *_SERIES_KEYS, correction.alias("correction")
    )

    series = yearly_counts.groupBy(*_SERIES_KEYS).agg(
        F.min(year).alias("first_year"),
        sum_where(year == target_year - 1, "patent_count").alias("last_count"),
        sum_where(year == target_year, "patent_count").alias("actual_count"),
    )
    forecast = greatest(col("last_count") + coalesce("correction", lit(0.0)), lit(0.0))
    corrected = series.filter(col("first_year") < target_year).join(
        corrections, _SERIES_KEYS, "left"
    )
    return corrected.select(
        *_SERIES_KEYS, "last_count", "actual_count", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the forecast and of a naive last-year baseline."""
    return forecasts.agg(
        count("*").alias("series"),
        avg(F.abs(col("forecast") - col("actual_count"))).alias("forecast_error"),
        avg(F.abs(col("last_count") - col("actual_count"))).alias("last_year_error"),
    )


def _build_examples(yearly_counts: DataFrame) -> DataFrame:
    """Build the lagged :data:`FEATURES` and the year-over-year ``change`` target for each series and year.

    Years whose lags are all 0 are omitted, since their features are all zero and cannot affect the fit.
    Class growth is computed from log counts so that no single spike dominates it.
    """
    lag = explode(sequence(lit(0), lit(len(LAGS)))).alias("lag")
    lag_aggs = (
        sum_where(col("lag") == i, "patent_count").alias(name)
        for i, name in enumerate(("now", *LAGS))
    )
    by_year = yearly_counts.select("*", lag).groupBy(
        *_SERIES_KEYS, (col("grant_year") + col("lag")).alias("grant_year")
    )
    lagged = by_year.agg(*lag_aggs).filter(greatest(*LAGS) > 0)

    recent, earlier = (
        F.sum(sum(map(log1p, half))) + _GROWTH_PRIOR for half in (LAGS[:3], LAGS[3:])
    )
    growth = least(greatest(recent / earlier, lit(0.5)), lit(2.0)) - 1
    # Round off floating-point noise so that the features do not depend on row order.
    class_growth = lagged.groupBy("class_code", "grant_year").agg(
        F.round(growth, 6).alias("growth")
    )
    return lookup_join(lagged, class_growth, ["class_code", "grant_year"]).select(
        *_SERIES_KEYS,
        "grant_year",
        *LAGS,
        (sum(map(col, LAGS)) / len(LAGS) * col("growth")).alias("class_drift"),
        (col("now") - col(LAGS[0])).alias("change"),
    )


def _fit(examples: DataFrame) -> np.ndarray:
    """Approximate a least absolute deviations fit with iteratively reweighted least squares (IRLS).

    With little data, the ridge penalty shrinks the corrections toward zero.
    """
    change = col("change")
    influence = 1 / (1 + F.pow(greatest(*LAGS) / _INFLUENCE_SCALE, 2))
    coefficients = np.zeros(len(FEATURES))
    for _ in range(_IRLS_ITERATIONS):
        weight = influence / greatest(
            F.abs(change - linear_combination(FEATURES, coefficients)), lit(1.0)
        )
        weighted = examples.withColumns({"weight": weight, "residual": weight * change})
        gram_matrix, rhs = normal_equations(weighted, FEATURES)
        # Round off floating-point noise so that the model does not depend on task completion order.
        coefficients = np.linalg.solve(
            gram_matrix + _RIDGE_PENALTY * np.eye(len(FEATURES)), rhs
        ).round(5)
    return coefficients
