"""Regression models of patent counts on area size and type."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    exp,
    explode,
    expm1,
    inline,
    isnan,
    lit,
    ln,
    regr_intercept,
    regr_r2,
    regr_slope,
)

from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize

MIN_AREAS = 5
TERMS = ("intercept", "log_population", "log_land", "metro")

_MAX_NEWTON_STEPS = 100
_MAX_STEP_HALVINGS = 30
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_CONDITION_NUMBER = 1e12


def fit_scaling_models(observations: DataFrame) -> DataFrame:
    """Fit an OLS regression of ln(patent_count) on ln(population) for each class and year in which both vary."""
    count = col("patent_count")
    population = col("population")
    y, x = ln(count), ln(population)
    return (
        observations.filter((count > 0) & (population > 0))
        .groupBy("class_code", "grant_year")
        .agg(
            F.count("*").alias("areas"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("elasticity"),
            regr_r2(y, x).alias("r_squared"),
            (
                (F.min(count) < F.max(count)) & (F.min(population) < F.max(population))
            ).alias("varies"),
        )
        .filter(col("varies") & (col("areas") >= MIN_AREAS))
        .drop("varies")
    )


def linear_combination(
    features: Sequence[str], coefficients: Sequence[float]
) -> Column:
    """Return the dot product of the feature columns and their coefficients."""
    return sum(
        col(feature) * float(coefficient)
        for feature, coefficient in zip(features, coefficients)
    )


def normal_equations(
    df: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute X'WX and X'r in a single scan, from the features X, ``weight`` W and weighted ``residual`` r."""
    upper_indices = list(zip(*np.triu_indices(len(features))))
    sum_exprs = [
        f"sum(weight * {features[i]} * {features[j]})" for i, j in upper_indices
    ]
    sum_exprs += [f"sum(residual * {feature})" for feature in features]
    totals = [total or 0.0 for total in df.selectExpr(*sum_exprs).first()]
    gram_matrix = np.zeros((len(features), len(features)))
    for (i, j), total in zip(upper_indices, totals):
        gram_matrix[i, j] = gram_matrix[j, i] = total
    return gram_matrix, np.array(totals[len(upper_indices) :])


def fit_poisson(df: DataFrame, features: Sequence[str]) -> np.ndarray | None:
    """Find the maximum-likelihood coefficients of ``observed`` ~ ``exposure`` * exp(features) by Newton's method.

    Returns None if there is no unique finite maximum: the Hessian is then either singular from the start or
    becomes singular as a coefficient diverges. MLlib's estimator would return coefficients in both cases.
    Raises ArithmeticError if the fit otherwise fails to converge.
    """
    coefficients = np.zeros(len(features))
    for _ in range(_MAX_NEWTON_STEPS):
        expected = col("exposure") * exp(linear_combination(features, coefficients))
        fitted = df.withColumns(
            {"weight": expected, "residual": col("observed") - expected}
        )
        neg_hessian, gradient = normal_equations(fitted, features)
        if not neg_hessian.any() or np.linalg.cond(neg_hessian) > _MAX_CONDITION_NUMBER:
            return None
        step = np.linalg.solve(neg_hessian, gradient)
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE * max(
            1.0, np.abs(coefficients).max()
        ):
            return coefficients + step
        coefficients += step * _line_search(fitted, linear_combination(features, step))
    raise ArithmeticError(
        f"The Poisson fit has not settled after {_MAX_NEWTON_STEPS} steps"
    )


def _line_search(fitted: DataFrame, predictor_delta: Column) -> float:
    """Return the step size with the largest likelihood gain. A full Newton step can overshoot far from the maximum."""
    step_size = col("share")
    gain = col("observed") * step_size * predictor_delta - col("weight") * expm1(
        step_size * predictor_delta
    )
    candidates = fitted.withColumn(
        "share", explode(lit([0.5**i for i in range(_MAX_STEP_HALVINGS)]))
    )
    gains = (
        candidates.groupBy("share")
        .agg(F.sum(gain).alias("gain"))
        .filter(~isnan("gain"))
        .collect()
    )
    return max(gains, key=lambda row: (row.gain, row.share)).share


def fit_count_model(observations: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Fit the Poisson ``coefficient`` of each of the :data:`TERMS`, using the class-year mean as the exposure.

    Observations with identical features contribute to the likelihood only through two sums. The panel is
    pre-aggregated to those sums, so the fit iterates over a table that does not grow with the number of classes.
    """
    land = boundaries.filter(col("aland") > 0).select(
        col("geoid").alias("cbsa_geoid"), "aland", "lsad"
    )
    valid_df = lookup_join(
        observations.filter(col("population") > 0), land, ["cbsa_geoid"]
    )
    class_year_keys = ["class_code", "grant_year"]
    means = (
        valid_df.groupBy(*class_year_keys)
        .agg(avg("patent_count").alias("mean"))
        .filter(col("mean") > 0)
    )
    aggregated = materialize(
        lookup_join(valid_df, means, class_year_keys)
        .groupBy(
            ln(col("population") / 1e6).alias("log_population"),
            ln(col("aland") / 1e10).alias("log_land"),
            (col("lsad") == "M1").cast("double").alias("metro"),
        )
        .agg(
            F.sum("patent_count").alias("observed"),
            F.sum("mean").alias("exposure"),
            F.count("*").alias("rows"),
        )
        .withColumn("intercept", lit(1.0))
    )
    estimates = fit_poisson(aggregated, TERMS)
    coefficients = lit(
        [None] * len(TERMS) if estimates is None else estimates.tolist()
    ).cast("array<double>")
    return aggregated.agg(coalesce(F.sum("rows"), lit(0)).alias("observations")).select(
        inline(arrays_zip(lit(list(TERMS)), coefficients)).alias("term", "coefficient"),
        "observations",
    )
