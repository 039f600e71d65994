"""Area-level models of patent volume and technology mix."""

from pyspark.sql import DataFrame, SparkSession

from inventmap import settings
from inventmap.models import clustering, forecast, regression
from inventmap.operators.metrics import area_year_sums
from inventmap.operators.population import with_population
from inventmap.plans.panel.inputs import read_panel, read_population
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

FORECAST_ERRORS = "forecast_errors"


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_population(
        area_year_sums(read_panel(spark, data_dir)), read_population(spark, data_dir)
    )


def population_scaling_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of patenting with respect to area population, per class and year."""
    return regression.fit_scaling_models(_read_observations(spark, data_dir))


def patenting_drivers_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single Poisson regression of patent counts on population, land area and metropolitan status."""
    return regression.fit_count_model(
        _read_observations(spark, data_dir),
        read_table(spark, data_dir, "area_boundaries"),
    )


def area_count_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = settings.PANEL_LAST_YEAR
) -> DataFrame:
    """Forecast counts per class and area for a held-out year, and publish the model and naive baseline errors."""
    forecasts = forecast.forecast_counts(read_panel(spark, data_dir), year)
    Warehouse(spark, output_dir).write(
        FORECAST_ERRORS, forecast.forecast_errors(forecasts)
    )
    return forecasts


def area_technology_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 6
) -> DataFrame:
    """Cluster areas by their mix of main patent classes."""
    return clustering.cluster_areas(
        clustering.technology_profiles(read_panel(spark, data_dir)), clusters
    )


JOBS = (
    population_scaling_fit,
    patenting_drivers_model,
    area_count_forecast,
    area_technology_clusters,
)
