"""Readers for the panel and the datasets joined to it.

Each prefers its input table and falls back to the table that the build jobs published in the same directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap import settings
from inventmap.operators.metrics import with_metrics
from inventmap.operators.population import deduplicate_population, yearly_population
from inventmap.sources.tables import has_tables, read_table
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLASS_PANEL = "class_panel"
CORE_PANEL = "core_panel"
POPULATION = "area_population"


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored area, class and year panel."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(CLASS_PANEL) and not has_tables(spark, data_dir, "area_panel"):
        return warehouse.read(CLASS_PANEL)
    return read_table(spark, data_dir, "area_panel")


def filter_core_class(panel: DataFrame) -> DataFrame:
    """Filter the panel to the core class."""
    return panel.filter(col("class_code") == settings.CORE_CLASS)


def read_published_core_panel(warehouse: Warehouse) -> DataFrame:
    """Read the published core class rows, preferring the all-class panel because a refresh updates only that table."""
    has_core_only = warehouse.exists(CORE_PANEL) and not warehouse.exists(CLASS_PANEL)
    return (
        warehouse.read(CORE_PANEL)
        if has_core_only
        else filter_core_class(warehouse.read(CLASS_PANEL))
    )


def read_core_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core class rows of :func:`read_panel`, falling back to a published core-only table."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(CORE_PANEL) and not has_tables(spark, data_dir, "area_panel"):
        return read_published_core_panel(warehouse)
    return filter_core_class(read_panel(spark, data_dir))


def read_population(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return one population estimate per area and year, or None if this optional input is missing."""
    if has_tables(spark, data_dir, "population_estimates"):
        return yearly_population(read_table(spark, data_dir, "population_estimates"))
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(POPULATION):
        return deduplicate_population(warehouse.read(POPULATION))
    log.warning(
        "There are no population estimates in %s, so there will be no per-capita values",
        data_dir,
    )
    return None


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the panel and add each row's national share, population and per-capita rate."""
    return with_metrics(read_panel(spark, data_dir), read_population(spark, data_dir))
