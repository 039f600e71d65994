"""Jobs that build the panel and population tables from raw pages and files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inventmap import settings
from inventmap.operators import crosswalk, leaders, population, quality, reports
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.plans.panel.checks import compare_with_control
from inventmap.plans.panel.inputs import (
    CLASS_PANEL,
    CORE_PANEL,
    POPULATION,
    filter_core_class,
)
from inventmap.runtime import run_concurrently, materialize
from inventmap.sources.tables import read_downloads, read_table
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CORE_SAMPLE = "core_panel_sample"

PANEL_KEYS = ("cbsa_geoid", "class_code", "grant_year")
POPULATION_KEYS = ("cbsa_geoid", "grant_year")


def build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the panel, keyed by current area, class and year, from the latest report of each class.

    Publishes and returns the panel of all classes. Also publishes the core class panel, a sample of its largest
    areas, the pages without a report, and audit tables for the crosswalk, extent and control totals.
    """
    return publish_panels(
        Warehouse(spark, output_dir), data_dir, read_boundaries(spark, data_dir).areas
    )


def publish_panels(warehouse: Warehouse, data_dir: str, areas: DataFrame) -> DataFrame:
    """Publish the :func:`build_warehouse` tables for the given areas, parsing pages and resolving rows once."""
    spark = warehouse.spark
    tables = materialize(
        reports.parse_latest_tables(read_table(spark, data_dir, "report_pages"))
    )
    resolved_rows, cell_count = run_concurrently(
        spark,
        lambda: materialize(reports.resolved_rows(tables, areas)),
        lambda: reports.count_yearly_cells(tables),
    )
    panel = publish_panel(warehouse, resolved_rows, cell_count)
    counts = reports.unpivot_years(resolved_rows)
    core_panel = filter_core_class(panel)
    run_concurrently(
        spark,
        lambda: warehouse.write(CORE_PANEL, core_panel),
        lambda: warehouse.write(
            CORE_SAMPLE,
            leaders.filter_to_top_areas(core_panel, settings.SAMPLE_AREA_COUNT),
        ),
        lambda: warehouse.write(
            "pages_without_report", reports.pages_without_report(tables)
        ),
        lambda: warehouse.write(
            "crosswalk_coverage", crosswalk.summarize_coverage(counts)
        ),
        lambda: warehouse.write(
            "unmatched_areas", crosswalk.find_unmatched_areas(counts)
        ),
        lambda: warehouse.write(
            "control_comparison", compare_with_control(core_panel, data_dir)
        ),
        lambda: warehouse.write("class_panel_extent", quality.summarize_extent(panel)),
    )
    return panel


def publish_panel(
    warehouse: Warehouse, rows: DataFrame, cell_count: int, notes: dict | None = None
) -> DataFrame:
    """Publish the panel of resolved report rows, validating that no key is null and it has ``cell_count`` rows.

    Each file is sorted by class to enable data skipping when filtering on it. The years that reports cover
    can change, so incomplete coverage of the default year range logs a warning instead of failing.
    """

    def validate_panel(df: DataFrame) -> None:
        _, (min_year, max_year) = run_concurrently(
            warehouse.spark,
            lambda: quality.check_table(
                df, CLASS_PANEL, PANEL_KEYS, expected_rows=cell_count
            ),
            df.agg(F.min("grant_year"), F.max("grant_year")).first,
        )
        if cell_count and (
            min_year > settings.PANEL_FIRST_YEAR or max_year < settings.PANEL_LAST_YEAR
        ):
            log.warning("The panel covers only the years %s to %s", min_year, max_year)

    panel = reports.to_panel(
        reports.unpivot_years(rows.sortWithinPartitions("class_code"))
    )
    return warehouse.write(CLASS_PANEL, panel, check=validate_panel, notes=notes)


def build_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the population CSV files into one row per area and year, backfilling the years before 2010.

    Publishes and returns the population table, and records its extent.
    """
    warehouse = Warehouse(spark, output_dir)
    population_df = publish_population(warehouse, data_dir)
    warehouse.write("population_extent", quality.summarize_extent(population_df))
    return population_df


def publish_population(
    warehouse: Warehouse, data_dir: str, notes: dict | None = None
) -> DataFrame:
    """Publish the population table, validating that no key is null."""
    estimates = population.parse_estimate_files(
        read_downloads(warehouse.spark, data_dir, "population")
    )
    return warehouse.write(
        POPULATION,
        population.backfill(population.area_estimates(estimates)),
        check=lambda df: quality.check_table(df, POPULATION, POPULATION_KEYS),
        notes=notes,
    )


JOBS = (build_warehouse, build_population)
