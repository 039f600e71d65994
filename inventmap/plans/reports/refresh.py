"""Resumable end-to-end refresh job, from fetched pages to stored metrics."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap import settings
from inventmap.operators import quality, reports
from inventmap.operators.metrics import with_metrics
from inventmap.operators.population import deduplicate_population
from inventmap.plans.geography.inputs import boundary_version, read_boundaries
from inventmap.plans.panel.dashboard import AREA_METRICS
from inventmap.plans.panel.inputs import CLASS_PANEL, POPULATION
from inventmap.plans.reports.building import (
    PANEL_KEYS,
    publish_panel,
    publish_population,
)
from inventmap.plans.status import record_status
from inventmap.runtime import cluster_for_write, run_concurrently
from inventmap.sources.html_tables import extract_table_rows
from inventmap.sources.tables import input_fingerprint, read_table
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LANDED_PAGES = "landed_pages"


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    force: bool = False,
) -> DataFrame:
    """Land the usable pages, build the panel, population and metrics tables, and return a summary.

    Every stage is validated before it is published, and records its input versions. A rerun skips stages
    whose input files and upstream tables are unchanged; ``force`` rebuilds them all. The job records a failure
    if the core class has no rows.
    """
    warehouse = Warehouse(spark, output_dir)
    boundaries = read_boundaries(spark, data_dir).areas

    def run_stage(
        table: str,
        fingerprint: str | None,
        upstream: list[str],
        publish: Callable[[dict], object],
    ) -> None:
        notes = {
            "inputs": fingerprint,
            "built_from": {name: warehouse.version(name).number for name in upstream},
        }
        if force or warehouse.version(table).notes != notes:
            publish(notes)
        else:
            log.info("Skipping %s, which is up to date", table)

    def refresh_panel() -> None:
        pages_version = input_fingerprint(spark, data_dir, "report_pages")
        areas_version = boundary_version(spark, data_dir)
        run_stage(
            LANDED_PAGES, pages_version, [], partial(_land_pages, warehouse, data_dir)
        )
        run_stage(
            CLASS_PANEL,
            areas_version,
            [LANDED_PAGES],
            partial(_build_panel, warehouse, boundaries),
        )

    def refresh_population() -> None:
        files_version = input_fingerprint(spark, data_dir, "source_files", "population")
        run_stage(
            POPULATION,
            files_version,
            [],
            partial(publish_population, warehouse, data_dir),
        )

    run_concurrently(spark, refresh_panel, refresh_population)
    run_stage(
        AREA_METRICS, [], [CLASS_PANEL, POPULATION], partial(_build_metrics, warehouse)
    )

    metrics = warehouse.read(AREA_METRICS)
    core_metrics = metrics.filter(col("class_code") == settings.CORE_CLASS)
    error_message = (
        f"Class {settings.CORE_CLASS} has no rows" if core_metrics.isEmpty() else None
    )
    record_status(warehouse, "refresh_warehouse", error_message)
    return quality.summarize_metrics(metrics, boundaries)


def _land_pages(warehouse: Warehouse, data_dir: str, notes: dict) -> None:
    warehouse.write(
        LANDED_PAGES,
        reports.latest_pages(read_table(warehouse.spark, data_dir, "report_pages")),
        check=lambda df: quality.check_table(
            df, LANDED_PAGES, ["class_code"], unique=True
        ),
        notes=notes,
    )


def _build_panel(warehouse: Warehouse, boundaries: DataFrame, notes: dict) -> None:
    tables = warehouse.write(
        "landed_tables",
        extract_table_rows(warehouse.read(LANDED_PAGES).drop("fetched_at")),
    )
    publish_panel(
        warehouse,
        reports.resolved_rows(tables, boundaries),
        reports.count_yearly_cells(tables),
        notes,
    )


def _build_metrics(warehouse: Warehouse, notes: dict) -> None:
    panel = warehouse.read(CLASS_PANEL)
    warehouse.write(
        AREA_METRICS,
        cluster_for_write(
            with_metrics(panel, deduplicate_population(warehouse.read(POPULATION))),
            "grant_year",
        ),
        partition_by="grant_year",
        check=lambda df: quality.check_table(
            df, AREA_METRICS, PANEL_KEYS, expected_rows=panel.count()
        ),
        notes=notes,
    )


JOBS = (refresh_warehouse,)
