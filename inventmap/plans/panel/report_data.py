"""Datasets for each section of the written report."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from inventmap import settings
from inventmap.operators import growth, leaders, publications, shift_share, trends
from inventmap.operators.metrics import with_metrics
from inventmap.operators.population import deduplicate_population
from inventmap.plans.attribution.inputs import RECORD_COLUMNS, PatentRecords
from inventmap.plans.attribution.recent import (
    RECENT_SPLIT,
    map_layers,
    fractional_counts,
)
from inventmap.plans.geography.inputs import has_boundaries
from inventmap.plans.panel.inputs import (
    CLASS_PANEL,
    POPULATION,
    read_panel,
    read_population,
)
from inventmap.plans.panel.rankings import COHORT_AREAS, RANKED_AREAS
from inventmap.plans.publications import categories
from inventmap.runtime import run_concurrently, materialize
from inventmap.sources.tables import has_tables
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT = "report"

_SCHEMA = "report_section string, grant_year int, category string, label string, measure_name string, amount double"

Sections = dict[str, DataFrame]


class PublishedSources:
    """Report and map source data read from published warehouse tables. Missing optional tables are returned as None."""

    def __init__(self, warehouse: Warehouse):
        self.published = warehouse

    def panel(self) -> DataFrame:
        """Read the all-class panel, which is required."""
        return self.published.read(CLASS_PANEL)

    def population(self) -> DataFrame | None:
        """Return one population estimate per area and year."""
        population = self._optional(POPULATION)
        return None if population is None else deduplicate_population(population)

    def category_totals(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return aviation and space patent totals by year and by company."""
        return self._optional(categories.NATIONAL_CATEGORIES), self._optional(
            categories.COMPANY_CATEGORIES
        )

    def recent_split(self) -> DataFrame | None:
        """Return recent aerospace patent counts by area, year and category."""
        return self._optional(RECENT_SPLIT)

    def _optional(self, table_name: str) -> DataFrame | None:
        if self.published.exists(table_name):
            return self.published.read(table_name)
        log.warning(
            "Leaving out what needs %s, which has not been published", table_name
        )
        return None


class InputSources(PublishedSources):
    """Source data computed from the input tables in ``data_dir``, falling back to the tables published there."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(Warehouse(spark, data_dir))
        self._folder = spark, data_dir

    def panel(self) -> DataFrame:
        return read_panel(*self._folder)

    def population(self) -> DataFrame | None:
        return read_population(*self._folder)

    def category_totals(self) -> tuple[DataFrame | None, DataFrame | None]:
        if not has_tables(*self._folder, "publications"):
            return super().category_totals()
        counts = materialize(categories.yearly_owner_counts(*self._folder))
        return publications.national_totals(counts), publications.company_totals(counts)

    def recent_split(self) -> DataFrame | None:
        if not (
            has_tables(*self._folder, *RECORD_COLUMNS) and has_boundaries(*self._folder)
        ):
            return super().recent_split()
        return fractional_counts(PatentRecords(*self._folder), settings.RECENT_YEARS)


def build_report_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Publish the report data in long format, partitioned by section.

    Sections with missing optional inputs are skipped. The recent series is classified and counted
    differently from the class series, so it has its own section and the two are never concatenated.
    By default, growth covers the core class's full year range and shift-share covers 2000 to 2015.
    """
    sources = InputSources(spark, data_dir)
    default_shift_years = (settings.PANEL_FIRST_YEAR, settings.PANEL_LAST_YEAR)
    return publish_report(
        Warehouse(spark, output_dir), sources, start_year, end_year, default_shift_years
    )


def publish_report(
    warehouse: Warehouse,
    sources: PublishedSources,
    start_year: int | None,
    end_year: int | None,
    default_shift_years: tuple[int | None, int | None],
) -> DataFrame:
    """Overwrite the report with the sections whose source data is available, and return it."""
    if None not in (start_year, end_year):
        shift_share.validate_year_range(start_year, end_year)
    section_builders = (
        partial(_core_sections, sources, start_year, end_year),
        partial(
            _shift_sections,
            sources,
            start_year or default_shift_years[0],
            end_year or default_shift_years[1],
        ),
        partial(_owner_sections, sources),
        partial(_recent_sections, sources),
    )
    spark = warehouse.spark

    def write_sections(builder: Callable[[], Sections], folder: str) -> None:
        sections = builder().items()
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, f"{folder}/report_section={name}")
                for name, df in sections
            ),
        )

    def write_report(folder: str) -> None:
        run_concurrently(
            spark,
            *(partial(write_sections, builder, folder) for builder in section_builders),
        )

    warehouse.write_folder(REPORT, write_report, StructType.fromDDL(_SCHEMA))
    return warehouse.read(REPORT)


def _core_sections(
    sources: PublishedSources, start_year: int | None, end_year: int | None
) -> Sections:
    population = sources.population()
    metrics = materialize(
        with_metrics(
            sources.panel().filter(col("class_code") == settings.CORE_CLASS), population
        )
    )
    year = col("grant_year")
    ranking = leaders.leaders_by_metric(
        metrics.filter(year == settings.CONTROL_YEAR), RANKED_AREAS, ["patent_count"]
    )
    sections = {
        "map": _unpivot_measures(metrics, "patent_count"),
        "leaders": _unpivot_measures(ranking, "metric_value"),
        "trend": _unpivot_measures(trends.yearly_totals(metrics), "patent_count"),
        "concentration": _unpivot_measures(
            trends.yearly_concentration(metrics), "hhi", "top_five_share"
        ),
        "mobility": _unpivot_measures(
            leaders.cohort_ranks(metrics, COHORT_AREAS), "year_rank"
        ),
        "growth": _unpivot_measures(
            growth.select_top_and_bottom(
                growth.area_growth(metrics, start_year, end_year)
            ),
            "cagr_pct",
        ),
    }
    if population is not None:
        latest_metrics = metrics.filter(year == metrics.agg(F.max(year)).scalar())
        sections["intensity"] = _unpivot_measures(
            latest_metrics.dropna(subset="per_100k"), "per_100k"
        )
    return sections


def _shift_sections(
    sources: PublishedSources, start_year: int | None, end_year: int | None
) -> Sections:
    if None in (start_year, end_year) or start_year >= end_year:
        return {}
    measures = ("national_growth", "industry_mix", "competitive_shift", "actual_change")
    return {
        "shift": _unpivot_measures(
            shift_share.top_area_shifts(sources.panel(), start_year, end_year),
            *measures,
        )
    }


def _owner_sections(sources: PublishedSources) -> Sections:
    national, companies = sources.category_totals()
    sections = {}
    if national is not None:
        sections["categories"] = _unpivot_measures(national, "patents")
    if companies is not None:
        sections["companies"] = _unpivot_measures(
            publications.rank_top_owners(companies, categories.TOP_OWNERS), "patents"
        )
    return sections


def _recent_sections(sources: PublishedSources) -> Sections:
    recent_counts = sources.recent_split()
    if recent_counts is None:
        return {}
    report_layers = map_layers(recent_counts).filter(
        col("category").isin(settings.COMBINED_CATEGORY, settings.SPACE)
    )
    return {"recent": _unpivot_measures(report_layers, "patent_count")}


def _unpivot_measures(df: DataFrame, *measures: str) -> DataFrame:
    """Unpivot ``measures`` to long format with year, category and label columns, which are null if absent in ``df``."""

    def first_column_or_null(*columns: str) -> str:
        return next((column for column in columns if column in df.columns), "NULL")

    stack_args = ", ".join(f"'{measure}', double({measure})" for measure in measures)
    return df.selectExpr(
        f"int({first_column_or_null('grant_year')}) AS grant_year",
        f"string({first_column_or_null('category')}) AS category",
        f"string({first_column_or_null('cbsa_name', 'assignee')}) AS label",
        f"stack({len(measures)}, {stack_args}) AS (measure_name, amount)",
    )


JOBS = (build_report_data,)
