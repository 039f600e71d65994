"""Jobs that help maintainers audit the crosswalk and parser against the latest reports."""

from pyspark.sql import DataFrame, SparkSession

from inventmap.operators import crosswalk, quality, reports
from inventmap.plans.geography.inputs import read_boundaries
from inventmap.sources.tables import read_table


def _read_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.parse_latest_tables(read_table(spark, data_dir, "report_pages"))


def _read_resolved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.resolved_counts(
        _read_report_tables(spark, data_dir), read_boundaries(spark, data_dir).areas
    )


def area_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each area id and title in the reports to a current area, with the rule that matched it."""
    report_areas = reports.area_rows(_read_report_tables(spark, data_dir))
    return crosswalk.build_crosswalk(
        report_areas, read_boundaries(spark, data_dir).areas
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many report areas, and how many of their patents, map to a current boundary."""
    return crosswalk.summarize_coverage(_read_resolved_counts(spark, data_dir))


def unmatched_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the report areas that have no current boundary and so are missing from the map."""
    return crosswalk.find_unmatched_areas(_read_resolved_counts(spark, data_dir))


def name_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the areas that an exact-name join would silently drop, and whether the crosswalk matches them."""
    return crosswalk.exact_name_losses(
        _read_resolved_counts(spark, data_dir), read_boundaries(spark, data_dir).areas
    )


def suggest_area_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most similar current area for each title without a name match."""
    boundaries = read_boundaries(spark, data_dir).areas
    return crosswalk.suggest_overrides(area_crosswalk(spark, data_dir), boundaries)


def report_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each report's parsed area counts with its stated subtotals."""
    return quality.audit_subtotals(_read_report_tables(spark, data_dir))


JOBS = (
    area_crosswalk,
    crosswalk_coverage,
    unmatched_areas,
    name_join_loss,
    suggest_area_overrides,
    report_total_audit,
)
