"""Recent aerospace patents by area.

This series is classified and counted differently from the class panel. The two are never joined or
appended to each other, because the series break would look like a real change.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, size

from inventmap import settings
from inventmap.functions.numeric import round_half_even
from inventmap.operators import attribution
from inventmap.operators.publications import patent_owners
from inventmap.operators.ranking import with_rank, top_k
from inventmap.operators.spatial_join import explode_areas
from inventmap.plans.attribution.inputs import RECORD_COLUMNS, PatentRecords
from inventmap.runtime import run_concurrently, materialize
from inventmap.settings import RECENT_YEARS, YearRange
from inventmap.sources.tables import has_tables, read_table
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RECENT_SPLIT = "recent_area_categories"
RECENT_TOTALS = "recent_area_totals"

_COUNT_KEYS = ("cbsa_geoid", "grant_year", "category")


def flag_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct aerospace patents in the code table, each flagged as space or not."""
    return attribution.aerospace_flags(read_table(spark, data_dir, "cpc_current"))


def inventor_points(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Extract the weighted inventor points of aerospace patents, for point maps or any other geography."""
    records = PatentRecords(spark, data_dir)
    points = records.weighted_points(records.aerospace_patents(years))
    return points.select(
        "patent_id",
        "inventor_id",
        "grant_year",
        "category",
        "latitude",
        "longitude",
        "weight",
    )


def fractional_counts(records: PatentRecords, years: YearRange) -> DataFrame:
    """Compute fractional counts by area, year and category, dividing each patent equally among its inventor rows."""
    shares = attribution.area_shares(
        records.counted_by_areas(records.aerospace_patents(years))
    )
    return records.with_area_names(attribution.sum_shares_exactly(shares, _COUNT_KEYS))


def _sum_categories(category_counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the published counts, so that each total matches the sum of the displayed category values."""
    total = round_half_even(F.sum("patent_count"), 3).alias("patent_count")
    return category_counts.groupBy("cbsa_geoid", "cbsa_name", "grant_year", *keys).agg(
        total
    )


def _to_panel_schema(category_counts: DataFrame) -> DataFrame:
    labels = {
        "class_code": settings.AEROSPACE_PREFIX,
        "class_label": settings.AEROSPACE_LABEL,
        "category": settings.PANEL_CATEGORY,
        "area_level": settings.METROPOLITAN_LEVEL,
    }
    return _sum_categories(category_counts).withColumns(
        {name: lit(value) for name, value in labels.items()}
    )


def build_recent_area_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Compute fractional aerospace patent counts by area, and publish them by category and in total.

    Returns the per-category table. If no inventor row qualifies, existing tables are left unchanged.
    """
    return publish_recent_tables(
        Warehouse(spark, output_dir), PatentRecords(spark, data_dir), years
    )


def publish_recent_tables(
    warehouse: Warehouse, records: PatentRecords, years: YearRange
) -> DataFrame:
    """Publish the tables of :func:`build_recent_area_tables` using the given records and their boundaries."""
    records.check_columns()
    category_counts = materialize(fractional_counts(records, years))
    if (
        category_counts.isEmpty()
        and records.placed_inventors(records.aerospace_patents(years)).isEmpty()
    ):
        log.warning(
            "No inventor row of %s to %s qualifies, so nothing is written", *years
        )
        return category_counts
    published_counts, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.write(RECENT_SPLIT, category_counts),
        lambda: warehouse.write(RECENT_TOTALS, _to_panel_schema(category_counts)),
    )
    return published_counts


def read_fractional_counts(
    spark: SparkSession, data_dir: str, years: YearRange
) -> DataFrame:
    """Compute :func:`fractional_counts` from ``data_dir``, or read its published counts if record tables are missing."""
    warehouse = Warehouse(spark, data_dir)
    if not has_tables(spark, data_dir, *RECORD_COLUMNS) and warehouse.exists(
        RECENT_SPLIT
    ):
        return warehouse.read(RECENT_SPLIT).filter(col("grant_year").between(*years))
    return fractional_counts(PatentRecords(spark, data_dir), years)


def recent_area_totals(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Sum the fractional aerospace counts per area and year, using the class panel schema."""
    return _to_panel_schema(read_fractional_counts(spark, data_dir, years))


def recent_category_maps(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Return the aviation, space and combined map layers, with each area's yearly rank."""
    return ranked_map_layers(read_fractional_counts(spark, data_dir, years))


def ranked_map_layers(category_counts: DataFrame) -> DataFrame:
    """Return the :func:`map_layers` with each area's ``area_rank`` within its category and year."""
    return with_rank(
        map_layers(category_counts),
        ["category", "grant_year"],
        [desc("patent_count"), "cbsa_geoid"],
        "area_rank",
    )


def map_layers(category_counts: DataFrame) -> DataFrame:
    """Return the counts for each category, plus their sum as a combined category."""
    exploded = category_counts.withColumn(
        "category", explode(array("category", lit(settings.COMBINED_CATEGORY)))
    )
    layers = _sum_categories(exploded, "category")
    return layers.select(
        "category", "grant_year", "cbsa_geoid", "cbsa_name", "patent_count"
    )


def whole_counts(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Count each aerospace patent once in every area that has one of its inventors."""
    records = PatentRecords(spark, data_dir)
    patent_areas = explode_areas(records.area_sets(records.aerospace_patents(years)))
    return records.with_area_names(
        patent_areas.groupBy(*_COUNT_KEYS).agg(count("*").alias("patents"))
    )


def distinct_area_counts(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Split each aerospace patent equally over its distinct areas, so that national totals stay exact."""
    records = PatentRecords(spark, data_dir)
    patents = records.area_sets(records.aerospace_patents(years)).withColumn(
        "share", 1 / size("geoids")
    )
    return records.with_area_names(
        explode_areas(patents)
        .groupBy(*_COUNT_KEYS)
        .agg(F.sum("share").alias("patent_count"))
    )


def area_top_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = RECENT_YEARS,
    owners: int = 10
) -> DataFrame:
    """Return the top assignees of each area's aviation and space patents, ranked by fractional count."""
    records = PatentRecords(spark, data_dir)
    patents = records.aerospace_patents(years).join(
        patent_owners(records.table("publications")), "patent_id"
    )
    shares = attribution.area_shares(
        records.counted_by_areas(patents.drop("grant_year"))
    )
    group_keys = ["cbsa_geoid", "category"]
    counts = attribution.sum_shares_exactly(shares, [*group_keys, "assignee"])
    top_owners = top_k(
        counts, group_keys, [desc("patent_count"), "assignee"], owners, "owner_rank"
    )
    return top_owners.select(*group_keys, "owner_rank", "assignee", "patent_count")


JOBS = (
    flag_patents,
    inventor_points,
    build_recent_area_tables,
    recent_area_totals,
    recent_category_maps,
    whole_counts,
    distinct_area_counts,
    area_top_owners,
)
