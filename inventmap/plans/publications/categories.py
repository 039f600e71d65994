"""Jobs that aggregate aviation and space patents nationally and by company.

These jobs do not deduplicate the feed, so duplicates and revisions are all counted. If the feed is missing,
the category trend and company totals fall back to the tables published in the same directory.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap import settings
from inventmap.operators import publications
from inventmap.runtime import cluster_for_write, run_concurrently
from inventmap.settings import ALL_YEARS, YearRange
from inventmap.sources.tables import has_tables, read_table
from inventmap.sources.warehouse import Warehouse

CATEGORY_COUNTS = "category_counts"
NATIONAL_CATEGORIES = "national_categories"
COMPANY_CATEGORIES = "company_categories"

TOP_OWNERS = 10


def _read_classified(spark: SparkSession, data_dir: str, years: YearRange) -> DataFrame:
    return publications.classify(read_table(spark, data_dir, "publications"), years)


def _read_fallback_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a published table if it exists and the feed does not. Otherwise return None."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.read(name)
        if not has_tables(spark, data_dir, "publications") and warehouse.exists(name)
        else None
    )


def yearly_owner_counts(
    spark: SparkSession, data_dir: str, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Count aerospace ``patents`` by grant_year, category and assignee."""
    return publications.count_patents(
        _read_classified(spark, data_dir, years), "grant_year", "category", "assignee"
    )


def classify_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Publish every granted aerospace publication with its category and owner, partitioned by year."""
    classified = cluster_for_write(
        _read_classified(spark, data_dir, years), "grant_year"
    )
    return Warehouse(spark, output_dir).write(
        "aerospace_publications", classified, partition_by="grant_year"
    )


def build_category_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = ALL_YEARS,
) -> DataFrame:
    """Count aerospace grants by year, category and owner, and publish the national and company tables.

    The feed is scanned once. Patents without an owner are included in national totals but not company totals.
    """
    warehouse = Warehouse(spark, output_dir)
    counts = warehouse.write(
        CATEGORY_COUNTS, yearly_owner_counts(spark, data_dir, years)
    )
    run_concurrently(
        spark,
        lambda: warehouse.write(
            NATIONAL_CATEGORIES, publications.national_totals(counts)
        ),
        lambda: warehouse.write(
            COMPANY_CATEGORIES, publications.company_totals(counts)
        ),
    )
    return counts


def category_trend(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Count aviation and space patents nationally per year."""
    if (
        national := _read_fallback_table(spark, data_dir, NATIONAL_CATEGORIES)
    ) is not None:
        return national.filter(col("grant_year").between(*years))
    return publications.count_patents(
        _read_classified(spark, data_dir, years), "grant_year", "category"
    )


def owner_totals(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Count aviation and space patents per company, attributing joint patents to the first owner by name."""
    if (
        tuple(years) == ALL_YEARS
        and (companies := _read_fallback_table(spark, data_dir, COMPANY_CATEGORIES))
        is not None
    ):
        return companies
    if (counts := _read_fallback_table(spark, data_dir, CATEGORY_COUNTS)) is not None:
        return publications.company_totals(
            counts.filter(col("grant_year").between(*years))
        )
    return publications.count_patents(
        publications.filter_with_owner(_read_classified(spark, data_dir, years)),
        "category",
        "assignee",
    )


def top_owners(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = ALL_YEARS,
    owners: int = TOP_OWNERS,
) -> DataFrame:
    """Rank the top companies by patent count, separately for aviation and space."""
    return publications.rank_top_owners(
        owner_totals(spark, data_dir, years=years), owners
    )


def owner_concentration(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Measure the ownership concentration of aviation and space patents per year."""
    return publications.concentration_of_owners(
        _read_classified(spark, data_dir, years)
    )


def subclass_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    years: YearRange = ALL_YEARS,
    subclasses: Mapping[str, tuple[str, str]] = settings.SUBCLASSES,
) -> DataFrame:
    """Count patents per year in each labelled subclass, such as unmanned vehicles.

    ``subclasses`` maps each code to its label and category, and may include non-aerospace codes.
    """
    return publications.subclass_counts(
        read_table(spark, data_dir, "publications"), subclasses, years
    )


def approx_heavy_owners(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.02
) -> DataFrame:
    """Find the most frequent owners in each technology subsection worldwide, using approximate counts."""
    return publications.estimate_frequent_owners(
        read_table(spark, data_dir, "publications"), min_share
    )


JOBS = (
    classify_publications,
    build_category_tables,
    category_trend,
    owner_totals,
    top_owners,
    owner_concentration,
    subclass_trend,
    approx_heavy_owners,
)
