"""Patents by area across all technologies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from inventmap.operators import attribution, shift_share
from inventmap.operators.spatial_join import explode_areas
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.runtime import cluster_for_write, materialize
from inventmap.settings import ALL_YEARS, RECENT_YEARS, YearRange
from inventmap.sources.warehouse import Warehouse

TECHNOLOGY_PANEL = "technology_panel"
INVENTOR_SKETCHES = "inventor_sketches"

# A sketch of 2^13 registers has a standard error of about 1 percent, and takes at most 8 kB.
SKETCH_BITS = 13


def _technology_counts(records: PatentRecords, patents: DataFrame) -> DataFrame:
    shares = attribution.area_shares(records.counted_by_areas(patents))
    return attribution.counts_by_subsection(shares, records.codes())


def all_technology_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = ALL_YEARS
) -> DataFrame:
    """Publish fractional counts of all patents by area, year and technology subsection.

    Atomically overwrites the partitions for ``years``, preserves the others, and returns the full table.
    """
    records = PatentRecords(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    counts = cluster_for_write(
        _technology_counts(records, records.utility_patents(years)), "grant_year"
    )
    start_year, end_year = years
    warehouse.replace_partitions(
        TECHNOLOGY_PANEL, counts, "grant_year", clear=range(start_year, end_year + 1)
    )
    return warehouse.read(TECHNOLOGY_PANEL)


def technology_shift_share(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Compute each area's shift-share decomposition across all technologies, from the first to the last of ``years``."""
    records = PatentRecords(spark, data_dir)
    counts = _technology_counts(
        records, records.utility_patents(years).filter(col("grant_year").isin(*years))
    )
    endpoint_counts = shift_share.endpoint_counts(
        counts, ["cbsa_geoid", "subsection_id"], *years
    )
    return shift_share.decompose(
        materialize(endpoint_counts), ["cbsa_geoid"], "subsection_id"
    ).select(
        "cbsa_geoid",
        *shift_share.round_columns(
            ["start_count", "end_count", *shift_share.COMPONENTS], 6
        )
    )


def approx_area_inventors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = ALL_YEARS
) -> DataFrame:
    """Estimate each area's distinct inventor count per year and over 'all' years.

    Publishes one HyperLogLog sketch per area and year, which :func:`estimate_inventors_in_years` can merge
    over any year range.
    """
    records = PatentRecords(spark, data_dir)
    inventors = explode_areas(
        records.placed_inventors(records.utility_patents(years)).filter(
            col("inventor_id").isNotNull()
        )
    )
    # Hash the id because HLL sketches ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("inventor_id"), SKETCH_BITS).alias("sketch")
    sketches = Warehouse(spark, output_dir).write(
        INVENTOR_SKETCHES, inventors.groupBy("cbsa_geoid", "grant_year").agg(sketch)
    )
    span_sketches = sketches.withColumn(
        "year_span", explode(array(col("grant_year").cast("string"), lit("all")))
    )
    return _estimate_distinct_inventors(span_sketches, "year_span")


def estimate_inventors_in_years(warehouse: Warehouse, years: YearRange) -> DataFrame:
    """Estimate each area's distinct inventor count over ``years``, using only the published sketches."""
    return _estimate_distinct_inventors(
        warehouse.read(INVENTOR_SKETCHES).filter(col("grant_year").between(*years))
    )


def _estimate_distinct_inventors(sketches: DataFrame, *keys: str) -> DataFrame:
    inventor_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.groupBy("cbsa_geoid", *keys).agg(inventor_count.alias("inventors"))


JOBS = (all_technology_panel, technology_shift_share, approx_area_inventors)
