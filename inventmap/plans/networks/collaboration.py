"""Co-invention networks of areas and inventors, and inventor migration between areas."""

from pyspark.sql import DataFrame, SparkSession

from inventmap.operators import flows, networks
from inventmap.operators.pagerank import pagerank
from inventmap.operators.spatial_join import explode_areas
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.runtime import materialize
from inventmap.settings import ALL_YEARS, RECENT_YEARS, YearRange
from inventmap.sources.tables import read_table


def area_collaboration(
    spark: SparkSession, data_dir: str, *, years: YearRange = RECENT_YEARS
) -> DataFrame:
    """Count co-invented aviation and space patents for each pair of areas."""
    records = PatentRecords(spark, data_dir)
    combinations = networks.area_combinations(
        records.area_sets(records.aerospace_patents(years)), "category"
    )
    return networks.link_strengths(materialize(combinations), "category")


def area_centrality(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Compute each area's PageRank centrality in each year's co-invention network."""
    records = PatentRecords(spark, data_dir)
    combinations = networks.area_combinations(
        records.area_sets(records.utility_patents(years)), "grant_year"
    )
    edges = networks.area_links(combinations, "grant_year").toDF(
        "grant_year", "a", "b", "weight"
    )
    return pagerank(edges, "grant_year").withColumnRenamed("node", "cbsa_geoid")


def inventor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group inventors into the connected components of the co-inventor graph."""
    return networks.co_inventor_networks(
        read_table(spark, data_dir, "patent_inventors")
    )


def inventor_moves(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Count the inventors whose home area changed between successive years in which they patented."""
    records = PatentRecords(spark, data_dir)
    return flows.moves(
        explode_areas(records.placed_inventors(records.utility_patents(years)))
    )


JOBS = (area_collaboration, area_centrality, inventor_networks, inventor_moves)
