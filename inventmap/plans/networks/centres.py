"""Inventor hotspots and geographic centres, independent of administrative boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap.functions.projection import project
from inventmap.operators import networks
from inventmap.operators.geometric_median import geometric_medians
from inventmap.plans.attribution.inputs import PatentRecords
from inventmap.settings import ALL_YEARS, YearRange
from inventmap.sources.tables import read_table

# Bounding box of the contiguous US, in degrees. Projected distances would be distorted for points outside it.
MAINLAND_LONGITUDES = (-125, -66)
MAINLAND_LATITUDES = (24, 50)


def inventor_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cells_per_degree: int = 16,
    density_factor: float = 2.0
) -> DataFrame:
    """Find clusters of adjacent grid cells whose inventor counts are well above the mean of non-empty cells."""
    inventors, locations = (
        read_table(spark, data_dir, name) for name in ("patent_inventors", "locations")
    )
    return networks.find_hotspots(
        networks.inventor_cells(inventors, locations, cells_per_degree), density_factor
    )


def median_centres(
    spark: SparkSession, data_dir: str, *, years: YearRange = ALL_YEARS
) -> DataFrame:
    """Compute the weighted geometric median of inventor locations per year, for aviation and for space patents."""
    records = PatentRecords(spark, data_dir)
    longitude = col("longitude")
    latitude = col("latitude")
    points = (
        records.weighted_points(records.aerospace_patents(years))
        .filter(
            longitude.between(*MAINLAND_LONGITUDES)
            & latitude.between(*MAINLAND_LATITUDES)
        )
        .withColumns(dict(zip(("x", "y"), project(longitude, latitude))))
    )
    return geometric_medians(points, ["grant_year", "category"]).select(
        "grant_year",
        "category",
        "total_weight",
        col("median_x").alias("x_m"),
        col("median_y").alias("y_m"),
        (col("mean_distance") / 1000).alias("mean_distance_km"),
    )


JOBS = (inventor_hotspots, median_centres)
