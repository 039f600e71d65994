"""Attribute patents to areas by inventor location."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    bround,
    col,
    collect_set,
    count,
    size,
    sort_array,
    when,
)

from inventmap import settings
from inventmap.functions import codes
from inventmap.functions.dates import is_date_in_year_range
from inventmap.functions.numeric import sum_where
from inventmap.functions.text import leading_year
from inventmap.operators.boundary_grid import BoundaryGrid
from inventmap.operators.joins import lookup_join
from inventmap.operators.spatial_join import explode_areas, with_areas
from inventmap.settings import YearRange

PLACED = "placed"


def aerospace_flags(patent_codes: DataFrame) -> DataFrame:
    """Return one row per patent with an aerospace code, with ``is_space`` set if it has any space code."""
    return (
        patent_codes.filter(codes.is_aerospace_row() | codes.is_space_row())
        .groupBy("patent_id")
        .agg(
            bool_or(codes.is_aerospace_row()).alias("in_scope"),
            bool_or(codes.is_space_row()).alias("is_space"),
        )
        .filter("in_scope")
        .drop("in_scope")
    )


def _is_domestic_utility() -> Column:
    return col("country").eqNullSafe(settings.COUNTRY) & col("patent_type").eqNullSafe(
        settings.PATENT_TYPE
    )


def utility_patents(patents: DataFrame, years: YearRange) -> DataFrame:
    """Return patent_id and grant_year for the domestic utility patents granted in ``years``."""
    date = col("patent_date")
    in_scope = patents.filter(
        _is_domestic_utility() & is_date_in_year_range(date, *years)
    )
    return in_scope.select("patent_id", leading_year(date).alias("grant_year")).dropna(
        subset="grant_year"
    )


def with_category(patents: DataFrame, patent_codes: DataFrame) -> DataFrame:
    """Filter to aerospace patents and add their ``category``."""
    flagged = patents.join(aerospace_flags(patent_codes), "patent_id")
    return flagged.withColumn(
        "category", codes.aerospace_category(col("is_space"))
    ).drop("is_space")


def _has_coordinates() -> Column:
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def domestic_points(locations: DataFrame, *extra_cols: str) -> DataFrame:
    """Return location_id, latitude, longitude and ``extra_cols`` for domestic locations with both coordinates."""
    geocoded = locations.filter(
        (col("country") == settings.COUNTRY) & _has_coordinates()
    )
    return geocoded.select("location_id", "latitude", "longitude", *extra_cols)


def location_areas(
    locations: DataFrame, boundaries: DataFrame | BoundaryGrid
) -> DataFrame:
    """Map each domestic location_id to its ``geoids``. The spatial lookup runs once per location, not per inventor."""
    return with_areas(domestic_points(locations), boundaries).select(
        "location_id", "geoids"
    )


def join_inventor_locations(
    inventors: DataFrame, patents: DataFrame, locations: DataFrame
) -> DataFrame:
    """Inner join inventor rows to patents and locations, keeping the columns of all three."""
    return lookup_join(
        lookup_join(inventors, patents, ["patent_id"]), locations, ["location_id"]
    )


def with_weights(df: DataFrame) -> DataFrame:
    """Add ``weight``, so that each patent's rows have equal weights that sum to 1."""
    weights = df.groupBy("patent_id").agg((1 / count("*")).alias("weight"))
    return lookup_join(df, weights, ["patent_id"])


def count_by_areas(df: DataFrame, *attribute_cols: str) -> DataFrame:
    """Count ``inventor_rows`` per patent and ``geoids`` array, keeping the given patent attributes."""
    return df.groupBy("patent_id", *attribute_cols, "geoids").agg(
        count("*").alias("inventor_rows")
    )


def with_team_size(inventor_counts: DataFrame) -> DataFrame:
    """Add ``team_rows``, the patent's total inventor rows, including those outside any area.

    The input is pre-aggregated by area, so window partition size is bounded by geography rather than team size.
    """
    return inventor_counts.withColumn(
        "team_rows", F.sum("inventor_rows").over(Window.partitionBy("patent_id"))
    )


def area_shares(inventor_counts: DataFrame) -> DataFrame:
    """Aggregate to one row per patent and ``cbsa_geoid``. The area's share is inventor_rows / team_rows."""
    exploded = explode_areas(with_team_size(inventor_counts))
    keys = exploded.drop("inventor_rows").columns
    return exploded.groupBy(*keys).agg(F.sum("inventor_rows").alias("inventor_rows"))


def share() -> Column:
    """Return the fraction of a patent attributed to an aggregated row."""
    return col("inventor_rows") / col("team_rows")


def sum_shares_exactly(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the shares per key into ``patent_count``, rounded half to even at three decimal places.

    Sums like 1/3 + 1/6 + 1/16 are exact rounding ties, where a floating-point result would depend on row order.
    To stay deterministic, sum the numerators per denominator, divide at decimal scale 24, and round off the
    trailing digits to remove the division error.
    """
    numerators = shares.groupBy(*keys, "team_rows").agg(
        F.sum("inventor_rows").cast("decimal(38,24)").alias("rows")
    )
    total = F.round(F.sum(col("rows") / col("team_rows")), 19)
    return numerators.groupBy(*keys).agg(
        bround(total, 3).cast("double").alias("patent_count")
    )


def counts_by_subsection(shares: DataFrame, patent_codes: DataFrame) -> DataFrame:
    """Sum :func:`area_shares` by area, year and subsection. A patent counts in full in each of its subsections."""
    subsections = (
        patent_codes.filter(col("subsection_id").isNotNull())
        .select("patent_id", "subsection_id")
        .distinct()
    )
    return (
        shares.join(subsections, "patent_id")
        .groupBy("cbsa_geoid", "grant_year", "subsection_id")
        .agg(F.sum(share()).alias("patent_count"), count("*").alias("patents"))
    )


def patent_area_sets(df: DataFrame, *attribute_cols: str) -> DataFrame:
    """Collect the sorted, distinct ``geoids`` of each patent that has an inventor inside an area."""
    by_patent = explode_areas(df).groupBy("patent_id", *attribute_cols)
    return by_patent.agg(sort_array(collect_set("cbsa_geoid")).alias("geoids"))


def with_area_names(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add ``cbsa_name``, placing cbsa_geoid and cbsa_name first in the output."""
    names = boundaries.select(
        col("geoid").alias("cbsa_geoid"), col("area_name").alias("cbsa_name")
    )
    return lookup_join(df, names, ["cbsa_geoid"]).select(
        *names.columns, *df.drop("cbsa_geoid").columns
    )


def reconcile_weights(patents: DataFrame, inventor_counts: DataFrame) -> DataFrame:
    """Sum the attributed, unattributed and double-counted patent weight per year and category."""
    group_keys = ["grant_year", "category"]
    num_areas = size("geoids")
    weights = {
        "placed_weight": sum_where(num_areas > 0, share()),
        "lost_weight": sum_where(num_areas == 0, share()),
        "extra_weight": sum_where(num_areas > 1, share() * (num_areas - 1)),
    }
    located_totals = (
        with_team_size(inventor_counts)
        .groupBy("patent_id", *group_keys)
        .agg(*(weight.alias(name) for name, weight in weights.items()))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("located_patents"),
            *(F.sum(name).alias(name) for name in weights)
        )
    )
    return (
        patents.groupBy(*group_keys)
        .agg(count("*").alias("patents"))
        .join(located_totals, group_keys, "left")
        .fillna(0)
    )


def patent_statuses(
    patents: DataFrame, patent_codes: DataFrame, years: YearRange
) -> DataFrame:
    """Return each patent's status as ``patent_fate``: the first matching exclusion reason, or 'placed'."""
    status = (
        when(col("is_space").isNull(), "not_aerospace")
        .when(~_is_domestic_utility(), "not_us_utility")
        .when(leading_year(col("patent_date")).between(*years), PLACED)
        .otherwise("out_of_range")
    )
    return patents.join(aerospace_flags(patent_codes), "patent_id", "left").select(
        "patent_id", status.alias("patent_fate")
    )


def location_statuses(
    locations: DataFrame, boundaries: DataFrame | BoundaryGrid
) -> DataFrame:
    """Return each location's status as ``location_fate``: the first matching exclusion reason, or 'placed'."""
    status = (
        when(~col("country").eqNullSafe(settings.COUNTRY), "not_us_location")
        .when(~_has_coordinates(), "no_coordinates")
        .when(size("geoids") == 0, "outside_areas")
        .otherwise(PLACED)
    )
    return with_areas(locations, boundaries).select(
        "location_id", status.alias("location_fate")
    )


def inventor_statuses(
    inventors: DataFrame, patent_status: DataFrame, location_status: DataFrame
) -> DataFrame:
    """Return patent_id and ``fate`` per inventor row: the patent status or, if 'placed', the location status."""
    joined = lookup_join(
        lookup_join(inventors, patent_status, ["patent_id"], "left"),
        location_status,
        ["location_id"],
        "left",
    )
    joined = joined.fillna({"patent_fate": "no_patent", "location_fate": "no_location"})
    status = when(col("patent_fate") == PLACED, col("location_fate")).otherwise(
        col("patent_fate")
    )
    return joined.select("patent_id", status.alias("fate"))
