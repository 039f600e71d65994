"""Reshape wide population estimates into one row per area and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from inventmap import settings
from inventmap.functions.text import pad_key
from inventmap.operators.joins import lookup_join
from inventmap.sources.csv_files import parse_csv_files

ESTIMATE_YEARS = range(settings.POPULATION_BASE_YEAR, settings.PANEL_LAST_YEAR + 1)

_FILE_COLUMNS = {"CBSA": "string", "STCOU": "string", "LSAD": "string"} | {
    f"POPESTIMATE{year}": "bigint" for year in ESTIMATE_YEARS
}


def parse_estimate_files(files: DataFrame) -> DataFrame:
    """Parse Latin-1 population CSV files, lowercasing column names to match the estimates table."""
    parsed = parse_csv_files(files, _FILE_COLUMNS, "ISO-8859-1")
    return parsed.toDF(*map(str.lower, parsed.columns))


def area_estimates(estimates: DataFrame) -> DataFrame:
    """Unpivot area-level estimates to cbsa_geoid, grant_year and population, excluding counties and divisions."""
    area_rows = estimates.filter(
        col("cbsa").isNotNull()
        & col("stcou").isNull()
        & col("lsad").contains(settings.AREA_LEVEL_MARKER)
    )
    wide_estimates = area_rows.select(
        pad_key(col("cbsa")).alias("cbsa_geoid"),
        *(col(f"popestimate{year}").alias(str(year)) for year in ESTIMATE_YEARS),
    )
    return (
        wide_estimates.unpivot("cbsa_geoid", None, "grant_year", "population")
        .filter(col("population").isNotNull())
        .withColumn("grant_year", col("grant_year").cast("int"))
    )


def backfill(
    population: DataFrame, first_year: int = settings.ALL_YEARS[0]
) -> DataFrame:
    """Backfill earlier years with the base year's estimate. There is no fallback if that estimate is missing."""
    year = col("grant_year")
    fill_start = when(year == settings.POPULATION_BASE_YEAR, first_year).otherwise(year)
    return population.withColumn("grant_year", explode(sequence(fill_start, year)))


def deduplicate_population(population: DataFrame) -> DataFrame:
    """Deduplicate by area, or by area and year, keeping the largest population."""
    return population.groupBy(*population.drop("population").columns).agg(
        F.max("population").alias("population")
    )


def yearly_population(estimates: DataFrame) -> DataFrame:
    """Return one population value per area and year from the wide estimates."""
    return backfill(deduplicate_population(area_estimates(estimates)))


def with_population(df: DataFrame, population: DataFrame | None) -> DataFrame:
    """Add ``population``, null where unknown, from a table with one row per area, or per area and year."""
    if population is None:
        return df.withColumn("population", lit(None).cast("long"))
    return lookup_join(df, population, population.drop("population").columns, "left")
