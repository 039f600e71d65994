"""Jobs that ingest and reconcile the publication feed, which has duplicate, revised and late-arriving rows."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros, when

from inventmap.operators import publications
from inventmap.runtime import materialize
from inventmap.sources.keyed_table import upsert_latest
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

CURRENT_PUBLICATIONS = "current_publications"
PUBLICATION_VERSIONS = "publication_versions"
DISAGREEMENTS = "category_disagreements"

_PUBLICATION_KEY = "publication_number"


def upsert_publications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2
) -> DataFrame:
    """Upsert the full feed into the current publications table, in batches by load time."""
    warehouse = Warehouse(spark, output_dir)
    for batch in _split_by_load_period(
        read_table(spark, data_dir, "publications"), batches
    ):
        merge_deliveries(warehouse, batch)
    return read_current_publications(warehouse)


def _split_by_load_period(feed: DataFrame, num_periods: int) -> list[DataFrame]:
    """Split the feed into consecutive, equal-length ``loaded_at`` intervals that cover its full time range."""
    if num_periods < 1:
        raise ValueError("There must be at least one batch")
    loaded_at = col("loaded_at")
    min_micros, max_micros = feed.agg(
        unix_micros(F.min(loaded_at)), unix_micros(F.max(loaded_at))
    ).first()
    if min_micros is None:
        return [feed]
    period_micros = (max_micros - min_micros) // num_periods + 1
    bounds = [
        timestamp_micros(lit(min_micros + period * period_micros))
        for period in range(num_periods + 1)
    ]
    return [
        feed.filter((loaded_at >= start) & (loaded_at < end))
        for start, end in pairwise(bounds)
    ]


def merge_deliveries(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert one batch of feed rows without reading existing data. Batches may overlap or arrive out of order.

    One table holds each publication's latest version, and a narrow one holds the load time of every version.
    Both upserts are idempotent, so rerunning the batch recovers from a failure between them.
    """
    version_keys = [_PUBLICATION_KEY, "loaded_at"]
    upsert_latest(
        warehouse,
        PUBLICATION_VERSIONS,
        batch.select(version_keys),
        keys=version_keys,
        recency=["loaded_at"],
    )
    upsert_latest(
        warehouse,
        CURRENT_PUBLICATIONS,
        batch,
        keys=[_PUBLICATION_KEY],
        recency=["loaded_at"],
    )


def read_current_publications(warehouse: Warehouse) -> DataFrame:
    """Read the latest merged version of each publication, with first_loaded_at and version_count."""
    versions = warehouse.read(PUBLICATION_VERSIONS).groupBy(_PUBLICATION_KEY)
    version_stats = versions.agg(
        F.min("loaded_at").alias("first_loaded_at"), count("*").alias("version_count")
    )
    return warehouse.read(CURRENT_PUBLICATIONS).join(version_stats, _PUBLICATION_KEY)


def source_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count patents by their category in the feed and in the code table, and publish the mismatches."""
    feed, cpc_codes = (
        read_table(spark, data_dir, name) for name in ("publications", "cpc_current")
    )
    nested = col("nested_category")
    flat = col("flat_category")
    is_mismatch = (
        (nested != flat)
        & (nested != publications.ABSENT)
        & (flat != publications.ABSENT)
    )
    # Keep patent_id only for mismatches, so one small aggregate serves both outputs.
    counts = materialize(
        publications.categories_by_source(feed, cpc_codes)
        .groupBy(when(is_mismatch, col("patent_id")).alias("patent_id"), nested, flat)
        .count()
    )
    Warehouse(spark, output_dir).write(
        DISAGREEMENTS, counts.dropna(subset="patent_id").drop("count")
    )
    return counts.groupBy(nested, flat).agg(F.sum("count").alias("patents"))


JOBS = (upsert_publications, source_agreement)
