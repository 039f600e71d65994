"""Streaming upserts of the latest record per patent from search API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from inventmap.functions.codes import category_of
from inventmap.operators import search
from inventmap.runtime import cached
from inventmap.sources.keyed_table import upsert_latest
from inventmap.sources.tables import stream_table
from inventmap.sources.warehouse import Warehouse
from inventmap.streaming.batches import FILES_PER_BATCH, MicroBatch, run_available_now

LIVE_PATENTS = "live_api_patents"
QUARANTINE = "live_api_quarantine"
NO_PATENT_ID = "no_patent_id"

_RECENCY_COLUMNS = ("fetched_at", "response_id", "record_no")
_RESULT_SCHEMA = """
    patent_id string, response_id bigint, patent_date string, category string, inventor_count int, sightings bigint"""


def stream_api_patents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the latest record and occurrence count of each patent across overlapping and retried pulls.

    Invalid responses and records without a patent ID go to a quarantine table.
    """
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        stream_table(spark, data_dir, "api_pages", files_per_batch),
        warehouse,
        LIVE_PATENTS,
        _upsert_records,
    )
    return warehouse.read(LIVE_PATENTS, or_empty=_RESULT_SCHEMA).drop(
        "fetched_at", "record_no"
    )


def _upsert_records(batch: MicroBatch) -> None:
    if batch.has_reached(LIVE_PATENTS):
        return
    response_columns = ["response_id", "fetched_at", "http_status"]
    with cached(
        search.parse_responses(batch.rows.select(*response_columns, "response_body"))
    ) as parsed_df:
        records_df = search.flatten_records(parsed_df, *response_columns)
        bad_responses_df = parsed_df.dropna(subset="fault").select(
            *response_columns, "fault", "response_body"
        )
        bad_records_df = records_df.filter(col("patent_id").isNull()).withColumn(
            "fault", lit(NO_PATENT_ID)
        )
        batch.append(
            QUARANTINE,
            bad_responses_df.unionByName(bad_records_df, allowMissingColumns=True),
        )

        updates_df = records_df.dropna(subset="patent_id").select(
            "patent_id",
            *_RECENCY_COLUMNS,
            "patent_date",
            category_of(col("cpc_subclasses")).alias("category"),
            coalesce(array_size("inventors"), lit(0)).alias("inventor_count"),
            lit(1).alias("sightings"),
        )
        merge_rule = {
            "keys": ["patent_id"],
            "recency": _RECENCY_COLUMNS,
            "summed": ["sightings"],
        }
        upsert_latest(
            batch.warehouse, LIVE_PATENTS, updates_df, batch.notes, **merge_rule
        )


JOBS = (stream_api_patents,)
