"""Helpers for applying streaming micro-batches to warehouse tables exactly once."""

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, exists, inline, lit, struct

from inventmap.runtime import materialize, scratch_released
from inventmap.sources.files import FileSystem
from inventmap.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

# Late rows must not be dropped, so state is never evicted. Use RocksDB to keep it on the executors' disks.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Spark replays an interrupted batch with the same rows and batch ID.

    Each table commits the batch ID (``number``) atomically with the batch's changes, so a replay can skip
    the tables it has already updated.
    """

    warehouse: Warehouse
    rows: DataFrame
    number: int

    @property
    def notes(self) -> dict:
        """Commit metadata that marks this batch as applied to a table."""
        return {"batch": self.number}

    def has_reached(self, table: str) -> bool:
        """Return whether this batch has already been applied to a table."""
        return self.warehouse.version(table).notes.get("batch", -1) >= self.number

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table unless this batch has already been applied to it."""
        if not self.has_reached(table):
            self.warehouse.append(table, df, self.notes)

    def add(self, table: str, deltas_df: DataFrame, keys: Sequence[str]) -> None:
        """Add integer deltas to a table of running totals per key, dropping keys whose totals are all 0."""
        if self.has_reached(table):
            return
        measures = deltas_df.drop(*keys).columns
        combined_df = self.warehouse.read(table, or_empty=deltas_df.schema).unionByName(
            deltas_df
        )
        totals_df = combined_df.groupBy(*keys).agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        nonzero_df = totals_df.filter(
            exists(array(*measures), lambda total: total != 0)
        )
        self.warehouse.write(table, nonzero_df, notes=self.notes)


def run_available_now(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[MicroBatch], None],
) -> None:
    """Process all available input, then stop. The checkpoint is stored in the warehouse under ``name``."""
    with _state_store_defaults(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: process_batch(
                    MicroBatch(warehouse, batch_df, batch_id)
                )
            )
            .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_two_stage_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    run_downstream: Callable[[DataFrame, int], None],
) -> None:
    """Pre-aggregate and stage each micro-batch, then run a downstream query over the staged results.

    A streaming query cannot chain aggregations in update mode. With two queries, a skewed key is reduced to a
    few rows per batch before it reaches the downstream state store. The ``arrival`` column holds the batch ID.

    ``run_downstream`` receives the staged stream and the latest batch ID, and must process up to that batch. The
    upstream batch commits only afterwards, so the downstream query handles exactly one at a time, even after a
    restart. Its tables keep updating during a long backlog, and its batches are no larger than the upstream ones.
    """
    spark = warehouse.spark
    staging_dir = f"{warehouse.root}/_condensed/{name}"
    fs = FileSystem(spark, staging_dir)

    def process_batch(batch: MicroBatch) -> None:
        aggregated_df = pre_aggregate(batch.rows).withColumn(
            "arrival", lit(batch.number).cast("long")
        )
        if not fs.exists(f"{staging_dir}/{batch.number}"):
            temp_path = f"{staging_dir}/_draft-{uuid.uuid4().hex}"
            aggregated_df.write.parquet(temp_path)
            fs.rename(temp_path, f"{staging_dir}/{batch.number}")
        run_downstream(
            spark.readStream.schema(aggregated_df.schema).parquet(
                staging_dir, recursiveFileLookup=True
            ),
            batch.number,
        )

    run_available_now(stream_df, warehouse, name, process_batch)


def make_stateful_handler(
    warehouse: Warehouse,
    name: str,
    key: str,
    compute_contribution: Callable[[DataFrame], DataFrame],
    apply_deltas: Callable[[MicroBatch], None],
) -> Callable[[DataFrame, int], None]:
    """Build a :func:`run_two_stage_stream` handler for totals where new rows change the contribution of earlier ones.

    Each key's pre-aggregated history is kept in Spark's state store, so a batch reads only the keys it updates.
    ``compute_contribution`` maps the full history of those keys to rows whose last column is a measure.
    ``apply_deltas`` receives each updated key's new contribution, plus its previous one negated as a retraction.
    Earlier rows are identified by batch ID (``arrival``), never by timestamp.
    """

    def run_downstream(staged_df: DataFrame, upstream_batch_id: int) -> None:
        def emit_deltas(batch: MicroBatch) -> None:
            with scratch_released(warehouse.spark):
                history_df = materialize(batch.rows.select(key, inline("history")))
                new_df = compute_contribution(history_df.drop("arrival"))
                old_df = compute_contribution(
                    history_df.filter(col("arrival") < upstream_batch_id).drop(
                        "arrival"
                    )
                )
                measure = new_df.columns[-1]
                apply_deltas(
                    MicroBatch(
                        warehouse,
                        new_df.unionByName(old_df.withColumn(measure, -col(measure))),
                        batch.number,
                    )
                )

        history = collect_list(struct(*staged_df.drop(key).columns)).alias("history")
        run_available_now(
            staged_df.groupBy(key).agg(history), warehouse, name, emit_deltas
        )

    return run_downstream


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply :data:`STATE_STORE_CONFIG` for keys unset in the session. A query copies them at startup."""
    with _query_start_lock:
        unset_keys = [
            conf_key
            for conf_key in STATE_STORE_CONFIG
            if spark.conf.get(conf_key, None) is None
        ]
        try:
            for conf_key in unset_keys:
                spark.conf.set(conf_key, STATE_STORE_CONFIG[conf_key])
            yield
        finally:
            for conf_key in unset_keys:
                spark.conf.unset(conf_key)
