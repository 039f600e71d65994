"""Status tracking for best-effort jobs, which can run to completion and still report a failure."""

import logging

from pyspark.sql.functions import lit

from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def record_status(
    warehouse: Warehouse, job_name: str, error_message: str | None
) -> None:
    """Publish the one-row table ``<job_name>_status``. ``error_message`` is None if the job succeeded."""
    if error_message:
        log.error("%s failed: %s", job_name, error_message)
    status = warehouse.spark.range(1, numPartitions=1).select(
        lit(error_message is None).alias("succeeded"),
        lit(error_message).cast("string").alias("failure"),
    )
    warehouse.write(f"{job_name}_status", status)


def last_failure(warehouse: Warehouse, job_name: str) -> str | None:
    """Return the error message of a job's last run, or None if it succeeded or recorded no status."""
    table = f"{job_name}_status"
    return warehouse.read(table).first().failure if warehouse.exists(table) else None
