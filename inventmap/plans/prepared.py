"""Prepared tables: read-optimized copies of the inputs, and precomputed results shared by many jobs.

Each table records the input versions it was built from. Jobs use it while those are unchanged, and otherwise
fall back to the inputs, so a prepared table can make a job faster but never changes its result.
"""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from inventmap.sources.warehouse import Warehouse

PREPARED_SETTING = "spark.inventmap.prepared.dir"

# Metadata key under which a prepared table records its input versions.
INPUTS = "inputs"

log = logging.getLogger(__name__)


def get_prepared_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return the warehouse of prepared tables, rooted at :data:`PREPARED_SETTING` if set, else at ``data_dir``."""
    return Warehouse(spark, spark.conf.get(PREPARED_SETTING, None) or data_dir)


def is_current(
    warehouse: Warehouse, table_name: str, get_input_versions: Callable[[], str]
) -> bool:
    """Return whether a prepared table is up to date. The inputs are only listed if the table exists."""
    if not warehouse.exists(table_name):
        return False
    if warehouse.version(table_name).notes.get(INPUTS) == get_input_versions():
        return True
    log.warning(
        "Passing over %s in %s, which was made from other inputs",
        table_name,
        warehouse.root,
    )
    return False
