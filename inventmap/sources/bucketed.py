"""Bucketed warehouse tables, hash-partitioned by key into a fixed number of files.

Tables with the same bucket key and bucket count can be joined and grouped on that key without a shuffle. Spark
reads bucketing metadata only from its catalog, so the bucket spec is stored in the warehouse and the directory
is registered in the session catalog as an external table just long enough to write it or plan its scan.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inventmap.functions.names import quoted
from inventmap.sources.files import FileSystem
from inventmap.sources.warehouse import Warehouse


def write_bucketed(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    key: str,
    buckets: int,
    notes: dict | None = None,
) -> None:
    """Overwrite a table with ``rows``, one sorted file per bucket. It remains readable by :meth:`Warehouse.read`."""

    def save(path: str) -> None:
        writer = (
            rows.repartition(buckets, quoted(key))
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        with _temporary_table_name(warehouse.spark) as temp_table:
            writer.saveAsTable(
                temp_table,
                format="parquet",
                path=FileSystem(warehouse.spark, path).qualified(path),
            )

    warehouse.write_folder(
        name, save, rows.schema, (notes or {}) | {"bucket_key": key, "buckets": buckets}
    )


def read_bucketed(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in any session, exposing its bucket spec to Spark."""
    version, (path,) = warehouse.version(name), warehouse.paths(name)
    key = quoted(version.notes["bucket_key"])
    location = (
        FileSystem(warehouse.spark, path)
        .qualified(path)
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temporary_table_name(warehouse.spark) as temp_table:
        warehouse.spark.sql(
            f"CREATE TABLE {temp_table} ({StructType.fromJson(version.schema).toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.notes['buckets']} BUCKETS LOCATION '{location}'"
        )
        return warehouse.spark.table(temp_table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files intact."""
    name = f"inventmap_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
