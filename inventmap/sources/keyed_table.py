"""Merge-on-read upserts for warehouse tables, with cost proportional to the change rather than the table.

Changes are appended, and :meth:`Warehouse.read` resolves them per key. Once they exceed the size of the base
data, the table is compacted. It has doubled by then, so compaction costs at most twice what was appended.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from inventmap.functions.names import quoted, unique_column_name
from inventmap.operators.settling import CHANGE_COLUMNS, resolve_changes
from inventmap.runtime import scanned_bytes
from inventmap.sources.warehouse import MERGE_RULE_KEY, Warehouse

# Minimum number of appends before a table is compacted, regardless of their size.
MIN_CHANGES_PER_REWRITE = 8


def upsert(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    replacing: DataFrame | None = None,
) -> None:
    """Upsert ``rows``, replacing existing rows with the same ``keys``. Key values must not be null.

    Existing rows whose keys appear in ``replacing`` but not in ``rows`` are deleted.
    """
    version_number = warehouse.version(name).number
    change_cols = change_no_col, is_deletion_col = [
        unique_column_name(rows, column) for column in CHANGE_COLUMNS
    ]
    changes = rows.withColumn(is_deletion_col, lit(False))
    if version_number and replacing is not None:
        tombstones = replacing.select(
            *map(quoted, keys), lit(True).alias(is_deletion_col)
        )
        changes = changes.unionByName(tombstones, allowMissingColumns=True)
    changes = changes.withColumn(change_no_col, lit(version_number).cast("long"))
    _append_change(warehouse, name, changes, {"keys": keys, "marks": change_cols}, {})


def upsert_latest(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    notes: dict | None = None,
    **merge_rule
) -> None:
    """Upsert ``rows``, keeping one row per key. See :func:`resolve_changes` for ``keys``, ``recency`` and ``summed``."""
    _append_change(
        warehouse, name, resolve_changes(rows, **merge_rule), merge_rule, notes or {}
    )


def _append_change(
    warehouse: Warehouse, name: str, changes: DataFrame, merge_rule: dict, notes: dict
) -> None:
    current_version = warehouse.version(name)
    if current_version.appends >= MIN_CHANGES_PER_REWRITE:
        all_rows = warehouse.unsettled_rows(name)
        base_rows = warehouse.spark.read.parquet(warehouse.paths(name)[0])
        if scanned_bytes(all_rows) > 2 * scanned_bytes(base_rows):
            warehouse.write(
                name,
                resolve_changes(all_rows, **merge_rule),
                notes=current_version.notes,
            )
    warehouse.append(name, changes, {MERGE_RULE_KEY: merge_rule} | notes)
