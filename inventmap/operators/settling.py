"""Merge-on-read: resolve a table's appended changes by key to get its current rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from inventmap.functions.names import quoted, unique_column_name
from inventmap.operators.joins import lookup_join

# Default column names for the change sequence number and the deletion flag.
CHANGE_COLUMNS = ("_change", "_is_deletion")


def resolve_changes(
    df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str] = (),
    summed: Sequence[str] = (),
    marks: Sequence[str] = CHANGE_COLUMNS,
) -> DataFrame:
    """Return each key's latest row by ``recency`` if given, otherwise all rows of its latest change by ``marks``.

    With ``recency``, the ``summed`` columns are totalled over all rows of the key.
    """
    if not recency:
        return _filter_latest_change(df, keys, *marks)
    latest_col = unique_column_name(df, "latest")
    latest_row = max_by(
        struct(*map(quoted, df.drop(*summed).columns)), struct(*map(quoted, recency))
    ).alias(latest_col)
    aggregated_df = df.groupBy(*map(quoted, keys)).agg(
        latest_row, *(F.sum(quoted(column)).alias(column) for column in summed)
    )
    return aggregated_df.select(f"{latest_col}.*", *map(quoted, summed)).select(
        *map(quoted, df.columns)
    )


def merge_metadata_columns(merge_rule: dict) -> Sequence[str]:
    """Return the metadata columns that a table stores only so :func:`resolve_changes` can apply ``merge_rule``."""
    return () if merge_rule.get("recency") else merge_rule.get("marks", CHANGE_COLUMNS)


def _filter_latest_change(
    df: DataFrame, keys: Sequence[str], change_col: str, deletion_col: str
) -> DataFrame:
    """Keep the rows of each key's latest change, excluding deletions.

    Previously resolved rows have change number 0, so only keys with later changes are aggregated and looked up.
    """
    max_change_col = unique_column_name(df, "_newest")
    latest_changes_df = (
        df.filter(col(change_col) > 0)
        .groupBy(*map(quoted, keys))
        .agg(F.max(change_col).alias(max_change_col))
    )
    current_df = lookup_join(df, latest_changes_df, keys, "left").filter(
        col(change_col) == coalesce(max_change_col, lit(0))
    )
    return (
        current_df.filter(~col(deletion_col))
        .drop(max_change_col)
        .withColumn(change_col, lit(0).cast("long"))
    )
