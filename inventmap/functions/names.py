"""Helpers for user-supplied column names, which may contain any character or collide with internal columns."""

from pyspark.sql import DataFrame


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats dots, spaces and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
