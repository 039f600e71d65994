"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from inventmap.functions.names import quoted, unique_column_name


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null in any of the key columns.

    Spark infers this filter on join inputs. When one aggregate feeds several joins, applying all of their
    filters up front keeps its subplans identical, so it is scanned and shuffled only once.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates size from compressed source files and may broadcast a large input."""
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is under the session's broadcast threshold. Otherwise, adaptive query
    execution splits skewed partitions across tasks, but only if both sides come directly from a shuffle added
    for this join. A lookup just aggregated by the same keys does not, so one task would process the entire
    hot key. Adding a hash of the keys to the join keys forces that shuffle.
    """
    hash_col = unique_column_name(df, "_key_hash")
    key_hash = expr(f"xxhash64({', '.join(map(quoted, keys))})")
    joined = df.withColumn(hash_col, key_hash).join(
        lookup.withColumn(hash_col, key_hash), [hash_col, *keys], how
    )
    output_cols = dict.fromkeys(df.columns + joined.columns[1:])
    return joined.selectExpr(*map(quoted, output_cols))
