"""Ranking and top-k selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct

from inventmap.runtime import broadcast_if_small

Order = Sequence[Column | str]


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Each group runs in a single task, so pre-aggregate the input."""
    return df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col`` if given.

    Safe for groups of any size: Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number_col = rank_col or "_rank"
    top_df = with_rank(df, keys, order_by, row_number_col).filter(
        col(row_number_col) <= k
    )
    return top_df if rank_col else top_df.drop(row_number_col)


def latest(df: DataFrame, keys: Sequence[str], *recency_cols: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``recency_cols`` values."""
    return top_k(df, keys, [desc(column) for column in recency_cols], 1)


def latest_wide_rows(
    df: DataFrame, keys: Sequence[str], *recency_cols: str
) -> DataFrame:
    """Deduplicate like :func:`latest`, for wide rows that are cheaper to rescan than to shuffle.

    Ranks only the keys and ``recency_cols``, then selects the full rows with a semi join. Full rows are
    shuffled only if they tie for latest, or if the set of latest keys is too large to broadcast.
    """
    version_key = struct(*keys, *recency_cols)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*map(desc, recency_cols)))
    top_ranked_df = df.select(*keys, *recency_cols, rank.alias("_rank")).filter(
        col("_rank") == 1
    )
    latest_keys_df = broadcast_if_small(
        top_ranked_df.groupBy(*keys, *recency_cols)
        .count()
        .select(version_key.alias("_winner"), "count")
    )

    def select_latest_rows(condition: Column) -> DataFrame:
        return df.join(
            latest_keys_df.filter(condition).select("_winner"),
            version_key == col("_winner"),
            "semi",
        )

    is_tied = col("count") > 1
    return select_latest_rows(~is_tied).union(
        latest(select_latest_rows(is_tied), keys, *recency_cols)
    )
