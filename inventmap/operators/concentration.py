"""Concentration metrics: Herfindahl-Hirschman index and top-five share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, try_divide

from inventmap.operators.ranking import top_k


def concentration(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``parts`` (the row count), ``total``, ``hhi`` and ``top_five_share`` per group.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of the squared shares, from 0 to 1. ``top_five_share`` is
    the percentage of the total in the five largest rows. Both are null when the total is 0.
    """
    totals = df.groupBy(*keys).agg(
        count("*").alias("parts"),
        F.sum(value_col).alias("total"),
        F.sum(F.pow(value_col, 2)).alias("squares"),
    )
    top_five_totals = (
        top_k(df, keys, [desc(value_col)], 5)
        .groupBy(*keys)
        .agg(F.sum(value_col).alias("top_five"))
    )
    return totals.join(top_five_totals, list(keys)).select(
        *keys,
        "parts",
        "total",
        try_divide("squares", F.pow("total", 2)).alias("hhi"),
        (try_divide("top_five", "total") * 100).alias("top_five_share"),
    )
