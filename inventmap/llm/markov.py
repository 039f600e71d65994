"""Character-level variable-order Markov models with Witten-Bell smoothing, stored as n-gram tables.

Models are never collected to the driver. Counting and scoring use aggregations and joins, so models can be any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    lit,
    log,
    regexp_extract_all,
    right,
    sequence,
    struct,
    when,
)

from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.runtime import materialize

_START, _END = "\x02", "\x03"

# Number of characters in the uniform base distribution that smoothing starts from.
ALPHABET_SIZE = 256


def grams(text: Column, order: int) -> Column:
    """Return one n-gram per character and one for the end marker, each with ``order`` characters of left context."""
    padded = concat(lit(_START * order), text, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def log_probabilities(
    counts: DataFrame, models: Sequence[str], order: int, min_context: int
) -> DataFrame:
    """Compute the log-probability of each ``gram``'s last character given its context, under each model.

    ``counts`` has one row per gram and one count column per model. Counts may be zero.
    Estimates are interpolated from the empty context to the longest: a context seen n times with t distinct
    next characters weights its own estimate against the lower-order one in the ratio n to t. Contexts seen
    fewer than ``min_context`` times are skipped, so the effective order varies by position.
    """
    length = explode(sequence(lit(1), lit(order + 1))).alias("length")
    suffixes = counts.select("*", length).select(
        "*", right("gram", col("length")).alias("ending")
    )
    context = left("ending", F.length("ending") - 1).alias("context")

    suffix_counts = suffixes.groupBy("ending").agg(
        *(F.sum(model).alias(model) for model in models)
    )
    suffix_counts = materialize(suffix_counts.select("*", context))
    context_stats = suffix_counts.groupBy("context").agg(
        *(F.sum(model).alias(f"{model}_total") for model in models),
        *(count_if(col(model) > 0).alias(f"{model}_kinds") for model in models),
    )
    stat_cols = [
        f"{model}{suffix}" for model in models for suffix in ("", "_total", "_kinds")
    ]
    suffix_stats = lookup_join(suffix_counts, context_stats, ["context"])
    steps = lookup_join(
        force_shuffle_join(suffixes.select("gram", "length", "ending")),
        suffix_stats,
        ["ending"],
    )
    by_gram = steps.groupBy("gram").agg(
        array_sort(collect_list(struct("length", *stat_cols))).alias("steps")
    )

    def log_probability(model: str) -> Column:
        def interpolate(estimate: Column, step: Column) -> Column:
            total = step[f"{model}_total"]
            n_distinct = step[f"{model}_kinds"]
            smoothed = (step[model] + n_distinct * estimate) / (total + n_distinct)
            return when(total >= max(min_context, 1), smoothed).otherwise(estimate)

        return log(aggregate("steps", lit(1 / ALPHABET_SIZE), interpolate)).alias(model)

    return by_gram.select("gram", *map(log_probability, models))
