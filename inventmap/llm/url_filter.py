"""Classify URLs with allow/block rules, falling back to character Markov models trained on the matched URLs."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    crc32,
    exp,
    explode,
    expr,
    get,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from inventmap.llm import markov
from inventmap.llm.learning import fit_logistic
from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.runtime import materialize

VERDICTS = ("allow", "block")

# Log-likelihoods are summed as integer multiples of this unit, so results do not depend on summation order.
_LOG_UNIT = 1e-6

# Ratios are rounded to this many decimals to bound the calibration input regardless of the number of URLs.
_RATIO_DECIMALS = 3

# Number of cross-validation folds for rule-matched URLs. Each fold is scored by models trained on the others.
FOLDS = 3

# Pseudo-observations for calibration: one allowed URL with ratio -1 and one blocked URL with ratio 1. They set
# the sign of the slope when data is scarce and have negligible weight otherwise.
_PRIOR_HISTOGRAM = [(-1.0, 1, 0), (1.0, 0, 1)]


def split_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and path after the first ``://``, excluding the query and fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``ruling`` for each URL that matches a rule.

    ``urls`` needs a ``number`` ID, a ``host`` and a ``path``. A rule such as ``example.org/news/`` matches its
    host and all subdomains by path prefix. Ties are broken alphabetically. Each URL first looks up the rule
    lengths for each of its host suffixes, then joins only on prefixes of those lengths, so the cost does not
    grow with the number of rules.
    """
    rule_host = substring_index("rule", "/", 1)
    hosts = rules.groupBy(rule_host.alias("ending")).agg(
        collect_set(F.length("rule")).alias("lengths")
    )
    max_labels = rules.agg(F.max(size(split(rule_host, r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )

    host_matches = lookup_join(
        urls.select("number", "path", explode(suffixes).alias("ending")),
        hosts,
        ["ending"],
    )
    prefixes = transform(
        "lengths", lambda length: left(concat("ending", "path"), length)
    )
    matches = lookup_join(
        host_matches.select("number", explode(prefixes).alias("rule")), rules, ["rule"]
    )
    longest = matches.groupBy("number").agg(
        F.min(struct(-F.length("rule"), "rule", "ruling")).alias("best")
    )
    return longest.select("number", "best.rule", "best.ruling")


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    order: int = 4,
    min_context: int = 2,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify the URL of each row as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_probability``.

    ``rules`` is a mapping or DataFrame of ``rule`` to ``verdict`` (allow or block). The longest matching rule
    applies, and a rule listed with both verdicts blocks. The distinct matched URLs also train one :mod:`markov`
    model per verdict, with up to ``order`` characters of context. ``log_ratio`` is the per-character
    log-likelihood ratio of the block model to the allow model. Matched URLs are scored out of fold, so all of
    them can be used to calibrate the ratio into a probability (Platt, 1999). An unmatched URL is blocked if
    its probability exceeds ``threshold``. If no URL matches a rule, every ratio is 0 and every probability 0.5.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows get the same verdict and
    count once in training. Other columns are ignored, and empty input returns no rows.
    """
    rules = _build_rule_table(pages.sparkSession, rules)
    page_urls = pages.select(
        "page_id", coalesce(col("url").cast("string"), lit("")).alias("url")
    )
    host, path = split_host_and_path(col("url"))
    url_columns = {"host": host, "path": path, "number": monotonically_increasing_id()}
    urls = materialize(page_urls.select("url").distinct().withColumns(url_columns))
    # Unmatched URLs form an extra fold, so their models are trained on all matched URLs.
    fold = (
        when(col("rule").isNull(), FOLDS)
        .otherwise(crc32(md5("url")) % FOLDS)
        .cast("int")
    )
    urls = materialize(
        urls.join(match_longest_rules(urls, rules), "number", "left").withColumn(
            "fold", fold
        )
    )

    scored = materialize(urls.join(_log_ratios(urls, order, min_context), "number"))
    intercept, slope = _fit_calibration(scored.dropna(subset="rule"))
    probability = 1 / (1 + exp(-intercept - slope * col("log_ratio")))
    verdict = coalesce(
        "ruling", when(probability > threshold, "block").otherwise("allow")
    )
    return lookup_join(page_urls, scored, ["url"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _build_rule_table(
    spark: SparkSession, rules: Mapping[str, str] | DataFrame
) -> DataFrame:
    if isinstance(rules, Mapping):
        columns = [
            pa.array(column, pa.string())
            for column in (list(rules), list(rules.values()))
        ]
        rules = spark.createDataFrame(pa.table(columns, ["rule", "verdict"]))
    if not rules.filter(~col("verdict").isin(*VERDICTS).eqNullSafe(True)).isEmpty():
        raise ValueError(f"A rule's verdict must be one of {VERDICTS}")
    return materialize(
        rules.dropna(subset="rule")
        .groupBy("rule")
        .agg(F.max("verdict").alias("ruling"))
    )


def _log_ratios(urls: DataFrame, order: int, min_context: int) -> DataFrame:
    """Compute the mean log-likelihood ratio of each URL after lowercasing it and stripping its scheme."""
    normalized = regexp_replace(
        translate("url", string.ascii_uppercase, string.ascii_lowercase),
        "^[a-z]+://",
        "",
    )
    ngrams = urls.select(
        "number",
        "fold",
        "ruling",
        explode(markov.grams(normalized, order)).alias("gram"),
    )
    models = {
        f"{verdict}_{fold}": (verdict, fold)
        for verdict in VERDICTS
        for fold in range(FOLDS + 1)
    }
    aggs = (
        expr(f"count_if(ruling = '{label}' AND fold != {fold}) AS {name}")
        for name, (label, fold) in models.items()
    )
    counts = materialize(ngrams.groupBy("gram").agg(*aggs))
    log_probs = markov.log_probabilities(counts, list(models), order, min_context)

    by_fold = (
        F.round((col(f"block_{fold}") - col(f"allow_{fold}")) / _LOG_UNIT)
        for fold in range(FOLDS + 1)
    )
    differences = materialize(
        log_probs.select(
            "gram", array(*by_fold).cast("array<bigint>").alias("differences")
        )
    )
    by_url = (
        force_shuffle_join(ngrams.drop("ruling"))
        .join(differences, "gram")
        .groupBy("number")
    )
    return by_url.agg(
        (F.sum(get("differences", "fold")) * _LOG_UNIT / count("*")).alias("log_ratio")
    )


def _fit_calibration(labeled: DataFrame) -> tuple[float, float]:
    """Fit the intercept and slope that map a log ratio to the log-odds of being blocked.

    A fold containing all URLs of one verdict is excluded: it was scored without training data for that verdict,
    so its ratios are uninformative.
    """
    bins = labeled.groupBy("fold", F.round("log_ratio", _RATIO_DECIMALS))
    bins = sorted(
        bins.agg(
            *(count_if(col("ruling") == name).alias(name) for name in VERDICTS)
        ).collect()
    )
    folds_by_verdict = [
        {row.fold for row in bins if row[verdict]} for verdict in VERDICTS
    ]
    histogram = [
        row[1:] for row in bins if all(folds - {row.fold} for folds in folds_by_verdict)
    ]
    ratios, allowed, blocked = np.array(_PRIOR_HISTOGRAM + histogram, float).T
    features = np.column_stack((np.ones(len(ratios)), ratios))
    return tuple(
        fit_logistic(features, blocked, allowed, np.zeros(2), penalty=0.01)
        .round(9)
        .tolist()
    )
