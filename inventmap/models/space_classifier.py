"""Classify patents as space or aviation from their assignees and non-aerospace CPC codes."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    struct,
    transform,
    trim,
    upper,
    when,
)

from inventmap import settings
from inventmap.functions import codes
from inventmap.operators import publications
from inventmap.operators.joins import drop_null_keys
from inventmap.settings import YearRange

HASHED_FEATURES = 1 << 16


def labelled_examples(raw_publications: DataFrame, years: YearRange) -> DataFrame:
    """Return the current aerospace grants with their ``is_space`` label and feature ``tokens``."""
    cpc_codes = col("cpc.code")
    other_codes = F.filter(
        cpc_codes, lambda code: ~upper(code).contains(settings.AEROSPACE_PREFIX)
    )
    tokens = concat(
        _prefix_tokens(
            "owner",
            transform("assignee_harmonized.name", lambda name: upper(trim(name))),
        ),
        _prefix_tokens(
            "subclass",
            codes.distinct_prefixes(
                transform(other_codes, lambda code: upper(trim(code))), 4
            ),
        ),
    )
    example = struct(
        publications.grant_year().alias("grant_year"),
        codes.is_space(cpc_codes).alias("is_space"),
        tokens.alias("tokens"),
    )
    # Any version can supersede an example, so deduplicate over all versions but shuffle only the examples' payloads.
    versions = raw_publications.select(
        "publication_number",
        "loaded_at",
        when(publications.is_aerospace_grant(years), example).alias("example"),
    )
    return drop_null_keys(publications.current_versions(versions), "example").select(
        "publication_number", "example.*"
    )


def _prefix_tokens(prefix: str, values: Column) -> Column:
    return coalesce(
        transform(
            array_compact(values), lambda value: concat(lit(f"{prefix}:"), value)
        ),
        array(),
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on hashed tokens, with a standard normal prior on every coefficient."""
    # Add one empty example per label to keep the intercept finite when a label is missing or the input is empty.
    pseudo_examples = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "array() AS tokens", "id AS label"
    )
    training_data = examples.select(
        "tokens", col("is_space").cast("long").alias("label")
    ).unionByName(pseudo_examples)
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    regression = LogisticRegression(
        regParam=1 / training_data.count(), standardization=False, maxIter=50, tol=1e-4
    )
    return PipelineModel(
        [hashing_tf, regression.fit(hashing_tf.transform(training_data))]
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the examples with ``space_score``, the predicted probability of being a space patent."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *examples.drop("tokens").columns, probability.alias("space_score")
    )


def quality(scores: DataFrame) -> DataFrame:
    """Return one row with the patent count per label and the ROC AUC, which is null unless both labels occur."""
    counts = scores.agg(
        count_if("is_space").alias("space"),
        count_if(~col("is_space")).alias("aviation"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="space_score")
    labelled = scores.withColumn("label", col("is_space").cast("double"))
    auc = evaluator.evaluate(labelled) if all(counts.first()) else None
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))
