"""Patent-level models."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inventmap.models import space_classifier as classifier
from inventmap.runtime import materialize
from inventmap.settings import ALL_YEARS, YearRange
from inventmap.sources.tables import read_table
from inventmap.sources.warehouse import Warehouse

SPACE_MODEL = "space_model"
SPACE_MODEL_QUALITY = "space_model_quality"


def space_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    years: YearRange = ALL_YEARS,
    last_training_year: int = 2019,
) -> DataFrame:
    """Train a space vs. aviation patent classifier without aerospace codes as features, and score the later years.

    Scoring uses the reloaded published model. Its evaluation metrics are published alongside it.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = materialize(
        classifier.labelled_examples(read_table(spark, data_dir, "publications"), years)
    )
    is_training = col("grant_year") <= last_training_year
    model_path = warehouse.write_folder(
        SPACE_MODEL, classifier.train(examples.filter(is_training)).save
    )
    scores = classifier.score(
        PipelineModel.load(model_path), examples.filter(~is_training)
    )
    warehouse.write(SPACE_MODEL_QUALITY, classifier.quality(scores))
    return scores


JOBS = (space_classifier,)
