"""Prediction, saving and loading for all model types."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import sigmoid
from creditloom.models.logistic import LogisticModel
from creditloom.models.plain_trees import MLlibTreeModel
from creditloom.models.trees import TreeEnsemble
from creditloom.schemas import KEY
from creditloom.storage.folders import publish, read_json, write_json

Model = TreeEnsemble | MLlibTreeModel | LogisticModel

DECISION_THRESHOLD = 0.5

_MODEL_CLASSES = {
    cls.kind: cls for cls in (TreeEnsemble, MLlibTreeModel, LogisticModel)
}


def with_scores(model: Model, df: DataFrame) -> DataFrame:
    """Add the log-odds ``margin`` and the ``probability`` of an overdue loan."""
    return model.with_margin(df).withColumn("probability", sigmoid(F.col("margin")))


def predict_probability(
    model: Model, df: DataFrame, key: str = KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the ``keep`` columns and the ``probability`` of label 1."""
    return with_scores(model, df).select(key, *keep, "probability")


def with_prediction(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Add ``prediction``: 1 where ``probability`` exceeds the threshold, else 0."""
    return scores_df.withColumn(
        "prediction", (F.col("probability") > threshold).cast("int")
    )


def predict_class(
    model: Model, df: DataFrame, key: str = KEY, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the output of :func:`predict_probability` with the 0/1 ``prediction`` added."""
    return with_prediction(predict_probability(model, df, key, keep))


def save_model(spark: SparkSession, model: Model, folder: str, **details: Any) -> None:
    """Publish a model with its feature order and JSON ``details``, such as levels and settings."""
    with publish(spark, folder) as staging_folder:
        model.write(spark, staging_folder)
        metadata = {"kind": model.kind, "inputs": model.features, **details}
        write_json(spark, f"{staging_folder}/model.json", metadata)


def load_model(spark: SparkSession, folder: str) -> tuple[Model, dict[str, Any]]:
    """Load a model saved by :func:`save_model`, along with its metadata, including ``details``."""
    metadata = read_json(spark, f"{folder}/model.json")
    return _MODEL_CLASSES[metadata["kind"]].read(spark, folder, metadata), metadata
