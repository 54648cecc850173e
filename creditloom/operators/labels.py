"""Join applicants to their labels, always by key and never by row position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.operators.rollups import rollup_max
from creditloom.schemas import KEY

# Training weight of an overdue loan, relative to a weight of 1 for a repaid loan.
POSITIVE_WEIGHT = 0.1


def deduplicate_labels(labels: DataFrame, key: str = KEY) -> DataFrame:
    """Return one ``label`` per user. Only 0 and 1 are valid; conflicts resolve to 1 (overdue)."""
    return rollup_max(labels.filter("label IN (0, 1)"), key, ["label"])


def with_labels(features: DataFrame, labels: DataFrame, key: str = KEY) -> DataFrame:
    """Add each applicant's ``label``, which is null for unlabelled applicants."""
    return features.join(_prepare_labels_for_join(labels, key), key, "left")


def split_by_label_status(
    features: DataFrame, labels: DataFrame, key: str = KEY
) -> tuple[DataFrame, DataFrame]:
    """Split applicants into a labelled DataFrame, including ``label``, and an unlabelled one."""
    valid_labels = _prepare_labels_for_join(labels, key)
    return features.join(valid_labels, key), features.join(
        valid_labels, key, "left_anti"
    )


def has_both_classes(df: DataFrame) -> bool:
    """Return whether ``df`` contains both overdue and repaid loans."""
    return bool(df.selectExpr("any(label = 0) AND any(label = 1)").first()[0])


def with_label_status(df: DataFrame) -> DataFrame:
    """Add ``dataset``, which is ``labelled`` or ``unlabelled``."""
    return df.withColumn(
        "dataset", F.expr("if(label IS NULL, 'unlabelled', 'labelled')")
    )


def with_class_weights(
    df: DataFrame, label: str = "label", positive: float = POSITIVE_WEIGHT
) -> DataFrame:
    """Add ``weight``: ``positive`` for label 1, 1 for label 0 and null for unlabelled rows.

    Weights below 1 preserve the ranking of scores but make them underestimate the true risk.
    """
    label_col = F.col(label)
    return df.withColumn(
        "weight", F.when(label_col == 1, float(positive)).when(label_col == 0, 1.0)
    )


def _prepare_labels_for_join(labels: DataFrame, key: str) -> DataFrame:
    # Label rows are so narrow that, without the hint, Spark would collect over a million of them
    # for a broadcast join.
    return deduplicate_labels(labels, key).hint("shuffle_hash")
