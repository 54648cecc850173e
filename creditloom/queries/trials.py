"""Training queries with fewer boosting rounds, for quick experiments and small datasets.

With a few thousand applicants, production regularization allows very few splits, and a thousand
rounds bring no benefit. Each query uses fixed parameters that never depend on the input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.objective import QUICK_PARAMS
from creditloom.queries import training

# MLlib's first tree already fits the base rate in full, so it needs fewer rounds.
QUICK_10_ROUND_PARAMS = replace(QUICK_PARAMS, rounds=10)

# Enough rounds to fairly evaluate a model with strong L2 regularization.
QUICK_100_ROUND_PARAMS = replace(QUICK_PARAMS, rounds=100, l2_penalty=1.0)


def train_plain_boosted_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, save and apply an MLlib model with 10 trees of depth 4."""
    return training.train_plain_boosted_trees(
        spark, data_dir, output_dir, QUICK_10_ROUND_PARAMS
    )


def plain_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return AUC and log loss per round for an MLlib model with 10 trees of depth 4."""
    return training.plain_training_curve(spark, data_dir, QUICK_10_ROUND_PARAMS)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation with 20 trees of depth 4."""
    return training.cross_validated_scores(spark, data_dir, QUICK_PARAMS)


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feature sets using 20 trees of depth 4 each."""
    return training.feature_set_comparison(spark, data_dir, QUICK_PARAMS)


def boosting_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree depth and L2 penalty with 100 trees per candidate."""
    return training.boosting_parameter_search(
        spark, data_dir, output_dir, QUICK_100_ROUND_PARAMS
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a model with 100 trees of depth 4 on the most recent loans."""
    return training.out_of_time_validation(
        spark, data_dir, output_dir, QUICK_100_ROUND_PARAMS
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a challenger with 100 trees of depth 4 and evaluate it against the production model."""
    return training.retrain_and_promote(
        spark, data_dir, output_dir, QUICK_100_ROUND_PARAMS
    )
