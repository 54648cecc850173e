"""Queries that split applicants into training, validation and scoring sets."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.labels import (
    split_by_label_status,
    with_class_weights,
    deduplicate_labels,
    with_label_status,
    with_labels,
)
from creditloom.operators.splits import with_train_val_test_split, with_position_split
from creditloom.plans.features import get_applicant_keys
from creditloom.queries.shared import APPLICANTS_SQL, LABELS_SQL, load_labels
from creditloom.schemas import KEY
from creditloom.sources.tables import load_tables
from creditloom.storage.scratch import materialize


def attach_labels_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's label, class weight and label status (labelled or unlabelled)."""
    applicants = get_applicant_keys(load_tables(spark, data_dir))
    return with_class_weights(
        with_label_status(with_labels(applicants, load_labels(spark, data_dir)))
    )


ATTACH_LABELS_AND_WEIGHTS_SQL = f"""
    SELECT userid, label, if(label IS NULL, 'unlabelled', 'labelled') AS dataset,
           (CASE label WHEN 1 THEN 0.1 WHEN 0 THEN 1 END)::DOUBLE AS weight
    FROM ({APPLICANTS_SQL}) LEFT JOIN ({LABELS_SQL}) USING (userid)
"""


def positional_split(
    spark: SparkSession, data_dir: str, n: int | None = None
) -> DataFrame:
    """Assign the first ``n`` applicants in key order to the training set and the rest to test.

    ``n`` defaults to the number of deduplicated labels.
    """
    if n is None:
        n = deduplicate_labels(load_labels(spark, data_dir)).count()
    return with_position_split(get_applicant_keys(load_tables(spark, data_dir)), KEY, n)


POSITIONAL_SPLIT_SQL = f"""
    SELECT *, if(row_no <= (SELECT count(*) FROM ({LABELS_SQL})), 'train', 'test') AS dataset
    FROM (SELECT userid, row_number() OVER (ORDER BY userid) AS row_no FROM ({APPLICANTS_SQL}))
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a seeded validation holdout of exactly 5% of the labelled applicants, rounded up."""
    return with_train_val_test_split(
        materialize(_load_labelled_applicants(spark, data_dir))
    )


def holdout_split_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 5%, keeping assignments stable when applicants are added or removed."""
    return with_train_val_test_split(
        _load_labelled_applicants(spark, data_dir), exact=False
    )


def _load_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    applicants = get_applicant_keys(load_tables(spark, data_dir))
    labelled, _ = split_by_label_status(applicants, load_labels(spark, data_dir))
    return labelled
