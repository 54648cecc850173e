"""Train a model on the labelled applicants and score all applicants.

A job atomically publishes one folder, ``scoring``, containing:

``result``      ``userid,probability`` of the unlabelled applicants, with a header
``scores``      label, dataset and probability of all applicants
``model``       the model with its input order, levels and settings
``holdout``     the validation users
``evaluation``  train and validation AUC per boosting round, or the logistic classification report
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom.models.boosting import BoostingRun, run_boosting
from creditloom.models.calibration import Calibration
from creditloom.models.curves import learning_curve
from creditloom.models.logistic import LogisticModel
from creditloom.models.objective import BoostingParams
from creditloom.models.prediction import (
    Model,
    load_model,
    predict_class,
    predict_probability,
    save_model,
    with_scores,
)
from creditloom.models.trainers import MODEL_KINDS, ModelKind, train
from creditloom.operators.labels import has_both_classes
from creditloom.operators.rollups import deduplicate_by_max_row
from creditloom.operators.score_reports import classification_report
from creditloom.operators.splits import HOLDOUT_FRACTION, with_train_val_test_split
from creditloom.plans.features import (
    DEFAULT_FEATURE_OPTIONS,
    ZERO_FILLED_OPTIONS,
    FeatureOptions,
    FeatureSet,
    build_applicant_features,
    build_features_from_summary,
)
from creditloom.schemas import KEY, OVERDUE, WIDE_TABLE
from creditloom.session import run_concurrent_jobs
from creditloom.sources.result_files import read_wide, write_scores
from creditloom.sources.split_files import read_split_files
from creditloom.sources.tables import Tables, save_table
from creditloom.sources.text_records import Paths, read_table
from creditloom.storage.folders import publish
from creditloom.storage.scratch import scratch_scope

log = logging.getLogger(__name__)

_SINGLE_CLASS_MESSAGE = (
    "The training rows lack a class, so the model cannot rank. Do the keys match?"
)


@dataclass(frozen=True)
class ScoringSettings:
    """Scoring job configuration, excluding feature options. The defaults are for production.

    By default, the per-round AUC is measured during training and is accurate to within 0.001.
    ``exact_curve`` re-evaluates the trees after training instead, which shuffles one margin per
    user every ``curve_stride`` rounds.
    """

    model: ModelKind = "trees"
    boosting: BoostingParams = field(default_factory=BoostingParams)
    logistic_c: float = 1.0
    holdout_fraction: float = HOLDOUT_FRACTION
    holdout_seed: int = 0
    exact_holdout: bool = True
    exact_curve: bool = False
    curve_stride: int = 1
    single_file: bool = False
    journal_dir: str | None = None

    def __post_init__(self) -> None:
        if self.model not in MODEL_KINDS:
            raise ValueError(f"model must be one of {MODEL_KINDS}, not {self.model!r}")


PRODUCTION_SETTINGS = ScoringSettings()


def train_model(
    train_df: DataFrame, features: FeatureSet, settings: ScoringSettings
) -> Model:
    """Fit the model type specified in ``settings`` on a labelled subset of ``features``."""
    if not has_both_classes(train_df):
        log.warning(_SINGLE_CLASS_MESSAGE)
    inputs = (
        features.tree_inputs if settings.model == "trees" else features.filled_inputs
    )
    return train(
        settings.model,
        train_df,
        inputs,
        settings.boosting,
        settings.logistic_c,
        settings.journal_dir,
    )


def save_trained_model(
    model: Model,
    features: FeatureSet,
    settings: ScoringSettings,
    path: str,
    **metadata: object,
) -> None:
    """Publish a model with the metadata needed to reproduce its training or score with it later."""
    save_model(
        features.table.sparkSession,
        model,
        path,
        feature_options=asdict(features.options),
        levels=features.levels,
        settings=asdict(settings),
        **metadata,
    )


def assign_holdout(features: FeatureSet, settings: ScoringSettings) -> FeatureSet:
    """Assign labelled applicants to ``train`` or ``val``, and unlabelled ones to ``test``."""
    fraction = settings.holdout_fraction
    seed = settings.holdout_seed
    table = with_train_val_test_split(
        features.table, KEY, fraction, seed, settings.exact_holdout
    )
    return replace(features, table=table)


@dataclass(frozen=True)
class ScoringRun:
    """A model trained on the ``train`` split of a feature set."""

    features: FeatureSet
    settings: ScoringSettings
    model: Model
    boosting: BoostingRun | None = None

    @classmethod
    def train(cls, features: FeatureSet, settings: ScoringSettings) -> Self:
        """Assign the holdout and fit the model on the remaining labelled applicants."""
        return cls.fit(assign_holdout(features, settings), settings)

    @classmethod
    def fit(cls, features: FeatureSet, settings: ScoringSettings) -> Self:
        """Fit the model on features that already have a ``dataset`` column."""
        table = features.table
        if settings.model != "trees":
            model = train_model(table.filter("dataset = 'train'"), features, settings)
            return cls(features, settings, model)
        is_val = F.col("dataset") == "val"
        journal_dir = settings.journal_dir
        run = run_boosting(
            table, features.tree_inputs, settings.boosting, is_val, journal_dir
        )
        if run.rounds[0].ranking.train.auc is None:
            log.warning(_SINGLE_CLASS_MESSAGE)
        return cls(features, settings, run.model(), run)

    def scores(self) -> DataFrame:
        """Return ``userid``, ``label``, ``dataset`` and ``probability`` for every applicant."""
        return predict_probability(
            self.model, self.features.table, keep=["label", "dataset"]
        )

    def evaluation(self) -> DataFrame:
        """Return the train and validation AUC per boosting round.

        For a logistic model, return the classification report on the validation set instead.
        """
        table = self.features.table
        if isinstance(self.model, LogisticModel):
            predictions = predict_class(
                self.model, table.filter("dataset = 'val'"), keep=["label"]
            )
            return classification_report(predictions, "label", "prediction")
        if self.boosting and not self.settings.exact_curve:
            return self.boosting.curve(table.sparkSession)
        return learning_curve(
            self.model, table, ["dataset"], self.settings.curve_stride
        )

    def write(self, folder: str) -> None:
        """Write all outputs of the run into ``folder``."""

        def write_scores_and_result() -> None:
            unlabelled = save_table(self.scores(), f"{folder}/scores").filter(
                "dataset = 'test'"
            )
            write_scores(unlabelled, f"{folder}/result", self.settings.single_file)

        def write_evaluation() -> None:
            self.evaluation().write.parquet(f"{folder}/evaluation")

        def write_model_and_holdout() -> None:
            save_trained_model(
                self.model, self.features, self.settings, f"{folder}/model"
            )
            holdout_keys = self.features.table.filter("dataset = 'val'").select(KEY)
            holdout_keys.write.parquet(f"{folder}/holdout")

        run_concurrent_jobs(
            self.features.table.sparkSession,
            lambda job: job(),
            [write_scores_and_result, write_evaluation, write_model_and_holdout],
        )

    def publish(self, output_dir: str) -> DataFrame:
        """Publish the run as ``scoring`` in ``output_dir`` and return its saved scores."""
        spark = self.features.table.sparkSession
        with publish(spark, f"{output_dir}/scoring") as staging_dir:
            self.write(staging_dir)
        return read_output(spark, output_dir, "scores")


def read_output(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the ``scores``, ``holdout`` or ``evaluation`` output published in ``output_dir``."""
    return spark.read.parquet(f"{output_dir}/scoring/{name}")


def train_from_tables(
    tables: Tables,
    labels: DataFrame,
    settings: ScoringSettings = PRODUCTION_SETTINGS,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
) -> ScoringRun:
    """Train on features built from the raw tables."""
    return ScoringRun.train(FeatureSet.from_tables(tables, options, labels), settings)


def train_from_wide_table(
    wide_df: DataFrame,
    labels: DataFrame,
    settings: ScoringSettings = PRODUCTION_SETTINGS,
) -> ScoringRun:
    """Train on features built from a wide table, deduplicated to each user's greatest row."""
    summary = deduplicate_by_max_row(wide_df, KEY, WIDE_TABLE.names[1:])
    features = build_features_from_summary(summary, ZERO_FILLED_OPTIONS)
    return ScoringRun.train(
        FeatureSet.prepare(features, ZERO_FILLED_OPTIONS, labels), settings
    )


@scratch_scope()
def score_split_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ScoringSettings = PRODUCTION_SETTINGS,
    options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """Run the end-to-end job on raw train and test files, failing on any malformed record."""
    tables = read_split_files(spark, input_dir, [*options.tables, "overdue"], schemas)
    return train_from_tables(tables, tables["overdue"], settings, options).publish(
        output_dir
    )


@scratch_scope()
def score_wide_files(
    spark: SparkSession,
    wide_paths: Paths,
    label_paths: Paths,
    output_dir: str,
    settings: ScoringSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Run the end-to-end job on wide files and a label file, failing on any malformed line."""
    wide_df = read_wide(spark, wide_paths)
    labels = read_table(spark, label_paths, OVERDUE)
    return train_from_wide_table(wide_df, labels, settings).publish(output_dir)


def score_with_saved_model(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str,
    single_file: bool = False,
) -> None:
    """Score all applicants in raw train and test files with a saved model and write ``result``.

    If a calibration was saved with the model, it is applied to the probabilities.
    """
    model, metadata = load_model(spark, model_dir)
    options = FeatureOptions(**metadata.get("feature_options", {}))
    features = build_applicant_features(
        read_split_files(spark, input_dir, options.tables), options
    )
    scores = with_scores(model, features)
    if calibration := metadata.get("calibration"):
        scores = scores.withColumn(
            "probability", Calibration(**calibration).probability()
        )
    write_scores(scores, f"{output_dir}/result", single_file)
