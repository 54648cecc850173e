"""Compare boosted-tree models by their AUC on held-out applicants.

The models in a comparison are trained concurrently, each by its own sequence of Spark jobs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.models.boosting import run_boosting_on_binned, train_regularized_gbt
from creditloom.models.histograms import BinnedRows
from creditloom.models.objective import BoostingParams
from creditloom.models.prediction import predict_probability
from creditloom.operators.auc import roc_auc
from creditloom.operators.frames import union_all
from creditloom.operators.labels import split_by_label_status
from creditloom.operators.splits import (
    build_holdout_condition,
    holdout_split,
    with_folds,
)
from creditloom.plans.features import (
    FeatureOptions,
    FeatureSet,
    add_bank_flows,
    build_features_from_summary,
    summarize_users,
)
from creditloom.plans.history import summarize_before_loan
from creditloom.plans.scoring import ScoringSettings, save_trained_model
from creditloom.schemas import KEY
from creditloom.session import run_concurrent_jobs
from creditloom.sources.tables import Tables
from creditloom.storage.scratch import materialize


def cross_validate(
    features: FeatureSet, params: BoostingParams, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Return each labelled applicant's out-of-fold ``probability`` and ``fold_auc``."""
    labelled = with_folds(features.table.dropna(subset="label"), KEY, folds, seed)

    def score_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        model = train_regularized_gbt(
            labelled.filter(~in_fold), features.tree_inputs, params
        )
        return predict_probability(
            model, labelled.filter(in_fold), keep=["label", "fold"]
        )

    fold_scores = run_concurrent_jobs(
        labelled.sparkSession, score_fold, range(1, folds + 1)
    )
    scores = materialize(union_all(fold_scores))
    return _join_aucs(
        scores, _compute_auc_per_model(scores, ["fold"], "fold_auc"), ["fold"]
    )


def search_parameters(
    features: FeatureSet,
    params: BoostingParams,
    depths: Sequence[int],
    l2_penalties: Sequence[float],
    model_dir: str,
) -> DataFrame:
    """Grid-search tree depth and L2 penalty on a single holdout and save the best model.

    Returns one row per candidate and validation user. The best model has the highest ``val_auc``;
    ties favour the simpler model: the lower depth, then the higher penalty.
    """
    spark = features.table.sparkSession
    param_cols = ["max_depth", "l2_penalty"]
    train_df, val_df = holdout_split(features.table.dropna(subset="label"))
    candidates = {
        (depth, penalty): replace(params, max_depth=depth, l2_penalty=penalty)
        for depth, penalty in product(depths, l2_penalties)
    }
    with BinnedRows.build(
        train_df, features.tree_inputs, params.max_bins
    ) as binned_rows:
        trained_models = run_concurrent_jobs(
            spark,
            lambda candidate: run_boosting_on_binned(binned_rows, candidate).model(),
            candidates.values(),
        )
    models = dict(zip(candidates, trained_models))

    scores = materialize(
        union_all(
            predict_probability(model, val_df, keep=["label"]).select(
                F.lit(depth).alias("max_depth"), F.lit(penalty).alias("l2_penalty"), "*"
            )
            for (depth, penalty), model in models.items()
        )
    )
    aucs = materialize(_compute_auc_per_model(scores, param_cols, "val_auc"))
    ranked = aucs.orderBy(
        F.desc_nulls_last("val_auc"), "max_depth", F.desc("l2_penalty")
    )
    best_depth, best_penalty = ranked.select(*param_cols).first() or (
        min(depths),
        max(l2_penalties),
    )
    settings = ScoringSettings(boosting=candidates[best_depth, best_penalty])
    save_trained_model(models[best_depth, best_penalty], features, settings, model_dir)
    is_best = (F.col("max_depth") == best_depth) & (F.col("l2_penalty") == best_penalty)
    return _join_aucs(scores, aucs, param_cols).withColumn("is_best", is_best)


def compare_feature_sets(
    tables: Tables,
    labels: DataFrame,
    variants: Mapping[str, FeatureOptions],
    params: BoostingParams,
) -> DataFrame:
    """Train one model per named feature variant, on the same users and holdout.

    Returns one row per ``feature_set`` and validation user, with that set's ``val_auc``.
    """
    summary = materialize(summarize_users(tables))
    labelled = materialize(split_by_label_status(summary.select(KEY), labels)[0])
    is_holdout = build_holdout_condition(labelled)

    def score_variant(name: str) -> DataFrame:
        options = variants[name]
        variant_summary = (
            summarize_before_loan(tables) if options.point_in_time else summary
        )
        features_df = build_features_from_summary(
            add_bank_flows(variant_summary, tables, options), options
        )
        features = FeatureSet.prepare(features_df, options, labelled)
        labelled_features = features.table.dropna(subset="label")
        model = train_regularized_gbt(
            labelled_features.filter(~is_holdout), features.tree_inputs, params
        )
        val_scores = predict_probability(
            model, labelled_features.filter(is_holdout), keep=["label"]
        )
        return val_scores.select(F.lit(name).alias("feature_set"), "*")

    scores = materialize(
        union_all(run_concurrent_jobs(labels.sparkSession, score_variant, variants))
    )
    return _join_aucs(
        scores,
        _compute_auc_per_model(scores, ["feature_set"], "val_auc"),
        ["feature_set"],
    )


def _compute_auc_per_model(
    scores: DataFrame, model_keys: list[str], auc_col: str
) -> DataFrame:
    return roc_auc(scores, "label", "probability", model_keys).select(
        *model_keys, F.col("auc").alias(auc_col)
    )


def _join_aucs(scores: DataFrame, aucs: DataFrame, model_keys: list[str]) -> DataFrame:
    # The AUC table is safe to broadcast: it has one row per model.
    return scores.join(F.broadcast(aucs), model_keys).select(
        *scores.columns, aucs.columns[-1]
    )
