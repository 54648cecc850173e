"""End-to-end tests of training and scoring jobs, checking output files and holdout AUC."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.models.objective import QUICK_PARAMS
from creditloom.models.prediction import load_model
from creditloom.operators.splits import with_folds
from creditloom.plans.model_selection import cross_validate
from creditloom.plans.scoring import (
    ScoringSettings,
    read_output,
    score_split_files,
    train_from_tables,
    score_wide_files,
)
from creditloom.queries import trials
from creditloom.queries.shared import (
    build_features_with_labels,
    load_labels,
    build_training_set,
)
from creditloom.sources.tables import load_tables
from tests import brute_force
from tests.comparison import rows
from tests.samples import FIVE_USER_WIDE_LINES, read_lines, write_files

TINY_SETTINGS = ScoringSettings(
    boosting=replace(QUICK_PARAMS, rounds=2, min_child_weight=0), single_file=True
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def labelled(spark, folder):
    return build_features_with_labels(spark, folder).dropna(subset="label").toPandas()


@pytest.fixture(scope="module", autouse=True)
def search(spark, data_root, tmp_path_factory):
    """Run the slow hyperparameter search in the background, since each test leaves cores idle."""
    output_dir = tmp_path_factory.mktemp("search")
    args = spark.newSession(), str(data_root / "sf0.1"), str(output_dir)
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(
            lambda: trials.boosting_parameter_search(*args).toPandas()
        ), output_dir


def assert_auc_matches_per_model(
    scores: pd.DataFrame, model_cols: list[str], auc_col: str
) -> None:
    assert scores.probability.between(0, 1, inclusive="neither").all()
    for _, model_scores in scores.groupby(model_cols):
        np.testing.assert_allclose(
            model_scores[auc_col],
            brute_force.auc(model_scores.label, model_scores.probability),
        )


def test_holdout_auc_exceeds_threshold(spark, data_root):
    large_dir = str(data_root / "sf0.1")
    settings = ScoringSettings(boosting=QUICK_PARAMS)
    run = train_from_tables(
        load_tables(spark, large_dir), load_labels(spark, large_dir), settings
    )
    scores = run.scores().toPandas()
    val = scores[scores.dataset == "val"]
    assert (
        scores.userid.is_unique
        and (scores.label.isna() == (scores.dataset == "test")).all()
    )
    assert len(val) == math.ceil(scores.label.count() / 20)
    assert brute_force.auc(val.label, val.probability) > 0.75


def test_job_publishes_scores_curve_and_settings_and_keeps_result_after_failed_rerun(
    spark, split_dir, tmp_path
):
    scores_df = score_split_files(spark, str(split_dir), str(tmp_path), TINY_SETTINGS)
    unlabelled_rows = rows(
        scores_df.where("dataset = 'test'").select("userid", "probability")
    )
    expected = [
        "userid,probability",
        *(f"{user},{score}" for user, score in unlabelled_rows),
    ]
    assert (
        read_lines(tmp_path / "scoring" / "result") == expected and len(expected) == 3
    )

    curve_df = read_output(spark, str(tmp_path), "evaluation").select(
        "round_no", "dataset"
    )
    assert rows(curve_df) == [(1, "train"), (1, "val"), (2, "train"), (2, "val")]
    metadata = json.loads((tmp_path / "scoring" / "model" / "model.json").read_text())
    assert metadata["settings"]["boosting"]["rounds"] == 2
    assert metadata["levels"]["sex"] == [0, 1, 2]

    # Inject a malformed timestamp into a column that no feature uses.
    write_files(split_dir / "test", {"browse_history_test.txt": "11,noon,3,3\n"})
    with pytest.raises(Exception, match="Malformed record"):
        score_split_files(spark, str(split_dir), str(tmp_path), TINY_SETTINGS)
    assert read_lines(tmp_path / "scoring" / "result") == expected


def test_wide_file_scores_are_independent_of_line_order(spark, tmp_path):
    def score_lines(name: str, lines: list[str]) -> list[tuple]:
        files = {
            "a": "\n".join(lines[:2]),
            "b": "\n".join(lines[2:]),
            "labels": "10,0\n2,1\n1,0",
        }
        run_dir = write_files(tmp_path / name, files)
        wide_paths = [str(run_dir / "a"), str(run_dir / "b")]
        return rows(
            score_wide_files(
                spark, wide_paths, str(run_dir / "labels"), str(run_dir), TINY_SETTINGS
            )
        )

    scores = score_lines("forward", FIVE_USER_WIDE_LINES)
    assert [row[:2] for row in scores] == [
        (1, 0),
        (2, 1),
        (10, 0),
        (11, None),
        (12, None),
    ]
    assert score_lines("backward", FIVE_USER_WIDE_LINES[::-1]) == scores
    with pytest.raises(Exception, match="Malformed record"):
        score_lines("too-long", [f"{line},0" for line in FIVE_USER_WIDE_LINES])


def test_plain_trees_training_auc_exceeds_threshold(spark, folder):
    scores = trials.train_plain_boosted_trees(spark, folder).toPandas()
    assert scores.probability.between(0, 1, inclusive="neither").all()
    assert brute_force.auc(scores.label, scores.probability) > 0.75


def test_plain_trees_auc_improves_over_rounds(spark, folder):
    curve = (
        trials.plain_training_curve(spark, folder).toPandas().sort_values("round_no")
    )
    train, val = (curve[curve.dataset == name] for name in ("train", "val"))
    assert train.round_no.tolist() == val.round_no.tolist() == list(range(1, 11))
    assert train.auc.iloc[-1] > train.auc.iloc[0] and val.auc.iloc[-1] > 0.7


def test_cross_validation(spark, folder, labelled):
    scores = trials.cross_validated_scores(spark, folder).toPandas()
    assert sorted(scores.userid) == sorted(labelled.userid)
    assert_auc_matches_per_model(scores, ["fold"], "fold_auc")
    assert scores.fold_auc.mean() > 0.7


def test_out_of_fold_predictions_have_no_label_leakage(spark, dirty_dir):
    features = build_training_set(spark, dirty_dir)
    params = TINY_SETTINGS.boosting
    flipped_df = with_folds(features.table.dropna(subset="label"), folds=2).withColumn(
        "label", F.expr("if(fold = 1, 1 - label, label)")
    )
    before_df, after_df = (
        cross_validate(replace(features, table=df), params, folds=2).drop(
            "label", "fold_auc"
        )
        for df in (features.table, flipped_df.drop("fold"))
    )
    assert rows(before_df.where("fold = 1")) == rows(after_df.where("fold = 1"))
    assert rows(before_df.where("fold = 2")) != rows(after_df.where("fold = 2"))


def test_feature_sets_are_compared_on_same_holdout(spark, folder, labelled):
    scores = trials.feature_set_comparison(spark, folder).toPandas()
    assert scores.userid.value_counts().tolist() == [4] * math.ceil(len(labelled) / 20)
    assert_auc_matches_per_model(scores, ["feature_set"], "val_auc")
    assert scores.val_auc.min() > 0.65


def test_parameter_search_evaluates_all_candidates_and_saves_best_model(
    spark, data_root, search
):
    future, output_dir = search
    large_dir = str(data_root / "sf0.1")
    param_names = ["max_depth", "l2_penalty"]
    scores = future.result()
    labelled_count = (
        build_features_with_labels(spark, large_dir).dropna(subset="label").count()
    )
    assert scores.userid.value_counts().tolist() == [4] * math.ceil(labelled_count / 20)
    assert scores.val_auc.min() > 0.75
    assert_auc_matches_per_model(scores, param_names, "val_auc")

    ranked = scores.sort_values(
        ["val_auc", *param_names], ascending=[False, True, False]
    )
    best_params = ranked[param_names].iloc[0]
    assert (scores.is_best == (scores[param_names] == best_params).all(axis=1)).all()
    _, metadata = load_model(spark, str(output_dir / "model"))
    assert [
        metadata["settings"]["boosting"][name] for name in param_names
    ] == best_params.tolist()
