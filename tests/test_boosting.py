"""Tests for the tree trainers, checked against brute-force search on small datasets."""

import json
import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.models import (
    batches,
    boosting,
    exact_splits,
    histograms,
    monitoring,
    stumps,
)
from creditloom.models.boosting import (
    sample_features,
    run_boosting,
    train_regularized_gbt,
)
from creditloom.models.exact_splits import SplitSearch
from creditloom.models.objective import BoostingParams, Objective
from creditloom.models.plain_trees import train_gbt
from creditloom.models.prediction import load_model, predict_probability, save_model
from creditloom.models.stumps import StumpParams, boost_stumps, train_stumps
from creditloom.models.trees import TreeEnsemble, make_leaf_row, make_split_row
from creditloom.settings import CHECKPOINT_ROUNDS
from creditloom.storage import scratch
from tests import brute_force
from tests.comparison import rows
from tests.samples import TRAINING_FEATURES, make_df, pandas_to_spark, training_rows

SMALL_PARAMS = BoostingParams(
    rounds=12,
    max_depth=3,
    feature_fraction=0.5,
    positive_weight=0.5,
    min_child_weight=2.01,
    l2_penalty=1,
    max_bins=254,
)


@pytest.fixture(scope="module")
def sample():
    return training_rows(250)


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_regularized_gbt(
        pandas_to_spark(spark, sample), TRAINING_FEATURES, SMALL_PARAMS
    )


def test_stump_matches_hand_computed_values(spark):
    points = [(1, 1.0, 0), (2, 2.0, 0), (3, 3.0, 1), (4, 4.0, 1), (5, None, 1)]
    df = make_df(spark, points, "userid LONG, x DOUBLE, label INT")
    params = BoostingParams(
        rounds=1,
        max_depth=1,
        positive_weight=1,
        min_child_weight=0,
        split_penalty=0,
        l2_penalty=1,
    )
    stump = train_regularized_gbt(df, ["x"], params)
    assert tuple(stump.nodes.iloc[0]) == make_split_row(1, 1, "x", 3.0, False)
    assert stump.nodes.leaf_value[1:].tolist() == pytest.approx(
        [-0.066667, 0.085714], abs=1e-6
    )
    probabilities = [
        probability for _, probability in rows(predict_probability(stump, df))
    ]
    assert probabilities == pytest.approx([0.483340] * 2 + [0.521415] * 3, abs=1e-6)


def test_splits_and_leaf_values_match_brute_force(sample, model):
    weights = np.where(sample.label == 1, 0.5, 1)
    margins = np.zeros(len(sample))
    assert model.tree_numbers == list(range(1, 13)) and model.nodes.node_no.max() >= 8
    for tree_no, tree in model.nodes.groupby("tree_no"):
        p = brute_force.sigmoid(margins)
        g, h = weights * (p - sample.label.to_numpy()), weights * p * (1 - p)
        features = [
            TRAINING_FEATURES[index]
            for index in sample_features(8, SMALL_PARAMS, tree_no)
        ]
        masks = {
            node.node_no: mask
            for node, mask in brute_force.iter_node_masks(tree, sample)
        }
        scores = {
            node_no: g[mask].sum() ** 2 / (h[mask].sum() + 1)
            for node_no, mask in masks.items()
        }
        for node in tree.itertuples():
            mask, left = masks[node.node_no], 2 * node.node_no
            splits = brute_force.iter_candidate_splits(
                sample[mask], features, g[mask], h[mask], 1, 2.01
            )
            best_gain = max((gain for gain, *_ in splits), default=0)
            if node.is_leaf:
                assert node.leaf_value == pytest.approx(
                    -0.1 * g[mask].sum() / (h[mask].sum() + 1)
                )
                assert 2 * best_gain <= 0.2 or node.node_no >= 8
                margins = margins + mask * node.leaf_value
            else:
                gain = (scores[left] + scores[left + 1] - scores[node.node_no]) / 2
                assert (
                    node.feature in features
                    and 2 * gain > 0.2
                    and gain == pytest.approx(best_gain)
                )


def test_trees_do_not_depend_on_row_order_merging_or_checkpoints(
    spark, sample, model, many_partitions, monkeypatch
):
    monkeypatch.setattr(batches, "FAN_IN", 2)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_ROW", 5)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_TASK", 0)
    shuffled_df = pandas_to_spark(spark, sample).orderBy(F.rand(5))
    retrained = train_regularized_gbt(
        shuffled_df, TRAINING_FEATURES, replace(SMALL_PARAMS, rounds=3)
    )
    assert retrained.nodes.equals(model.nodes[model.nodes.tree_no <= 3])


def test_training_recovers_from_cache_eviction(spark, sample, model, monkeypatch):
    def unpersist_and_reduce(*args):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return batches.reduce_batches(*args)

    monkeypatch.setattr(histograms, "reduce_batches", unpersist_and_reduce)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_ROW", 0)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_TASK", 0)
    params = replace(SMALL_PARAMS, rounds=3)
    retrained = train_regularized_gbt(
        pandas_to_spark(spark, sample), TRAINING_FEATURES, params
    )
    assert retrained.nodes.equals(model.nodes[model.nodes.tree_no <= 3])


def test_interrupted_run_saves_metrics_and_resumes_from_journal(
    spark, sample, tmp_path, monkeypatch, configure
):
    run_args = (
        pandas_to_spark(spark, sample),
        TRAINING_FEATURES,
        SMALL_PARAMS,
        F.expr("userid % 5 = 0"),
    )
    expected = run_boosting(*run_args)
    original_grow = boosting._TreeBuilder.grow
    grow_calls = []

    def fail_once_on_eighth_tree(builder, root):
        grow_calls.append(builder._tree_no)
        if len(grow_calls) == 8:
            raise RuntimeError("stopped")
        return original_grow(builder, root)

    monkeypatch.setattr(boosting._TreeBuilder, "grow", fail_once_on_eighth_tree)
    configure(CHECKPOINT_ROUNDS.name, 5)
    with pytest.raises(RuntimeError, match="stopped"):
        run_boosting(*run_args, str(tmp_path))
    saved_rounds = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("trees/*.json"))
    ]
    assert len(saved_rounds) == 7
    for round_no, record in enumerate(saved_rounds, start=1):
        for is_val, users in sample.groupby(sample.userid % 5 == 0):
            margins = brute_force.margins(expected.model(round_no).nodes, users)
            metrics = record["val" if is_val else "train"]
            assert metrics["auc"] == pytest.approx(
                brute_force.auc(users.label, margins), abs=0.001
            )
            losses = np.logaddexp(0, margins) - users.label * margins
            assert metrics["log_loss"] == pytest.approx(losses.mean())
    assert run_boosting(*run_args, str(tmp_path)) == expected
    assert grow_calls == [*range(1, 9), *range(8, 13)]


def test_auc_resolves_distinct_margins_in_the_same_bin():
    margins = np.array([-9, 1, 1 + 1e-12, 1 + 1e-12, 9])
    roles = np.array([0, 0, 1, 0, 1], np.uint8)
    report = monitoring.evaluate_ranking(
        lambda aggregator: aggregator.count(margins, roles), -9, 9, 5
    )
    assert report.train.auc == 5.5 / 6 and report.val == (0, 0, None, None)


def test_ambiguous_auc_returns_only_the_ranges_to_refine():
    margins = np.array([-9, 1, 1 + 1e-6, 1 + 1e-6, 9])
    roles = np.array([0, 0, 1, 0, 1], np.uint8)
    payloads = []

    def simulate_remote_aggregation(aggregator):
        payloads.append(
            pickle.dumps(aggregator.conclude(aggregator.count(margins, roles)))
        )
        return pickle.loads(payloads[-1])

    assert (
        monitoring.evaluate_ranking(simulate_remote_aggregation, -9, 9, 5).train.auc
        == 5.5 / 6
    )
    assert len(payloads) == 2 and max(map(len, payloads)) < 1_000


def test_training_checkpoints_periodically_and_reads_only_sampled_features(
    spark, sample, model, configure, monkeypatch
):
    writes, feature_counts = [], []

    class SpyCachedTable(scratch.CachedTable):
        def __init__(self, blocks):
            writes.append(blocks)
            super().__init__(blocks)

    def record_feature_count(blocks, *args):
        feature_counts.append(blocks.columns[0].count("bins_"))
        return batches.reduce_batches(blocks, *args)

    configure(CHECKPOINT_ROUNDS.name, 5)
    monkeypatch.setattr(histograms, "CachedTable", SpyCachedTable)
    monkeypatch.setattr(histograms, "reduce_batches", record_feature_count)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_ROW", 0)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_TASK", 0)
    retrained = train_regularized_gbt(
        pandas_to_spark(spark, sample), TRAINING_FEATURES, SMALL_PARAMS
    )
    assert retrained.nodes.equals(model.nodes)
    assert len(writes) == 1 + 12 // 5 and set(feature_counts) == {4}


def test_splits_on_nulls_of_low_cardinality_feature_in_large_table(spark):
    df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "id AS userid",
        "if(id % 3 = 0, NULL, 1D) AS gappy",
        "double(id % 7) AS varied",
        "int(pmod(hash(id), 10) < if(id % 3 = 0, 6, 1)) AS label",
    )
    params = BoostingParams(rounds=1, max_depth=1, feature_fraction=1)
    stump = train_regularized_gbt(df, ["gappy", "varied"], params)
    assert tuple(stump.nodes.iloc[0]) == make_split_row(1, 1, "gappy", 1.0, True)


def test_plan_depth_is_bounded_with_frequent_margin_updates(
    spark, sample, model, monkeypatch
):
    plan_depths = []

    def record_plan_depth(blocks, *args):
        plan_depths.append(
            blocks._jdf.queryExecution().analyzed().toString().count("advance(")
        )
        return batches.reduce_batches(blocks, *args)

    monkeypatch.setattr(histograms, "reduce_batches", record_plan_depth)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_ROW", 0)
    monkeypatch.setattr(histograms, "_UPDATE_STEPS_PER_TASK", 0)
    df = pandas_to_spark(spark, sample).coalesce(1)
    nodes = train_regularized_gbt(
        df, TRAINING_FEATURES, replace(SMALL_PARAMS, rounds=15)
    ).nodes
    assert nodes[nodes.tree_no <= 12].equals(model.nodes)
    assert (max(plan_depths), plan_depths[-1]) == (12, 2)


def test_row_subsampling_varies_per_tree_and_is_deterministic(spark):
    df = pandas_to_spark(spark, training_rows(2_000))
    params = replace(SMALL_PARAMS, rounds=3, subsample=0.8)
    run = run_boosting(df, TRAINING_FEATURES, params)
    sample_sizes = [round_result.drawn_rows for round_result in run.rounds]
    assert len(set(sample_sizes)) > 1 and all(
        abs(size - 1_600) < 60 for size in sample_sizes
    )
    assert (
        run_boosting(df.orderBy(F.rand(1)).repartition(3), TRAINING_FEATURES, params)
        == run
    )


def test_each_tree_samples_a_fifth_of_the_features_rounded_down():
    subsets = {
        tuple(sample_features(49, BoostingParams(), tree_no))
        for tree_no in range(1, 21)
    }
    assert len(subsets) == 20 and {len(set(subset)) for subset in subsets} == {9}


@pytest.mark.parametrize("points", [[], [(1, None, 0), (2, None, 1), (3, 1.0, None)]])
def test_training_without_valid_splits_yields_constant_model(spark, points):
    df = make_df(spark, points, "userid LONG, x DOUBLE, label INT")
    constant_model = train_regularized_gbt(df, ["x"], replace(SMALL_PARAMS, rounds=2))
    assert constant_model.nodes.is_leaf.all()
    assert (
        len(
            {
                probability
                for _, probability in rows(predict_probability(constant_model, df))
            }
        )
        <= 1
    )
    (stump,) = boost_stumps(df, ["x"], StumpParams(rounds=1))
    assert (stump.feature, stump.left_value, stump.right_value) == (None, 0, 0)


@pytest.mark.parametrize(
    ("nodes", "complaint"),
    [
        (
            [make_split_row(1, 1, "x", 0.0, True), make_leaf_row(1, 2, 1.0)],
            "tree 1 lacks node 3",
        ),
        ([make_leaf_row(1, 1, 1.0), make_leaf_row(2, 2, 1.0)], "tree 2 lacks node 1"),
        ([make_leaf_row(1, 1, 1.0), make_leaf_row(1, 1, 2.0)], "more than one node 1"),
        ([], "needs at least one node"),
    ],
)
def test_rejects_malformed_models(nodes, complaint):
    with pytest.raises(ValueError, match=complaint):
        TreeEnsemble.from_rows(nodes)


def test_rejects_model_with_unknown_feature(spark, sample, model):
    with pytest.raises(ValueError, match="unknown feature 'signal'"):
        predict_probability(model, pandas_to_spark(spark, sample).drop("signal"))


def test_save_load_round_trip_preserves_predictions(spark, sample, model, tmp_path):
    df = pandas_to_spark(spark, sample)
    gbt_model = train_gbt(
        df, [*TRAINING_FEATURES, "gappy_missing"], replace(SMALL_PARAMS, rounds=3)
    )
    for original in (model, gbt_model):
        save_model(
            spark, original, str(tmp_path / original.kind), levels={"code": [0, 1, 2]}
        )
        reloaded, metadata = load_model(spark, str(tmp_path / original.kind))
        assert metadata["levels"] == {"code": [0, 1, 2]}
        assert rows(predict_probability(reloaded, df)) == rows(
            predict_probability(original, df)
        )

    scored_pdf = gbt_model.with_margin(df).toPandas()
    recomputed_margins = brute_force.margins(
        gbt_model.to_ensemble(spark).nodes, scored_pdf
    )
    np.testing.assert_allclose(recomputed_margins, scored_pdf.margin)
    assert brute_force.auc(scored_pdf.label, scored_pdf.margin) > 0.8


@pytest.mark.parametrize(("pieces", "cells_cut"), [(256, 512), (2, 16)])
def test_exact_search_finds_best_split_at_any_granularity(
    spark, monkeypatch, pieces, cells_cut
):
    monkeypatch.setattr(exact_splits, "MAX_CELLS_CUT", cells_cut)
    pdf = training_rows(400)
    pdf = pdf.assign(twin=pdf.signal, wild=10.0 ** (60 * pdf.noise))
    features = [*TRAINING_FEATURES, "twin", "wild"]
    g = 0.5 - pdf.label.to_numpy()
    h = np.full(len(pdf), 0.25)
    splits = pd.DataFrame(
        brute_force.iter_candidate_splits(pdf, features, g, h, l2=1, floor=5),
        columns=["gain", "feature", "threshold", "missing_left"],
    )
    expected = splits.loc[splits.groupby("feature").gain.idxmax()]

    objective = Objective(l2_penalty=1)
    with SplitSearch(
        pandas_to_spark(spark, pdf), features, objective, pieces
    ) as search:
        actual, (best_split, total) = search.best_per_feature(), search.best_overall()
    assert [(s.gain, s.feature, s.threshold, s.missing_left) for s in actual] == [
        pytest.approx(tuple(row)) for row in expected.itertuples(index=False)
    ]
    assert (best_split.feature, total.users) == ("signal", 400)


def test_resumed_stump_training_skips_completed_rounds_and_matches_full_run(
    spark, sample, tmp_path, monkeypatch
):
    df = pandas_to_spark(spark, sample)
    params = StumpParams(rounds=4)
    expected = list(boost_stumps(df, TRAINING_FEATURES, params))
    run_args = (TRAINING_FEATURES, {"code": [0, 1, 2]}, params, str(tmp_path))
    assert train_stumps(df, *run_args, stop_after=1) == expected[:1]
    assert train_stumps(df.repartition(3), *run_args) == expected

    monkeypatch.delattr(stumps, "SplitSearch")
    assert train_stumps(df, *run_args) == expected
    with pytest.raises(ValueError, match="training_rows differ"):
        train_stumps(df.limit(100), *run_args)
    with pytest.raises(ValueError, match="settings differ"):
        train_stumps(
            df, *run_args[:2], replace(params, learning_rate=0.2), str(tmp_path)
        )
