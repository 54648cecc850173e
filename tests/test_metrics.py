"""Tests for AUC, classification reports and approximate monitoring metrics."""

import numpy as np
import pandas as pd
import pytest

from creditloom.operators.auc import approximate_auc, bootstrap_auc, roc_auc, roc_curve
from creditloom.plans.features import DEFAULT_FEATURE_OPTIONS
from creditloom.plans.log_monitoring import estimate_active_users, find_heavy_users
from creditloom.queries import stored_model
from creditloom.queries.audits import approximate_active_users
from creditloom.queries.feature_reports import feature_bin_edges
from creditloom.queries.shared import build_standard_features
from creditloom.sources.tables import load_table
from tests import brute_force
from tests.comparison import rows
from tests.samples import make_df, pandas_to_spark

SCORED_SCHEMA = "label INT, score DOUBLE"
FIVE_SCORES = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, 0.6)]


def make_scored_rows(size: int, distribution: str) -> pd.DataFrame:
    rng = np.random.default_rng(size)
    labels = np.arange(size) % 5 == 0
    scores = rng.normal(size=size) + labels
    scores_by_distribution = {
        "smooth": scores,
        "tied": np.where(rng.random(size) < 0.6, 0.0, scores.round()),
        "clumped": np.where(rng.random(size) < 0.01, 1e9, 1e-9) * scores,
    }
    return pd.DataFrame(
        {"label": labels.astype("int32"), "score": scores_by_distribution[distribution]}
    )


def test_auc_counts_ties_as_half_and_ignores_invalid_rows(spark, many_partitions):
    df = make_df(spark, [*FIVE_SCORES, (None, 0.9), (1, None), (2, 0.0)], SCORED_SCHEMA)
    assert rows(roc_auc(df, "label", "score")) == [(2, 3, 0.75)]


@pytest.mark.parametrize("spread", ["smooth", "tied", "clumped"])
@pytest.mark.parametrize("size", [13, 9_000])
def test_exact_and_approximate_auc(spark, many_partitions, size, spread):
    pdf = make_scored_rows(size, spread)
    expected = brute_force.auc(pdf.label, pdf.score)
    df = pandas_to_spark(spark, pdf)
    exact, approximate = (
        auc_fn(df, "label", "score").first() for auc_fn in (roc_auc, approximate_auc)
    )
    assert exact.auc == pytest.approx(expected, abs=1e-12)
    assert approximate.auc == pytest.approx(expected, abs=0.001)
    assert approximate[:2] == exact[:2] == (pdf.label.sum(), size - pdf.label.sum())


@pytest.mark.parametrize("scores", [[], [(0, 0.1), (0, 0.2)]])
def test_auc_is_null_without_both_classes(spark, scores):
    df = make_df(spark, scores, SCORED_SCHEMA)
    assert rows(roc_auc(df, "label", "score")) == [(0, len(scores), None)]
    assert rows(approximate_auc(df, "label", "score")) == [(0, len(scores), None)]
    assert rows(bootstrap_auc(df, "label", "score")) == [
        (len(scores), None, None, None, None)
    ]
    assert (
        roc_curve(df, "label", "score")
        .where("is_best_cut OR tpr IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("spread", ["smooth", "tied"])
def test_bootstrap_agrees_with_delong_under_any_partitioning(
    spark, many_partitions, spread
):
    pdf = make_scored_rows(9_000, spread)
    std_error = brute_force.delong_standard_error(pdf.label, pdf.score)
    df = pandas_to_spark(spark, pdf)
    interval = bootstrap_auc(df, "label", "score").first()
    assert interval.std_error == pytest.approx(std_error, rel=0.25)
    assert interval.auc_low == pytest.approx(
        interval.auc - 1.96 * std_error, abs=std_error
    )
    assert interval.auc_high == pytest.approx(
        interval.auc + 1.96 * std_error, abs=std_error
    )
    assert bootstrap_auc(df.repartition(3), "label", "score").first() == interval


def test_auc_estimates_of_the_stored_model(spark, dirty_dir):
    scores = stored_model.score_labelled_applicants(spark, dirty_dir).toPandas()
    expected = brute_force.auc(scores.label, scores.margin)
    approximate = stored_model.approximate_auc(spark, dirty_dir).first()
    interval = stored_model.auc_bootstrap_interval(spark, dirty_dir).first()
    assert approximate.auc == pytest.approx(expected, abs=0.001)
    assert (interval.users, interval.auc) == (len(scores), pytest.approx(expected))
    assert interval.auc_low < expected < interval.auc_high


def test_bin_edges_are_within_rank_tolerance(spark, dirty_dir, data_root):
    for data_dir in (dirty_dir, str(data_root / "sf0.1")):
        features = build_standard_features(spark, data_dir).toArrow().to_pandas()
        all_edges = feature_bin_edges(spark, data_dir).toPandas().sort_values("edge_no")
        for name in DEFAULT_FEATURE_OPTIONS.numeric:
            values = np.sort(features[name].dropna())
            edges = all_edges[all_edges.feature == name]
            assert (
                edges.edge_no.tolist() == list(range(1, 32))
                and edges.edge.is_monotonic_increasing
            )
            assert (
                edges.edge.isin(values).all()
                and (edges.value_count == len(values)).all()
            )
            target_ranks = edges.edge_no * len(values) / 32
            tolerance = 0.001 * len(values) + 1
            assert (
                values.searchsorted(edges.edge, "left") + 1 <= target_ranks + tolerance
            ).all()
            assert (
                values.searchsorted(edges.edge, "right") >= target_ranks - tolerance
            ).all()


def test_finds_heavy_users_in_long_tailed_log(spark):
    key_expr = "if(id < 500, -1, if(id % 200 = 7, -2, if(id >= 99000, -3, id)))"
    log_df = spark.range(0, 100_000, numPartitions=6).selectExpr(
        f"{key_expr} AS userid"
    )
    assert rows(find_heavy_users({"log": log_df, "empty": log_df.limit(0)})) == [
        ("log", -3, 995, 100_000),
        ("log", -1, 500, 100_000),
    ]


def test_active_user_estimates_are_accurate_and_ignore_duplicates_and_order(spark):
    log_df = spark.range(0, 90_000, numPartitions=1).selectExpr(
        "id % 40000 AS userid", "int(id DIV 30000) AS delivery"
    )
    estimates = rows(
        estimate_active_users({"log": log_df}).select(
            "delivery", "users", "users_so_far"
        )
    )
    expected = [(0, 30_000, 30_000), (1, 30_000, 40_000), (2, 30_000, 40_000)]
    np.testing.assert_allclose(estimates, expected, rtol=0.05)
    with_duplicates_df = estimate_active_users(
        {"log": log_df.union(log_df).repartition(5)}
    )
    assert (
        rows(with_duplicates_df.select("delivery", "users", "users_so_far"))
        == estimates
    )


def test_active_user_estimates_on_dirty_logs(spark, dirty_dir):
    for row in approximate_active_users(spark, dirty_dir).collect():
        log_rows = rows(
            load_table(spark, dirty_dir, row.table_name).select("userid", "delivery")
        )
        delivery_users = [
            user for user, delivery in log_rows if delivery == row.delivery
        ]
        cumulative_users = {
            user for user, delivery in log_rows if delivery <= row.delivery
        }
        assert row.row_count == len(delivery_users)
        assert row.users == pytest.approx(len(set(delivery_users) - {None}), abs=2)
        assert row.users_so_far == pytest.approx(len(cumulative_users - {None}), abs=2)
