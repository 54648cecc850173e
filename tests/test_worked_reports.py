"""Test feature and model reports against hand-computed results for six synthetic applicants.

user  label  sex  account  loan_time  tree 1  tree 2  margin
   1      0    1        1         10      -1    -0.5    -1.5
   2      0    1        5         20       1    -0.5     0.5
   3      1    2        5    month 1       1    -0.5     0.5
   4      1    2        -    month 1       1     1.5     2.5
   5      -    1       -3          0      -1    -0.5    -1.5
   6      -    -        -          -       1    -0.5     0.5
"""

import math

import numpy as np
import pytest

from creditloom.models.trees import make_leaf_row, make_split_row
from creditloom.queries import feature_reports, stored_model
from creditloom.schemas import APPLICANT_TABLES, SECONDS_PER_MONTH
from creditloom.sources.tables import load_tables
from tests.brute_force import sigmoid
from tests.comparison import rows, run_sql
from tests.samples import read_lines, write_tables

MONTH = SECONDS_PER_MONTH


def make_stump(
    tree_no, feature, threshold, left_value, right_value, missing_left=False
):
    split = make_split_row(tree_no, 1, feature, threshold, missing_left)
    return [
        split,
        make_leaf_row(tree_no, 2, left_value),
        make_leaf_row(tree_no, 3, right_value),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    accounts = {1: 1, 2: 5, 3: 5, 5: -3}
    return write_tables(
        tmp_path_factory.mktemp("six"),
        user_info=[(1, 1), (2, 1), (3, 2), (4, 2, 7), (5, 1), (6, None)],
        bill_detail=[
            {"userid": user, "account": amount} for user, amount in accounts.items()
        ],
        loan_time=[(1, 10), (2, 20), (3, MONTH), (4, 2 * MONTH - 1), (5, 0)],
        overdue=[(1, 0), (2, 0), (3, 0), (3, 1), (4, 1), (5, 2), (9, 1)],
        tree_nodes=make_stump(1, "account", 5.0, -1, 1)
        + make_stump(2, "occupation#7", 0.5, -0.5, 1.5),
    )


def approx_rows(expected_rows):
    return [pytest.approx(row) for row in expected_rows]


def get_account_rows(report_df):
    return rows(report_df.filter("feature = 'account'").drop("feature"))


def test_value_equal_to_threshold_takes_right_branch(spark, folder, tmp_path):
    scores = rows(
        stored_model.stored_model_scores(spark, folder, str(tmp_path), single_file=True)
    )
    margins = [-1.5, 0.5, 0.5, 2.5, -1.5, 0.5]
    assert scores == approx_rows(
        (user, m, sigmoid(m)) for user, m in enumerate(margins, start=1)
    )
    expected_lines = [
        "userid,probability",
        *(f"{user},{probability}" for user, _, probability in scores),
    ]
    assert read_lines(tmp_path / "result") == expected_lines


def test_auc_reports_give_half_credit_for_tied_margins(spark, folder):
    assert rows(stored_model.auc_by_segment(spark, folder)) == [
        ("all", 2, 2, 3.5 / 4),
        ("occupation#7", 1, 0, None),
        ("sex#1", 0, 2, None),
        ("sex#2", 2, 0, None),
    ]
    log_losses = np.logaddexp(0, [[-1, 1, -1, -1], [-1.5, 0.5, -0.5, -2.5]]).mean(
        axis=1
    )
    expected = [(1, 3 / 4, log_losses[0], False), (2, 3.5 / 4, log_losses[1], True)]
    assert rows(stored_model.auc_by_round(spark, folder)) == approx_rows(expected)


def test_roc_curve_selects_highest_threshold_on_ties(spark, folder):
    assert rows(stored_model.roc_curve(spark, folder)) == [
        (-1.5, 2, 2, 1, 1, False),
        (0.5, 2, 1, 1, 0.5, False),
        (2.5, 1, 0, 0.5, 0, True),
    ]


def test_tied_margins_are_ranked_by_userid(spark, folder):
    assert rows(stored_model.score_deciles(spark, folder)) == approx_rows(
        [
            (1, 1, 1, sigmoid(2.5), 1, 0.5),
            (3, 1, 0, sigmoid(0.5), 0, 0.5),
            (6, 1, 1, sigmoid(0.5), 1, 1),
            (8, 1, 0, sigmoid(-1.5), 0, 1),
        ]
    )
    riskiest_rows = rows(stored_model.riskiest_applicants(spark, folder))
    assert riskiest_rows == approx_rows([(5, 2, sigmoid(-1.5)), (6, 1, sigmoid(0.5))])


def test_feature_usage_counts_node_visits_with_missing_values(spark, folder):
    assert rows(stored_model.model_feature_usage(spark, folder)) == [
        ("account", 1, 1, 6, 2, 0.5),
        ("occupation#7", 1, 1, 6, 0, 0.5),
    ]


def test_score_reasons_returns_top_three_with_ties_broken_by_name(spark, tmp_path):
    features = ["sex#1", "marriage#1", "education#1", "occupation#1"]
    nodes = [
        node
        for tree_no, name in enumerate(features, 1)
        for node in make_stump(tree_no, name, 0.5, 0, 2)
    ]
    data_dir = write_tables(
        tmp_path, user_info=[(1, 1, 1, 1, 1), (2, 0)], tree_nodes=nodes
    )
    assert rows(stored_model.score_reasons(spark, data_dir)) == [
        (1, 1, "education#1", 1),
        (1, 2, "marriage#1", 1),
        (1, 3, "occupation#1", 1),
    ]


def test_zero_filling_routes_missing_values_to_opposite_branch(spark, folder):
    shifts_df = stored_model.mode_score_shift(spark, folder).filter("margin_shift != 0")
    assert rows(shifts_df) == approx_rows(
        [
            (4, sigmoid(2.5), sigmoid(0.5), -2, False),
            (6, sigmoid(0.5), sigmoid(-1.5), -2, True),
        ]
    )


def test_loan_vintages_use_thirty_day_months(spark, folder):
    low_mean, high_mean = sigmoid(np.array([[-1.5, 0.5], [0.5, 2.5]])).mean(axis=1)
    assert rows(stored_model.loan_vintage_report(spark, folder)) == approx_rows(
        [
            (-1, 2, 0, 0, None, low_mean, None, None),
            (0, 2, 2, 0, 0, low_mean, low_mean, None),
        ]
        + [(1, 2, 2, 2, 1, high_mean, high_mean, None)]
    )


def test_response_curves_vary_one_feature_for_all_applicants(spark, folder):
    curves_df = stored_model.feature_response_curves(spark, folder)
    second_tree_margins = np.array([-0.5] * 5 + [1.5])
    mean_below = sigmoid(second_tree_margins - 1).mean()
    mean_above = sigmoid(second_tree_margins + 1).mean()
    points = [
        (None, mean_above),
        *[(-3, mean_below)] * 2,
        *[(1, mean_below)] * 3,
        *[(5, mean_above)] * 4,
    ]
    assert get_account_rows(curves_df) == approx_rows(
        (i, *point) for i, point in enumerate(points)
    )
    baseline_mean = sigmoid(np.array([-1.5, 0.5, 0.5, 2.5, -1.5, 0.5])).mean()
    assert rows(curves_df.filter("feature = 'f3'")) == approx_rows(
        [("f3", 0, None, baseline_mean)]
    )


def test_score_history_adds_row_when_score_reverts(spark, tmp_path):
    browse_rows = [
        (1, 1, 9, tag, "train", delivery)
        for delivery, tag in [(2, 1), (3, 1), (5, 4), (8, -3)]
    ]
    nodes = make_stump(1, "browse_tag", 5.0, -1, 1)
    data_dir = write_tables(tmp_path, browse_history=browse_rows, tree_nodes=nodes)
    history_df = stored_model.score_history(spark, data_dir).drop("probability")
    assert rows(history_df) == [
        (1, 2, 5, -1, None),
        (1, 5, 8, 1, 2),
        (1, 8, None, -1, -2),
    ]


def test_score_history_matches_point_in_time_scoring(spark, dirty_dir, tmp_path):
    history_df = stored_model.score_history(spark, dirty_dir)
    table_names = [*APPLICANT_TABLES, "overdue", "tree_nodes"]
    for name, df in load_tables(spark, dirty_dir, table_names).items():
        snapshot_df = df.filter("delivery <= 1") if name in APPLICANT_TABLES else df
        snapshot_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = run_sql(stored_model.STORED_MODEL_SCORES_SQL, str(tmp_path)).sort_by(
        "userid"
    )
    as_of_df = history_df.filter(
        "from_delivery <= 1 AND coalesce(to_delivery > 1, true)"
    )
    assert rows(as_of_df.select("userid", "margin")) == [
        (row["userid"], row["margin"]) for row in expected.to_pylist()
    ]


def test_feature_statistics_use_lower_median_and_ignore_nulls(spark, folder):
    assert get_account_rows(
        feature_reports.feature_statistics(spark, folder)
    ) == approx_rows(
        [
            ("labelled", 4, 1, 1, 5, 11 / 3, math.sqrt(16 / 3), 5),
            ("unlabelled", 2, 1, -3, -3, -3, None, -3),
        ]
    )


def test_single_feature_auc_and_overdue_rate_by_level(spark, folder):
    assert get_account_rows(feature_reports.single_feature_auc(spark, folder)) == [
        (1, 2, 0.75, 1, 1)
    ]
    rates_df = feature_reports.overdue_rate_by_level(spark, folder).filter(
        "column_name = 'occupation'"
    )
    assert rows(rates_df) == approx_rows(
        [("occupation", "7", 1, 1, 1, 2), ("occupation", "missing", 3, 1, 1 / 3, 2 / 3)]
    )


def test_correlations_use_pairwise_complete_observations(spark, folder):
    report_df = feature_reports.feature_correlations(spark, folder)
    stats_by_pair = {(a, b): stats for a, b, *stats in rows(report_df)}
    expected = np.corrcoef([1, 5, 5, -3], [10, 20, MONTH, 0])[0, 1]
    assert len(stats_by_pair) == 153 and stats_by_pair["account", "f3"] == [0, None]
    assert stats_by_pair["account", "loan_time"] == pytest.approx([4, expected])


def test_drift_and_information_value_keep_duplicate_bin_edges(spark, folder):
    # The bin edges are 1 (three times) and 5 (six times), so -3 and 1 fall in bin 0 and 5 in bin 3.
    train_dist = (np.bincount([0, 3, 3, 10]) + 0.5) / 9.5
    test_dist = (np.bincount([0, 10]) + 0.5) / 7.5
    drift_df = feature_reports.train_test_drift(spark, folder)
    assert get_account_rows(drift_df) == approx_rows(
        [(4, 2, ((train_dist - test_dist) * np.log(train_dist / test_dist)).sum())]
    )

    information_value = 2 * math.log(3) / 3.5
    assert get_account_rows(
        feature_reports.feature_information_value(spark, folder)
    ) == approx_rows(
        [
            ("0", 1, 1, 0, 1, math.log(3), information_value),
            ("3", 5, 5, 1, 1, 0, information_value),
            ("missing", None, None, 1, 0, -math.log(3), information_value),
        ]
    )
