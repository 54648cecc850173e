"""Hand-computed test cases for rollups, history features, audits and the stored wide table."""

import math

import pyarrow.parquet as pq
import pytest

from creditloom.queries import audits, features, history, rollups, wide_table
from creditloom.schemas import SECONDS_PER_DAY, SECONDS_PER_MONTH
from tests.comparison import rows
from tests.samples import read_lines, write_tables

DAY, LOAN = SECONDS_PER_DAY, 100 * SECONDS_PER_DAY


def bill(user_id, bill_time, bank=1, **fields):
    return {"userid": user_id, "tm_encode_3": bill_time, "bank_id": bank, **fields}


def test_lookback_window_includes_loan_time_and_excludes_start(spark, tmp_path):
    event_times = [
        LOAN,
        LOAN - 7 * DAY + 1,
        LOAN - 7 * DAY,
        LOAN - 90 * DAY,
        LOAN + 1,
        0,
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        loan_time=[(1, LOAN), (1, 5), (2, LOAN), (3, 0)],
        browse_history=[
            (1, event_time, 10**n, None) for n, event_time in enumerate(event_times)
        ],
        bill_detail=[
            bill(1, LOAN - DAY, account_balance=math.nan, repay_state=0),
            bill(1, LOAN - 30 * DAY, account_balance=-4.0, repay_state=2),
        ],
        bank_detail=[
            (1, LOAN, 0, 10.0),
            (1, LOAN - 8 * DAY, 0, 20.0),
            (1, LOAN, 7, 99.0),
        ],
    )
    assert rows(history.recent_activity_features(spark, data_dir)) == [
        (1, 7, 2, 11, 0, 1, None, 0, 10, None),
        (1, 30, 3, 111, 0, 1, None, 0, 15, None),
        (1, 90, 3, 111, 0, 2, -4, 2, 15, None),
        *((2, days, 0, 0, 0, 0, None, None, None, None) for days in (7, 30, 90)),
    ]


def test_latest_bills_break_ties_by_later_delivery_then_greater_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loan_time=[(1, 50)],
        bill_detail=[
            bill(1, 50, prior_account=9.0, delivery=1),
            bill(1, 50, prior_account=1.0, delivery=2),
            bill(1, 51, prior_account=7.0),
            bill(1, 40, bank=2, prior_account=math.nan, prior_repay=8.0),
            bill(1, 40, bank=2, prior_account=-1.0, prior_repay=math.nan),
            bill(1, 45, bank=None),
            bill(1, 0, bank=3),
            bill(2, 10),
        ],
    )
    latest_df = history.latest_bills_before_loan(spark, data_dir)
    actual_df = latest_df.select(
        "bank_id", "prior_account", "prior_repay", "age_seconds"
    )
    assert rows(actual_df) == [(1, 1, None, 0), (2, -1, None, 10)]


def test_leakage_audit_counts_pre_loan_post_loan_and_undated_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loan_time=[(1, 50), (2, -1)],
        browse_history=[
            (1, 50),
            (1, 51),
            (1, 58),
            (1, 58),
            (1, 0),
            (1, None),
            (None, 5),
        ],
        bank_detail=[(1, 1), (2, 70)],
    )
    assert rows(history.post_loan_leakage_audit(spark, data_dir)) == [
        ("bank_detail", 1, 1, 0, 0, None),
        ("bank_detail", 2, 0, 0, 1, None),
        ("browse_history", 1, 1, 3, 2, 8),
    ]


def test_roll_rates_count_only_consecutive_months(spark, tmp_path):
    states = [(1, 1, 0), (1, 2, 0), (1, 2, 1), (1, 3, None), (1, 4, 1)]
    states += [(2, 1, 0), (2, 2, 0), (2, 3, 0)]
    bills = [
        bill(user, month * SECONDS_PER_MONTH, repay_state=state)
        for user, month, state in states
    ]
    rates_df = history.repay_state_roll_rates(
        spark, write_tables(tmp_path, bill_detail=bills)
    )
    assert rows(rates_df) == [(0, 0, 2, 1, 2 / 3), (0, 1, 1, 1, 1 / 3)]


def test_bill_maxima_floor_at_zero_and_last_bill_times_ignore_non_positive_values(
    spark, tmp_path
):
    bills = [bill(1, 0, account=-3.0), bill(1, -1)]
    bills += [bill(2, 7, account=math.nan), bill(2, 4, account=2.0)]
    data_dir = write_tables(tmp_path, bill_detail=bills)
    floored_df = rollups.floored_bill_maxima(spark, data_dir).select(
        "userid", "account", "cash_limit"
    )
    assert rows(floored_df) == [(1, 0, 0), (2, 2, 0)]
    assert rows(rollups.last_bill_times(spark, data_dir)) == [(1, None), (2, 7)]


def test_category_levels_exclude_codes_found_only_in_superseded_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        user_info=[(1, 2, None), (1, 1, 8), (2, 2, 10), (3, None, 9), (None, 5)],
        bill_detail=[bill(4, 1, repay_state=0), bill(4, 2, repay_state=3)],
    )
    levels_df = features.category_levels(spark, data_dir).select(
        "indicator_no", "indicator", "users"
    )
    assert rows(levels_df) == [
        (1, "sex#2", 2),
        (2, "occupation#9", 1),
        (3, "occupation#10", 1),
        (4, "repay_state#3", 1),
    ]


def test_source_coverage_and_duplicate_key_audits(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loan_time=[(1, 5), (1, 5, "test", 2), (2, 6), (None, 1), (None, 1)],
        bank_detail=[(3, 1, 0, math.nan), (3, 1, 0, None), (3, 2, 0, None)],
        overdue=[(1, 0), (1, 1), (2, 0), (4, 7)],
    )
    assert rows(audits.source_coverage(spark, data_dir)) == [
        (False, False, False, False, False, 1, 0, 0, None, 0),
        (False, False, False, False, True, 1, 0, 0, None, 0),
        (False, True, False, False, False, 2, 2, 1, 0.5, 1),
    ]
    assert rows(audits.repeated_key_audit(spark, data_dir)) == [
        ("bank_detail", 3, 3, 2, False),
        ("loan_time", 1, 2, 1, False),
        ("overdue", 1, 2, 2, True),
    ]


def test_feature_mode_differences_are_counted_by_type(spark, tmp_path):
    bills = [bill(1, 0, account=-2.0), bill(2, 9, account=3.0)]
    data_dir = write_tables(tmp_path, bill_detail=bills, loan_time=[(1, 20), (3, 20)])
    counts = {
        name: values for name, *values in rows(audits.mode_differences(spark, data_dir))
    }
    assert len(counts) == 19
    assert counts["account"] == [1, 1, 0, 1] and counts["loan_time"] == [3, 0, 0, 0]
    assert counts["tm_encode_3"] == counts["time"] == [2, 0, 1, 0]
    assert counts["active_indicators"] == [0, 0, 0, 3]


def test_positional_join_misaligns_labels_in_lexicographic_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        loan_time=[(user, 1) for user in (1, 2, 3, 10, 11)],
        overdue=[(1, 0), (2, 1), (3, 0), (10, 1)],
    )
    # The labels of users 1, 2, 3, 10 are paired with the features of users 1, 10, 11, 2.
    assert rows(audits.label_alignment_audit(spark, data_dir)) == [
        ("numeric", 4, 4, 0, 0, 0),
        ("text", 4, 1, 1, 0, 2),
    ]


def test_wide_table_merges_one_staging_table_per_source(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        user_info=[(1, 1, 9), (1, 2, None)],
        bill_detail=[bill(1, 0, account=-1.0), bill(1, None, prior_account=2.5)],
        browse_history=[(1, 3, 4, -1), (1, 3, 4, -1)],
    )
    wide_table.wide_table_merge(spark, data_dir, str(tmp_path))
    staged_counts = {
        path.stem: pq.read_table(path).num_rows
        for path in tmp_path.glob("buf/*.parquet")
    }
    assert staged_counts == {
        "user_info": 2,
        "bill_detail": 1,
        "browse_history": 1,
        "loan_time": 0,
    }
    expected_line = "1,,1,2.5,0.0,0.0,0.0,0.0,0,0.0,0.0,0.0,0.0,0.0,0,8,-2,2,0,0,0,0,"
    assert read_lines(tmp_path / "result") == [expected_line]


@pytest.mark.parametrize("store_is_current", [False, True])
def test_incremental_merge_reports_same_change_types_on_retry(
    spark, tmp_path, store_is_current
):
    earlier_loans = [(1, 5, "train", 1), (2, 5, "train", 2), (3, 5, "train", 1)]
    latest_loans = [(1, 9, "train", 4), (2, 4, "train", 4), (4, None, "train", 4)]
    if store_is_current:
        backlog_dir = write_tables(tmp_path / "backlog", loan_time=earlier_loans)
        wide_table.incremental_wide_merge(spark, backlog_dir, str(tmp_path))
        # Deliveries already in the store are not reread, so these placeholder rows are ignored.
        earlier_loans = [(9, 9, "train", 1)]
    zero_bills = [bill(3, 0, bank=0, account=-1.0, delivery=4)]
    data_dir = write_tables(
        tmp_path / "in", loan_time=earlier_loans + latest_loans, bill_detail=zero_bills
    )
    for _ in range(2):
        merged_df = wide_table.incremental_wide_merge(spark, data_dir, str(tmp_path))
        assert rows(merged_df.select("userid", "loan_time", "change_type")) == [
            (1, 9, "updated"),
            (2, 5, "unchanged"),
            (3, 5, "unchanged"),
            (4, None, "inserted"),
        ]
