"""Physical plan checks that verify the main jobs scale."""

import re

import pytest

from creditloom.operators.labels import split_by_label_status, with_labels
from creditloom.plans.features import (
    WITH_BANK_OPTIONS,
    ZERO_FILLED_OPTIONS,
    build_applicant_features,
    get_applicant_keys,
)
from creditloom.plans.folder_jobs import build_wide_from_folder
from creditloom.plans.history import audit_post_loan_leakage
from creditloom.queries.history import (
    latest_bills_before_loan,
    recent_activity_features,
)
from creditloom.queries.rollups import bank_flow_means
from creditloom.queries.shared import load_labels
from creditloom.queries.stored_model import stored_model_decisions
from creditloom.queries.wide_table import wide_table_preview
from creditloom.settings import HOT_KEY_ROWS
from creditloom.sources.tables import load_tables
from tests.samples import write_files


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_features_scan_and_shuffle_each_table_once(spark, dirty_dir, plan_of):
    plan = plan_of(
        build_applicant_features(load_tables(spark, dirty_dir), ZERO_FILLED_OPTIONS)
    )
    assert (
        parse_operators(plan).count("Scan")
        == parse_operators(plan).count("Exchange")
        == 4
    )
    assert plan.count("PushedFilters: [IsNotNull(userid)]") == 4
    assert "ReadSchema: struct<userid:bigint,browse_data:int,browse_tag:int>" in plan


def test_feature_jobs_avoid_python_udfs_windows_and_joins(
    spark, dirty_dir, mixed_dir, plan_of
):
    features_df = build_applicant_features(
        load_tables(spark, dirty_dir, WITH_BANK_OPTIONS.tables), WITH_BANK_OPTIONS
    )
    for df in (features_df, build_wide_from_folder(spark, str(mixed_dir))):
        assert not re.search(
            "Python|Window|Join|Cartesian|SinglePartition", plan_of(df)
        )


def test_get_applicant_keys_reads_only_key_column(spark, dirty_dir, plan_of):
    plan = plan_of(get_applicant_keys(load_tables(spark, dirty_dir)))
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<userid:bigint>"] * 4


def test_preview_pushes_down_filter_to_every_scan(spark, dirty_dir, plan_of):
    assert (
        plan_of(wide_table_preview(spark, dirty_dir)).count("LessThanOrEqual(userid")
        == 4
    )


def test_scoring_adds_one_arrow_udf_and_no_shuffle(spark, dirty_dir, plan_of):
    operators = parse_operators(
        plan_of(stored_model_decisions(spark, dirty_dir).filter("prediction = 1"))
    )
    assert operators.count("ArrowEvalPython") == 1 and operators.count("Exchange") == 4


def test_excluded_source_files_are_not_read(spark, mixed_dir):
    # This synthetic file is not valid gzip despite its extension, so reading it would fail.
    write_files(mixed_dir, {"bank_detail_archive.gz": "not an archive"})
    assert build_wide_from_folder(spark, str(mixed_dir)).count() == 5


def test_bank_flow_means_use_one_shuffle(spark, dirty_dir, plan_of):
    assert (
        parse_operators(plan_of(bank_flow_means(spark, dirty_dir))).count("Exchange")
        == 1
    )


def test_filters_are_pushed_down_to_log_scans_with_hot_key(
    spark, dirty_dir, configure, plan_of
):
    configure(HOT_KEY_ROWS.name, 50)
    pushed_filters = re.findall(
        "PushedFilters: (.*)", plan_of(recent_activity_features(spark, dirty_dir))
    )
    regular_filters, hot_key_filters = (
        line for line in pushed_filters if "GreaterThan(tm_encode_2,0)" in line
    )
    assert (
        "Not(EqualTo(userid,7))" in regular_filters
        and " EqualTo(userid,7)" in hot_key_filters
    )


def test_bills_are_shuffled_once_for_regular_keys_and_never_for_hot_keys(
    spark, dirty_dir, configure, plan_of
):
    configure(HOT_KEY_ROWS.name, 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(latest_bills_before_loan(spark, dirty_dir))
    shuffle_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("prior_account" in columns for columns in shuffle_inputs) == 1


@pytest.mark.parametrize("hot_key_rows", [50, 50_000])
def test_leakage_audit_uses_hash_join_without_sort(
    spark, dirty_dir, configure, plan_of, hot_key_rows
):
    configure(HOT_KEY_ROWS.name, hot_key_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(
        audit_post_loan_leakage(load_tables(spark, dirty_dir, WITH_BANK_OPTIONS.tables))
    )
    assert (
        "ShuffledHashJoin LeftOuter BuildRight" in plan
        and "Sort" not in parse_operators(plan)
    )


def test_labels_are_not_broadcast(spark, dirty_dir, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    users_df = get_applicant_keys(load_tables(spark, dirty_dir))
    labels_df = load_labels(spark, dirty_dir)
    for joined_df in (
        with_labels(users_df, labels_df),
        *split_by_label_status(users_df, labels_df),
    ):
        assert joined_df.collect() and "Broadcast" not in plan_of(joined_df)
