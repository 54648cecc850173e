"""Tests for feature engineering on hand-computed cases, in nullable and zero-filled modes."""

import json
import math

import pytest

from creditloom.operators.encoding import (
    assemble_features,
    fit_category_levels,
    one_hot_encode,
    one_hot_encode_long,
)
from creditloom.operators.frames import (
    fill_missing_with_zero,
    select_features,
    union_splits,
)
from creditloom.operators.labels import split_by_label_status, with_class_weights
from creditloom.operators.rollups import aggregate_counts
from creditloom.plans.features import (
    POINT_IN_TIME_OPTIONS,
    ZERO_FILLED_OPTIONS,
    FeatureOptions,
    build_applicant_features,
    build_features,
    build_credit_profiles,
)
from creditloom.queries.features import features_nullable, model_input_matrix
from creditloom.schemas import PROFILE_COLUMNS
from creditloom.settings import MAX_LEVELS
from creditloom.sources.split_files import read_split_files
from tests.comparison import rows
from tests.samples import LONG_ID, make_df, tables

SELECTED_COLUMNS = [
    "userid",
    "tm_encode_3",
    "adjust_account",
    "browse_data",
    "time",
    "f3",
    "f4",
]
SEX_ONE_HOT_COLUMNS = ["sex#0", "sex#1", "sex#2"]


@pytest.fixture
def five_users(spark, split_dir):
    return read_split_files(spark, str(split_dir))


def test_nullable_features_preserve_nulls_and_negative_maxima(five_users):
    features_df = build_features(five_users)
    assert rows(features_df.select(*SELECTED_COLUMNS, *SEX_ONE_HOT_COLUMNS)) == [
        (1, 200, -1, 150, 100, 13, 110, 0, 1, 0),
        (2, 0, 0, None, 250, -6, None, 0, 0, 1),
        (10, None, None, 7, None, None, None, 0, 1, 0),
        (11, None, None, 3, None, None, None, 1, 0, 0),
        (12, 400, 1, None, -50, -2, None, 0, 0, 0),
    ]
    assert sum("#" in name for name in features_df.columns) == 14
    assert "bank_id" not in features_df.columns


def test_zero_filled_features_fill_nulls_and_clamp_maxima_at_zero(five_users):
    features_df = build_features(five_users, mode="zero_filled")
    assert rows(
        features_df.select(*SELECTED_COLUMNS, *SEX_ONE_HOT_COLUMNS, "bank_id")
    ) == [
        (1, 200, 0, 150, 100, 12, 110, 0, 1, 0, 7),
        (2, None, 0, 0, None, -4, 0, 0, 0, 1, 3),
        (10, None, 0, 7, None, 0, 7, 0, 1, 0, 0),
        (11, None, 0, 3, None, 0, 3, 1, 0, 0, 0),
        (12, 400, 1, 0, -50, -2, -1, 1, 0, 0, 1),
    ]
    assert sum("#" in name for name in features_df.columns) == 18


def test_bank_features(five_users):
    features_df = build_features(five_users, bank=True).filter("userid <= 10")
    columns = ["userid", "income", "outcome", "income_tm", "outcome_tm", "f2", "f4"]
    assert rows(features_df.select(*columns)) == [
        (1, 75, 30, 15, 40, -545, 148),
        (2, None, 8, None, 5, None, None),
        (10, None, None, None, None, None, None),
    ]


def test_feature_options_can_be_combined(spark):
    raw_tables = tables(
        spark,
        loan_time=[(1, 100)],
        bank_detail=[(1, 100, 0, 4.0), (1, 101, 0, 99.0), (2, 5, 1, 3.0)],
    )
    options = FeatureOptions("zero_filled", bank=True, point_in_time=True)
    features_df = build_applicant_features(raw_tables, options).select(
        "userid", "income", "outcome", "sex"
    )
    assert rows(features_df) == [(1, 4.0, None, 0)]


def test_conflicting_profiles_fan_out_in_credit_profiles_but_are_deduplicated_in_features(
    spark,
):
    raw_tables = tables(
        spark,
        user_info=[(1, 1, 9, 9, 9, 9), (1, 2, None, 1, 1, 1), (1, None, 9, 9, 9, 9)],
        loan_time=[(1, 5), (1, 5), (None, 8)],
    )
    assert build_credit_profiles(raw_tables).count() == 6
    assert rows(build_applicant_features(raw_tables).select(*PROFILE_COLUMNS)) == [
        (2, None, 1, 1, 1)
    ]
    assert rows(
        build_applicant_features(raw_tables, ZERO_FILLED_OPTIONS).select(
            *PROFILE_COLUMNS
        )
    ) == [(2, 0, 1, 1, 1)]


def test_aggregates_avoid_int32_overflow_skip_nan_and_preserve_long_ids(spark):
    raw_tables = tables(
        spark,
        browse_history=[
            (LONG_ID, 1, 2**31 - 1),
            (LONG_ID, 2, 1),
            (LONG_ID + 1, 3, None),
        ],
        bill_detail=[
            (LONG_ID, 1, 1, math.nan),
            (LONG_ID, 1, 1, -2.0),
            (None, 1, 1, 9.0),
        ],
    )
    features_df = build_applicant_features(raw_tables).select(
        "userid", "browse_data", "prior_account"
    )
    assert rows(features_df) == [(LONG_ID, 2**31, -2.0), (LONG_ID + 1, 0, None)]


def test_distinct_codes_are_counted_across_bitmap_word_boundaries(spark):
    codes = [-(2**31), -65, -64, -1, 0, 63, 64, 127, 2**31 - 1]
    browse_df = make_df(
        spark, [(1, 5, code) for code in [*codes, *codes, None]], "browse_history"
    )
    counts_df = aggregate_counts(
        browse_df, "userid", "n", actions="browse_data", tags="browse_tag"
    )
    assert rows(counts_df) == [(1, 19, 9, 0)]


def test_rows_after_the_loan_do_not_change_point_in_time_features(spark):
    included_rows = [(1, 100, 3, 1), (2, 50, 4, 1)]
    excluded_rows = [(1, 101, 70, 7), (1, 0, 70, 7), (1, None, 70, 7)]

    def compute_features(browse_rows):
        raw_tables = tables(spark, loan_time=[(1, 100)], browse_history=browse_rows)
        return rows(
            build_applicant_features(raw_tables, POINT_IN_TIME_OPTIONS).select(
                "userid", "browse_data"
            )
        )

    assert (
        compute_features(included_rows)
        == compute_features(included_rows + excluded_rows)
        == [(1, 3), (2, None)]
    )


def test_one_hot_encodes_null_and_unseen_codes_as_zeros(spark):
    codes_df = make_df(spark, [(1, -1), (2, None), (3, 5)], "userid LONG, sex INT")
    encoded_df = one_hot_encode(codes_df, ["sex"], {"sex": [-1, 0]})
    assert encoded_df.columns == ["userid", "sex#-1", "sex#0"]
    assert rows(encoded_df) == [(1, 1, 0), (2, 0, 0), (3, 0, 0)]
    assert rows(one_hot_encode_long(codes_df, "userid", {"sex": [-1]})) == [
        (1, "sex#-1", 1, False),
        (2, "sex#-1", 0, False),
        (3, "sex#-1", 0, True),
    ]


def test_exceeding_max_levels_raises_instead_of_truncating(spark, configure):
    codes_df = spark.range(5_000).selectExpr("int(id) AS sex")
    assert fit_category_levels(codes_df, ["sex"]) == {"sex": list(range(5_000))}
    configure(MAX_LEVELS.name, 4_999)
    with pytest.raises(
        ValueError, match="category levels; raise spark.creditloom.maxLevels"
    ):
        one_hot_encode(codes_df, ["sex"])


def test_features_are_assembled_by_name(spark):
    df = make_df(spark, [(None, 2)], "f3 DOUBLE, sex INT")
    feature_names = ["f3", "sex#1", "sex#2", "f3_missing"]
    assert assemble_features(df, feature_names, "fill").first().inputs == [0, 0, 1, 1]
    assert math.isnan(assemble_features(df, feature_names, "keep").first().inputs[0])
    with pytest.raises(ValueError, match="unknown feature 'f9'"):
        assemble_features(df, ["f9"], "keep")


def test_saved_feature_table_has_one_column_per_level(spark, dirty_dir, tmp_path):
    result_df = features_nullable(spark, dirty_dir, str(tmp_path))
    levels = json.loads((tmp_path / "features" / "_levels.json").read_text())
    saved_df = spark.read.parquet(str(tmp_path / "features"))
    indicators = [
        f"{column}#{code}" for column, codes in levels.items() for code in codes
    ]
    assert saved_df.columns[-len(indicators) :] == indicators
    active_indicators = {
        (row.userid, ",".join(name for name in indicators if row[name]))
        for row in saved_df.collect()
    }
    assert active_indicators == set(
        rows(result_df.select("userid", "active_indicators"))
    )


def test_feature_vectors_are_saved_with_feature_names(spark, dirty_dir, tmp_path):
    model_input_matrix(spark, dirty_dir, str(tmp_path))
    feature_names = json.loads((tmp_path / "inputs" / "_inputs.json").read_text())
    inputs_df = spark.read.parquet(str(tmp_path / "inputs"))
    assert rows(inputs_df.selectExpr("size(inputs)").distinct()) == [
        (len(feature_names),)
    ]


def test_labels_are_joined_by_key_and_weighted(spark):
    applicants_df = make_df(spark, [(1,), (2,), (3,)], "userid LONG")
    outcomes_df = make_df(
        spark, [(9, 1), (3, 7), (2, 0), (2, 1), (1, 0), (1, None)], "overdue"
    )
    labelled_df, unlabelled_df = split_by_label_status(applicants_df, outcomes_df)
    assert rows(with_class_weights(labelled_df)) == [(1, 0, 1.0), (2, 1, 0.1)]
    assert rows(unlabelled_df) == [(3,)]


def test_projections_and_unions(spark):
    df = make_df(
        spark, [(None, 1, None)], "account DOUBLE, userid LONG, loan_time LONG"
    )
    assert select_features(df, drop=["account"]).columns == ["userid", "loan_time"]
    assert select_features(df, keep=["account"]).columns == ["userid", "account"]
    assert rows(fill_missing_with_zero(df)) == [(0.0, 1, None)]
    assert rows(union_splits(df, df).select("userid", "split")) == [
        (1, "test"),
        (1, "train"),
    ]
