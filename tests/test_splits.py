"""Tests for holdout splits, cross-validation folds and positional splits."""

import math

import pytest
from pyspark.sql import functions as F

from creditloom.operators.splits import holdout_split, split_by_position, with_folds
from creditloom.queries import splits
from creditloom.queries.shared import APPLICANTS_SQL, LABELS_SQL
from tests.comparison import assert_matches_sql, rows


def users(spark, count):
    return spark.range(count).toDF("userid")


@pytest.mark.parametrize("count", [0, 1, 20, 21, 60, 200_000])
def test_exact_holdout_selects_lowest_hashes(spark, count):
    train_df, val_df = holdout_split(users(spark, count))
    holdout_size = -(-count // 20)
    expected_df = (
        users(spark, count).orderBy(F.expr("xxhash64(0L, userid)")).limit(holdout_size)
    )
    assert rows(val_df) == rows(expected_df)
    assert train_df.count() == count - holdout_size


def test_holdout_depends_on_seed_but_not_row_order(spark):
    ordered_df = users(spark, 500)
    shuffled_df = ordered_df.orderBy(F.rand(1)).repartition(7)
    assert rows(holdout_split(ordered_df)[1]) == rows(holdout_split(shuffled_df)[1])
    assert rows(holdout_split(ordered_df)[1]) != rows(
        holdout_split(ordered_df, seed=1)[1]
    )


def test_holdout_supports_string_keys(spark):
    string_keys_df = users(spark, 100).selectExpr("concat('u', userid) AS userid")
    assert holdout_split(string_keys_df, fraction=0.07)[1].count() == 7


def test_stable_holdout_preserves_assignments_when_users_are_added(spark):
    _, before_df = holdout_split(users(spark, 10_000), exact=False)
    _, after_df = holdout_split(users(spark, 20_000), exact=False)
    assert rows(before_df) == rows(after_df.where("userid < 10000"))
    assert abs(before_df.count() - 500) < 100


@pytest.mark.parametrize("count", [3, 1003])
def test_folds_differ_in_size_by_at_most_one(spark, count):
    sizes = dict(rows(with_folds(users(spark, count)).groupBy("fold").count()))
    assert set(sizes) <= {1, 2, 3, 4, 5} and sum(sizes.values()) == count
    assert {sizes.get(fold, 0) for fold in range(1, 6)} == {count // 5, count // 5 + 1}


def test_split_by_position_follows_key_order(spark, many_partitions):
    head_df, tail_df = split_by_position(users(spark, 50).repartition(4), "userid", 7)
    assert rows(head_df) == rows(users(spark, 7)) and tail_df.count() == 43


@pytest.mark.parametrize("query", [splits.holdout_split, splits.holdout_split_stable])
def test_holdout_queries_sample_labelled_applicants_uniformly(spark, data_root, query):
    data_dir = str(data_root / "sf0.1")
    result_df = query(spark, data_dir)
    labelled_sql = (
        f"SELECT * FROM ({APPLICANTS_SQL}) JOIN ({LABELS_SQL}) USING (userid)"
    )
    assert_matches_sql(result_df.drop("dataset"), labelled_sql, data_dir)

    pdf = result_df.toPandas().sort_values("userid")
    halves = [pdf[: len(pdf) // 2], pdf[len(pdf) // 2 :]]
    for subset in [pdf, *halves, pdf[pdf.label == 0], pdf[pdf.label == 1]]:
        assert abs((subset.dataset == "val").sum() - len(subset) / 20) <= math.sqrt(
            len(subset)
        )
