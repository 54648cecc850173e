"""Tests for global ordering operators and salted joins, checked against naive equivalents."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.models.binning import search_quantiles
from creditloom.operators import skew
from creditloom.operators.joins import join_profiles
from creditloom.operators.ordering import (
    exact_quantiles,
    order_by_key,
    preview,
    with_running_totals,
    with_row_number,
)
from creditloom.operators.skew import (
    detect_hot_keys,
    skew_aware_lookup_join,
    salted_outer_join,
)
from creditloom.settings import BROADCAST_KEYS, HOT_KEY_ROWS
from tests.comparison import rows
from tests.samples import make_df, pandas_to_spark

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_lexicographic_and_numeric_key_ordering(spark):
    keys_df = make_df(spark, [(10,), (2,), (None,), (1,)], "userid LONG")
    assert [row.userid for row in order_by_key(keys_df, as_text=True).collect()] == [
        None,
        1,
        10,
        2,
    ]
    assert [row.userid for row in preview(keys_df, n=2).collect()] == [1, 2]


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_row_numbers_are_consecutive_across_partitions(spark, size):
    numbered_df = with_row_number(
        spark.range(size).repartition(5), [F.desc("id")], total="n"
    )
    assert rows(numbered_df) == [(key, size - key, size) for key in range(size)]


def test_running_totals_reset_per_group_including_null_group(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(["big", "small", None], 400, p=[0.8, 0.05, 0.15])
    pdf = pd.DataFrame(
        {"part": groups, "step": range(400), "n": rng.integers(-3, 9, 400)}
    )
    totals_df = with_running_totals(
        pandas_to_spark(spark, pdf), ["step"], ["n"], by=["part"]
    )
    actual = totals_df.toPandas().sort_values("step")
    grouped = pdf.groupby("part", dropna=False).n
    assert actual.n_so_far.tolist() == grouped.cumsum().tolist()
    assert actual.n_total.tolist() == grouped.transform("sum").tolist()


@pytest.mark.parametrize("parts", [2, 10, 64])
def test_exact_quantiles_match_nearest_rank_values(spark, parts):
    rng = np.random.default_rng(1)
    groups = {
        "spread": rng.normal(size=501).tolist(),
        "tied": [0.0] * 300 + rng.integers(-5, 5, 100).astype(float).tolist(),
        "single": [4.0],
    }
    records = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(spark, [*records, ("empty", None)], "part STRING, value DOUBLE")
    assert rows(exact_quantiles(df, "value", parts, by=["part"])) == [
        (name, k, sorted(values)[max(1, math.ceil(k * len(values) / parts)) - 1])
        for name, values in sorted(groups.items())
        for k in range(parts + 1)
    ]


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_histogram_search_finds_quantiles_for_any_distribution(spark, rank_error):
    normal = np.random.default_rng(2).normal(size=3_000)
    columns = {
        "plain": normal,
        "wild": 10.0 ** (60 * normal) * np.sign(np.roll(normal, 1)),
        "tied": np.where(normal > 1, np.nan, normal.round()),
        "endless": np.where(abs(normal) > 2, normal * np.inf, 5e9 + normal / 1e5),
    }
    df = pandas_to_spark(spark, pd.DataFrame(columns | {"empty": np.nan})).repartition(
        3
    )
    *results, empty_result = search_quantiles(df, [*columns, "empty"], 10, rank_error)
    assert (len(empty_result.values), empty_result.count) == (0, 0)
    for (quantiles, count), column in zip(results, columns.values()):
        values = np.sort(column[~np.isnan(column)])
        indices = np.maximum(1, -(-np.arange(11) * len(values) // 10)) - 1
        lower_bounds = values[np.maximum(0, indices - int(rank_error * count))]
        assert count == len(values) and np.isin(quantiles, values).all()
        assert ((lower_bounds <= quantiles) & (quantiles <= values[indices])).all()


@pytest.mark.parametrize("broadcast_keys", [1, 100])
def test_salted_outer_join_matches_unsalted_join(spark, configure, broadcast_keys):
    configure(HOT_KEY_ROWS.name, 3)
    configure(BROADCAST_KEYS.name, broadcast_keys)
    left_df = make_df(
        spark, enumerate([1] * 9 + [2] * 9 + [3] * 9 + [4, 6]), "a INT, k INT"
    )
    right_df = make_df(
        spark, enumerate([1, 1] + [2] * 9 + [4] * 9 + [5] * 9), "b INT, k INT"
    )
    left_df = left_df.withColumn("a", F.expr("nullif(a % 3, 0)"))
    unique_key_df = make_df(spark, enumerate([1, 5, 7]), "c INT, k INT")
    joined_df = salted_outer_join(
        [left_df.repartition(3), unique_key_df, right_df.repartition(2)], "k", [0, 2]
    )
    assert rows(joined_df) == rows(
        left_df.join(unique_key_df, "k", "full").join(right_df, "k", "full")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_lookup_join_matches_regular_join(spark, configure, how):
    configure(HOT_KEY_ROWS.name, 5)
    log_df = make_df(spark, enumerate([1] * 9 + [2] * 9 + [3, 4, None]), "a INT, k INT")
    lookup_df = make_df(spark, enumerate([1, 3, 5, None]), "b INT, k INT")
    assert rows(skew_aware_lookup_join(log_df, lookup_df, "k", how)) == rows(
        log_df.dropna().join(lookup_df, "k", how)
    )


def test_detects_all_hot_keys_when_there_are_many(spark):
    log_df = spark.range(100_000).selectExpr("if(id < 90000, id % 1500, id) AS id")
    assert detect_hot_keys(log_df, "id", 50) == list(range(1_500))


def test_selects_dominant_hot_keys_when_broadcast_limit_is_exceeded(spark, configure):
    configure(BROADCAST_KEYS.name, 10)
    log_df = spark.range(1_000).selectExpr("if(id < 400, id % 2, id % 30) AS id")
    assert detect_hot_keys(log_df, "id", 5) == [0, 1]


def test_skewed_key_is_detected_and_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_KEY_ROWS.name, 2_000)
    log_df = spark.range(0, 48_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    assert detect_hot_keys(log_df, "id", 2_000) == [0]
    joined_df = skew_aware_lookup_join(log_df, spark.range(48_000), "id", "inner")
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.sum() == 48_000 and partition_sizes.max() < 12_000


@pytest.mark.parametrize("value", ["id", "1L AS id"])
def test_profile_loan_join_spreads_hot_user_across_partitions(spark, configure, value):
    configure(HOT_KEY_ROWS.name, 10_000)
    hot_user_df = spark.range(0, 300, numPartitions=1).selectExpr("7L AS userid", value)
    joined_df = join_profiles(
        {"user_info": hot_user_df, "loan_time": hot_user_df.toDF("userid", "loan_time")}
    )
    partition_sizes = (
        joined_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert (
        partition_sizes.sum() == 300 * 300
        and partition_sizes.max() < partition_sizes.sum() / 2
    )


def test_replicates_smaller_side_when_key_is_hot_on_both_sides(spark):
    sides = [
        spark.range(size).selectExpr("7 AS k", f"id AS v{size}") for size in (40, 5_000)
    ]
    salting_plan = skew._build_salting_plan(sides, "k", [0, 1])
    salted_counts = [
        skew._salt(side, salting_plan, "k", index).count()
        for index, side in enumerate(sides)
    ]
    assert salted_counts == [4 * 40, 5_000]
