"""Check that the data collected to the driver during training does not grow with input size."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from creditloom.models.binning import search_quantiles
from creditloom.models.boosting import run_boosting_on_binned, run_boosting
from creditloom.models.histograms import BinnedRows
from creditloom.models.objective import QUICK_PARAMS
from creditloom.models.stumps import StumpParams, boost_stumps
from creditloom.storage import scratch
from tests.samples import TRAINING_FEATURES, pandas_to_spark, training_rows


@pytest.fixture
def answers(spark, monkeypatch, many_partitions):
    """Record the size in bytes of each partial result collected from executors, grouped by pass."""
    dataframe_cls = type(spark.range(0))
    sizes_by_pass = []
    to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = to_arrow(df)
        if table.column_names == ["partial"]:
            sizes_by_pass.append(
                [len(payload) for payload in table["partial"].to_pylist()]
            )
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes_by_pass


def test_monitored_round_collects_splits_and_aucs_instead_of_histograms(spark, answers):
    df = pandas_to_spark(spark, training_rows(2_000)).repartition(4)
    with BinnedRows.build(
        df, TRAINING_FEATURES, 64, F.expr("userid % 5 = 0")
    ) as binned:
        answers.clear()
        (boosting_round,) = run_boosting_on_binned(
            binned, replace(QUICK_PARAMS, rounds=1, feature_fraction=1, subsample=0.8)
        ).rounds
    assert len(boosting_round.nodes) > 7 and boosting_round.ranking.val.auc > 0.7
    assert 0 < sum(map(sum, answers)) < 5_000


def test_stump_collected_bytes_are_independent_of_partition_count(spark, answers):
    def train(num_partitions):
        answers.clear()
        df = pandas_to_spark(spark, training_rows(400)).repartition(num_partitions)
        (stump,) = boost_stumps(df, TRAINING_FEATURES, StumpParams(rounds=1))
        return stump, sum(map(sum, answers))

    assert train(2) == train(6) and answers


def test_quantile_search_collects_only_buckets_containing_bin_edges(spark, answers):
    df = spark.range(1, 64_001, numPartitions=4).selectExpr(
        "id AS x", "double(NULL) AS unknown"
    )
    x_quantiles, null_quantiles = search_quantiles(
        df, ["x", "unknown"], 64, rank_error=0
    )
    assert (
        x_quantiles.values.tolist() == [1, *range(1_000, 64_001, 1_000)]
        and x_quantiles.count == 64_000
    )
    assert null_quantiles.values.size == null_quantiles.count == 0
    assert max(map(sum, answers)) < 4_000


@pytest.mark.parametrize("rows", [20_000, 200_000])
def test_stump_search_collects_only_candidate_buckets(spark, answers, rows):
    first_positive = rows // 3
    df = spark.range(rows, numPartitions=4).selectExpr(
        "double(id) AS x", f"int(id >= {first_positive}) AS label"
    )
    (stump,) = boost_stumps(df, ["x"], StumpParams(rounds=1))
    assert stump.threshold == first_positive
    assert sum(answers[-1]) < 1_000


def test_small_files_are_coalesced_to_one_partition_per_core(spark, configure):
    df = pandas_to_spark(spark, training_rows(2_000))
    single_tree_params = replace(QUICK_PARAMS, rounds=1)
    expected = run_boosting(df, TRAINING_FEATURES, single_tree_params)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    num_cores = spark.sparkContext.defaultParallelism
    with BinnedRows.build(
        df.repartition(3 * num_cores), TRAINING_FEATURES, 64
    ) as binned:
        assert binned.blocks.partitions == num_cores
        assert run_boosting_on_binned(binned, single_tree_params) == expected


def test_large_partitions_are_cached_without_coalescing(spark, configure, monkeypatch):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    monkeypatch.setattr(scratch, "_CACHED_PARTITION_BYTES", 100)
    num_files = 3 * spark.sparkContext.defaultParallelism
    table = scratch.CachedTable(spark.range(10_000, numPartitions=num_files))
    assert (table.partitions, table.rows.count()) == (num_files, 10_000)
    table.discard()
