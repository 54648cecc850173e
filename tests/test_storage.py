"""Tests for result publishing, scratch tables and upsert tables."""

from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.operators.rollups import rollup_sum
from creditloom.plans.current_profiles import ProfileStore
from creditloom.plans.wide_table import WideTableStore, wide_table
from creditloom.schemas import LONG, build_schema
from creditloom.session import run_concurrent_jobs
from creditloom.sources.tables import load_tables, save_table
from creditloom.storage import upserts
from creditloom.storage.folders import exists, write_json
from creditloom.storage.scratch import materialize, scratch_scope, get_shared_folder
from creditloom.storage.upserts import (
    UpsertTable,
    TableVersion,
    append_batch_idempotent,
)
from tests.comparison import rows
from tests.samples import make_df

COUNTS_SCHEMA = build_schema(userid=LONG, n=LONG)


def counter(spark, path):
    return UpsertTable(
        spark, str(path), COUNTS_SCHEMA, lambda df: rollup_sum(df, "userid", ["n"]), 2
    )


def make_counts_df(spark, *pairs):
    return make_df(spark, pairs, "userid LONG, n LONG")


def test_rerun_replaces_result_and_backs_up_previous_one(spark, tmp_path):
    save_table(spark.range(1), str(tmp_path / "result"))
    assert save_table(spark.range(2), str(tmp_path / "result")).count() == 2
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_failed_write_keeps_previous_result_and_removes_staging_dir(spark, tmp_path):
    save_table(spark.range(3), str(tmp_path / "result"))
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('broken')) AS id"
    )
    with pytest.raises(Exception, match="broken"):
        save_table(failing_df.coalesce(1), str(tmp_path / "result"))
    assert [entry.name for entry in tmp_path.iterdir()] == ["result"]
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    write_json(spark, str(tmp_path / "a.json"), 1)
    with pytest.raises(FileExistsError):
        write_json(spark, str(tmp_path / "a.json"), 2)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrent_jobs(spark, materialize, [spark.range(5)])
        files = scoped_df.inputFiles()
        assert scoped_df.count() == 5
        assert all(
            get_shared_folder(spark).removeprefix("file:") in path for path in files
        )
    assert not any(exists(spark, path) for path in files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_is_idempotent_across_replays_and_compaction(spark, tmp_path):
    assert rows(counter(spark, tmp_path).read()) == []
    for batch_id in [3, 0, 3, 1, 0, 2, 7]:
        batch_df = make_counts_df(spark, (9, 1), (batch_id, 5))
        counter(spark, tmp_path).upsert(batch_df, [batch_id])
    table = counter(spark, tmp_path)
    assert rows(table.read()) == [(0, 5), (1, 5), (2, 5), (3, 5), (7, 5), (9, 5)]
    assert len(table.version().parts) == 2 and len(table.unused_parts()) == 5
    with pytest.raises(ValueError, match="applied batches"):
        table.upsert(make_counts_df(spark), [3, 4])


def test_failure_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def fail_commit(*args):
        raise RuntimeError("stopped")

    counter(spark, tmp_path).upsert(make_counts_df(spark, (1, 1)), [0])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(upserts, "write_json", fail_commit)
        counter(spark, tmp_path).upsert(make_counts_df(spark, (1, 10), (2, 10)), [1])
    assert rows(counter(spark, tmp_path).read()) == [(1, 1)]
    counter(spark, tmp_path).upsert(make_counts_df(spark, (1, 10), (2, 10)), [1])
    assert rows(counter(spark, tmp_path).read()) == [(1, 11), (2, 10)]


@given(st.lists(st.sets(st.integers(-5, 20))))
def test_batch_ranges_contain_exactly_the_applied_ids(commits):
    version = TableVersion()
    for batch_ids in commits:
        version = TableVersion(batch_ranges=version.ranges_with(batch_ids))
    applied_ids = set().union(*commits)
    assert {
        batch_id for batch_id in range(-7, 23) if version.includes(batch_id)
    } == applied_ids
    assert len(version.batch_ranges) == sum(
        batch_id - 1 not in applied_ids for batch_id in applied_ids
    )


def test_append_batch_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "log")
    for batch_id in [0, 1, 0]:
        append_batch_idempotent(make_counts_df(spark, (batch_id, 1)), path, batch_id)
    assert rows(spark.read.parquet(path)) == [(0, 1, 0), (1, 1, 1)]


def test_wide_store_handles_out_of_order_and_replayed_deliveries(
    spark, dirty_dir, tmp_path
):
    raw_tables = load_tables(spark, dirty_dir)
    store = WideTableStore(spark, str(tmp_path))
    for condition in ["delivery = 3", "delivery < 1", "delivery = 3", "delivery >= 0"]:
        store.apply_deliveries(
            {name: df.filter(condition) for name, df in raw_tables.items()}
        )
    assert rows(store.read()) == rows(wide_table(raw_tables))
    assert store.summaries.version().number == 3


def test_replayed_delivery_with_different_rows_is_rejected(spark, dirty_dir, tmp_path):
    raw_tables = load_tables(spark, dirty_dir)
    store = WideTableStore(spark, str(tmp_path))
    store.apply_deliveries(raw_tables)
    modified_df = raw_tables["loan_time"].withColumn(
        "loan_time", F.expr("loan_time + int(delivery = 2)")
    )
    with pytest.raises(
        ValueError, match=r"deliveries \[2\] were applied before, with other rows"
    ):
        store.apply_deliveries(raw_tables | {"loan_time": modified_df})


def test_replaying_old_delivery_does_not_overwrite_newer_profile(spark, tmp_path):
    def make_delivery(delivery_id, sex, loan_time):
        profile = {"userid": 1, "sex": sex, "delivery": delivery_id}
        loan = {"userid": 1, "loan_time": loan_time, "delivery": delivery_id}
        return make_df(spark, [profile], "user_info"), make_df(
            spark, [loan], "loan_time"
        )

    store = ProfileStore(spark, str(tmp_path))
    for delivery in [
        make_delivery(1, 2, 900),
        make_delivery(2, 1, None),
        make_delivery(1, 2, 900),
    ]:
        store.upsert(*delivery)
    assert rows(store.read().select("sex", "loan_time", "loan_delivery")) == [
        (1, None, 2)
    ]
