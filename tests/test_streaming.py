"""Tests for streaming jobs with small micro-batches, restarts and mid-batch failures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.models.trees import TreeEnsemble, make_leaf_row, make_split_row
from creditloom.plans.folder_jobs import summarize_folder
from creditloom.plans.wide_table import wide_table
from creditloom.schemas import APPLICANT_TABLES, SECONDS_PER_DAY
from creditloom.sources.tables import STORED_SCHEMAS, load_tables
from creditloom.streaming.browsing import BrowseTotals, DailyBrowsing
from creditloom.streaming.job import stream_table
from creditloom.streaming.loan_scores import UserHistoryTable, LoanScoringJob
from creditloom.streaming.summaries import (
    FolderIntake,
    WideTable,
    stream_applicant_tables,
    stream_mixed_folder,
)
from tests.comparison import rows
from tests.samples import make_arrow_table, make_df, tables, write_files

DAY = SECONDS_PER_DAY


def add_source_file(source_dir: Path, table: pa.Table) -> None:
    """Add a Parquet file with a later modification time than all others in the directory."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    pq.write_table(table, source_dir / f"{file_index}.parquet")
    os.utime(
        source_dir / f"{file_index}.parquet", (10**9 + file_index, 10**9 + file_index)
    )


def add_source_rows(source_dir: Path, table_name: str, new_rows: list[tuple]) -> None:
    add_source_file(source_dir, make_arrow_table(new_rows, STORED_SCHEMAS[table_name]))


def stop_before_batch_commit(job, stream) -> None:
    """Fail the job after a batch's outputs are written but before Spark commits the batch."""
    apply_batch = job.apply_batch

    def apply_and_fail(batch, batch_id):
        apply_batch(batch, batch_id)
        raise RuntimeError("stopped")

    job.apply_batch = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream)
    job.apply_batch = apply_batch


def test_browse_totals_count_each_row_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "in"
    job = BrowseTotals(spark, str(tmp_path / "out"))
    add_source_rows(
        landing_dir,
        "browse_history",
        [(1, 900, 2**31 - 1, 5), (2, 5, None), (None, 5, 1, 1)],
    )
    stream = stream_table(spark, str(landing_dir), "browse_history", files_per_batch=1)
    stop_before_batch_commit(job, stream)
    assert rows(job.read()) == [(1, 2**31 - 1, 5, 1), (2, 0, 0, 1)]

    add_source_rows(
        landing_dir,
        "browse_history",
        [(1, None, 1, -1), (1, None, 1, -1), (3, 0, 7, 7)],
    )
    job.catch_up(stream)
    assert rows(job.read()) == [(1, 2**31 + 1, 3, 3), (2, 0, 0, 1), (3, 7, 7, 1)]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_lateness_depends_on_deliveries_not_batch_boundaries(
    spark, tmp_path, files_per_batch
):
    landing_dir = tmp_path / "in"
    job = DailyBrowsing(spark, str(tmp_path / "out"))
    events_by_file = [
        [(20 * DAY, 1), (0, 1)],
        [(DAY, 1), (40 * DAY, 2)],
        [(13 * DAY, 2), (13 * DAY - 1, 2)],
        [(20 * DAY, 5), (33 * DAY, 5)],
    ]
    for events in events_by_file:
        browse_rows = [
            (1, event_time, 10, None, "train", delivery)
            for event_time, delivery in events
        ]
        add_source_rows(
            landing_dir,
            "browse_history",
            [*browse_rows, (None, 99 * DAY, 1, 1, "train", 1)],
        )
    stream = stream_table(spark, str(landing_dir), "browse_history", files_per_batch)
    stop_before_batch_commit(job, stream)
    job.catch_up(stream)

    assert rows(job.read()) == [
        (1, 1, 10, 0, 0),
        (12, 0, 0, 0, 1),
        (13, 1, 10, 0, 0),
        (20, 1, 10, 0, 1),
        (33, 1, 10, 0, 0),
        (40, 1, 10, 0, 0),
    ]
    late_df = spark.read.parquet(str(tmp_path / "out" / "late")).select(
        "tm_encode_2", "delivery"
    )
    assert rows(late_df) == [(13 * DAY - 1, 2), (20 * DAY, 5)]


def test_out_of_order_delivery_is_quarantined_once_and_stream_continues(
    spark, tmp_path
):
    landing_dir = tmp_path / "in"
    job = DailyBrowsing(spark, str(tmp_path / "out"))
    for delivery in (2, 1, 3):
        add_source_rows(
            landing_dir,
            "browse_history",
            [(1, delivery * DAY, 10, 1, "train", delivery)],
        )
        stream = stream_table(spark, str(landing_dir), "browse_history")
        if delivery == 1:
            stop_before_batch_commit(job, stream)
        job.catch_up(stream)
    assert rows(job.read()) == [(2, 1, 10, 1, 0), (3, 1, 10, 1, 0)]
    out_of_order_df = spark.read.parquet(str(tmp_path / "out" / "out_of_order"))
    assert rows(out_of_order_df.select("tm_encode_2", "delivery")) == [(DAY, 1)]


def test_streaming_wide_table_matches_batch_result(spark, dirty_dir, tmp_path):
    for num_files, name in zip([3, 2, 3, 1], APPLICANT_TABLES):
        table = pq.read_table(f"{dirty_dir}/{name}.parquet")
        for file_index in range(num_files):
            add_source_file(
                tmp_path / "in" / f"{name}.parquet", table[file_index::num_files]
            )
    job = WideTable(spark, str(tmp_path / "out"))
    stream = stream_applicant_tables(spark, str(tmp_path / "in"), files_per_batch=1)
    stop_before_batch_commit(job, stream)
    job.catch_up(stream)
    assert rows(job.read()) == rows(wide_table(load_tables(spark, dirty_dir)))


def test_folder_ingestion_matches_batch_summaries(spark, mixed_dir, tmp_path):
    # The malformed records are synthetic test data.
    write_files(mixed_dir, {"bill_memo.txt": "junk junk", "notes.txt": "77,1"})
    job = FolderIntake(spark, str(tmp_path / "out"))
    stream = stream_mixed_folder(spark, str(mixed_dir))
    stop_before_batch_commit(job, stream)

    write_files(
        mixed_dir,
        {"browse_old.txt": "1,90,100,1 x,1,1,1 13,1,,2", "loan_2.txt": "1,300"},
    )
    os.utime(mixed_dir / "browse_old.txt", (10**9, 10**9))
    job.catch_up(stream)
    assert rows(job.read()) == rows(
        summarize_folder(spark, str(mixed_dir), str(tmp_path))
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert rows(quarantine_df.select("record_text")) == [
        ("junk",),
        ("junk",),
        ("x,1,1,1",),
    ]


def test_each_distinct_loan_is_scored_once(spark, tmp_path):
    history = UserHistoryTable.save(
        tables(spark, bill_detail=[(1, 100)]), str(tmp_path / "history")
    )
    model = TreeEnsemble.from_rows(
        [
            make_split_row(1, 1, "time", 50.0, False),
            make_leaf_row(1, 2, -1.0),
            make_leaf_row(1, 3, 1.0),
        ]
    )
    landing_dir = tmp_path / "in"
    job = LoanScoringJob(spark, str(tmp_path / "out"), history, model)
    add_source_rows(
        landing_dir, "loan_time", [(1, 120), (1, 120), (None, 5), (1, None)]
    )
    add_source_rows(landing_dir, "loan_time", [(1, 120), (1, 150), (2, 120), (None, 5)])
    stream = stream_table(spark, str(landing_dir), "loan_time", files_per_batch=1)
    stop_before_batch_commit(job, stream)
    job.catch_up(stream)

    assert rows(job.read().drop("probability")) == [
        (1, 120, -1),
        (1, 150, 1),
        (2, 120, 1),
    ]
    incomplete_df = spark.read.parquet(str(tmp_path / "out" / "incomplete"))
    assert rows(incomplete_df.select("userid", "loan_time")) == [
        (None, 5),
        (None, 5),
        (1, None),
    ]


def test_user_lookup_reads_only_matching_bucket(spark, tmp_path):
    source_tables = tables(spark, bill_detail=[(user, user) for user in range(40)])
    history = UserHistoryTable.save(source_tables, str(tmp_path / "history"), buckets=4)
    for file in tmp_path.glob("history/bucket=*/*.parquet"):
        if 7 not in pq.read_table(file)["userid"].to_pylist():
            # Corrupt the file so that the lookup fails if it reads it.
            file.write_bytes(b"not a table")
    user_history_df = history.of_users(make_df(spark, [(7,)], "userid LONG"))
    assert rows(user_history_df.select("userid", "tm_encode_3")) == [(7, 7)]
