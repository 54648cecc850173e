"""Tests for the multi-stage jobs on a mixed folder. The corrupt records here are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from creditloom.models.objective import QUICK_PARAMS
from creditloom.plans import folder_jobs
from creditloom.plans.folder_jobs import (
    build_wide_from_folder,
    folder_to_scores,
    folder_to_typed_tables,
    run_wide_table_pipeline,
    summarize_folder,
)
from creditloom.plans.scoring import ScoringSettings
from tests.comparison import rows
from tests.samples import FIVE_USER_WIDE_LINES, read_lines, write_files

EXTRANEOUS_FILES = {
    "usersID_test.txt": "99\n",
    "Loan_copy.txt": "98,5\n",
    "blank.txt": "\n \n",
    "loan_time_more.txt": "userid,loan_time\n01,300 01,300 *,1 *,1\n",
}


def fail(*arguments):
    raise RuntimeError("stopped")


def list_part_files(folder: Path) -> list[Path]:
    return sorted(folder.rglob("part-*"))


def test_two_stage_pipeline_writes_wide_file(spark, mixed_dir, tmp_path):
    expected = rows(build_wide_from_folder(spark, str(mixed_dir)))
    write_files(mixed_dir, EXTRANEOUS_FILES)
    assert (
        rows(run_wide_table_pipeline(spark, str(mixed_dir), str(tmp_path / "out")))
        == expected
    )
    assert sorted(read_lines(tmp_path / "out" / "result")) == FIVE_USER_WIDE_LINES


def test_first_stage_preserves_duplicate_loans_and_rejected_records(
    spark, mixed_dir, tmp_path
):
    summaries_df = summarize_folder(
        spark, str(write_files(mixed_dir, EXTRANEOUS_FILES)), str(tmp_path / "out")
    )
    counts_df = summaries_df.select("userid", "profile_records", "loan_records")
    assert rows(counts_df) == [(1, 1, 3), (2, 1, 1), (10, 1, 1), (11, 1, 1), (12, 0, 1)]

    staging_dir = tmp_path / "out" / "buf"
    loans_df = spark.read.parquet(str(staging_dir / "loan_time.parquet"))
    assert rows(loans_df.filter("userid = 1")) == [(1, 300)] * 3
    quarantine_df = spark.read.parquet(str(staging_dir / "quarantine.parquet"))
    assert rows(quarantine_df.select("record_text")) == [
        ("*,1",),
        ("*,1",),
        ("userid,loan_time",),
    ]


def test_failed_first_stage_aborts_job_and_reruns_on_restart(
    spark, mixed_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folder_jobs, "write_tables", fail)
        run_wide_table_pipeline(spark, str(mixed_dir), str(output_dir))
    assert not (output_dir / "buf").exists() and not (output_dir / "result").exists()

    write_files(output_dir / "buf", {"part-0": "left by a killed run"})
    run_wide_table_pipeline(spark, str(mixed_dir), str(output_dir))
    assert sorted(read_lines(output_dir / "result")) == FIVE_USER_WIDE_LINES


def test_restart_reuses_the_first_stage_until_the_input_changes(
    spark, mixed_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folder_jobs, "write_wide", fail)
        run_wide_table_pipeline(spark, str(mixed_dir), str(output_dir))
    staged_files = list_part_files(output_dir / "buf")

    run_wide_table_pipeline(spark, str(mixed_dir), str(output_dir))
    assert list_part_files(output_dir / "buf") == staged_files
    assert sorted(read_lines(output_dir / "result")) == FIVE_USER_WIDE_LINES

    write_files(mixed_dir, {"loan_time_new.txt": "13,1"})
    assert run_wide_table_pipeline(spark, str(mixed_dir), str(output_dir)).count() == 6


def test_typed_table_load_reports_record_counts_per_file(spark, mixed_dir, tmp_path):
    audit_df = folder_to_typed_tables(
        spark, str(write_files(mixed_dir, EXTRANEOUS_FILES)), str(tmp_path)
    )
    counts_by_file = {name: counts for name, _, *counts in rows(audit_df)}
    assert counts_by_file["loan_time_more.txt"] == [5, 2, 3, 0, 1]
    assert counts_by_file["bill_detail_train.txt"] == [3, 3, 0, 0, 2]
    assert counts_by_file["overdue_train.txt"] == [3, 0, 0, 3, 0]
    assert counts_by_file["blank.txt"] == [0, 0, 0, 0, 0]
    browse_df = spark.read.parquet(str(tmp_path / "tables" / "browse_history.parquet"))
    assert rows(browse_df) == [
        (1, 90, 100, 1),
        (1, 95, 50, 4),
        (10, 80, 7, 2),
        (11, 70, 3, 3),
    ]


def test_reports_hidden_files_skipped_by_spark(spark, mixed_dir, tmp_path, caplog):
    write_files(mixed_dir, {"_notes": "1,2", ".memo": "3,4", "_SUCCESS": ""})
    folder_to_typed_tables(spark, str(mixed_dir), str(tmp_path))
    unread_files_df = spark.read.parquet(
        str(tmp_path / "tables" / "unread_files.parquet")
    )
    assert (
        rows(unread_files_df) == [(".memo",), ("_notes",)]
        and ".memo, _notes" in caplog.text
    )


def test_scoring_stage_reruns_only_when_settings_change(spark, mixed_dir, tmp_path):
    output_dir = tmp_path / "out"
    settings = ScoringSettings(boosting=replace(QUICK_PARAMS, rounds=1))
    scores_df = folder_to_scores(spark, str(mixed_dir), str(output_dir), settings)
    assert dict(rows(scores_df.select("userid", "label"))) == {
        1: 0,
        2: 1,
        10: 0,
        11: None,
        12: None,
    }
    initial_files = list_part_files(output_dir)

    folder_to_scores(spark, str(mixed_dir), str(output_dir), settings)
    assert list_part_files(output_dir) == initial_files
    folder_to_scores(
        spark, str(mixed_dir), str(output_dir), replace(settings, model="logistic")
    )
    assert set(list_part_files(output_dir / "result")) <= set(initial_files)
    assert not set(list_part_files(output_dir / "scoring")) & set(initial_files)
