"""Tests for the command-line interface, using the five-user sample dataset."""

import json

import pytest

from creditloom import cli
from creditloom.models.prediction import load_model
from creditloom.plans.folder_jobs import summarize_folder
from creditloom.plans.scoring import read_output
from creditloom.streaming.summaries import FolderIntake
from tests.comparison import rows
from tests.samples import FIVE_USER_FILES, FIVE_USER_WIDE_LINES, read_lines, write_files


def test_trains_and_then_scores_with_the_saved_model(spark, split_dir, tmp_path):
    score_dir = tmp_path / "first"
    predict_dir = tmp_path / "second"
    cli.main(
        [
            "score",
            str(split_dir),
            str(score_dir),
            "--model=logistic",
            "--bank",
            "--single-file",
        ]
    )
    report_df = read_output(spark, str(score_dir), "evaluation")
    assert rows(report_df.select("class_name")) == [("0",), ("1",), ("weighted",)]

    cli.main(
        [
            "predict",
            str(score_dir / "scoring" / "model"),
            str(split_dir),
            str(predict_dir),
        ]
    )
    assert set(read_lines(score_dir / "scoring" / "result")) < set(
        read_lines(predict_dir / "result")
    )


def test_loads_tables_and_queries_them(spark, split_dir, tmp_path):
    cli.main(["load", str(split_dir), str(tmp_path), "--delivery=1"])
    cli.main(
        [
            "query",
            "rollups.browse_totals",
            str(tmp_path / "tables"),
            str(tmp_path / "totals"),
        ]
    )
    totals_df = spark.read.parquet(str(tmp_path / "totals" / "answer"))
    assert rows(totals_df) == [(1, 150, 5), (10, 7, 2), (11, 3, 3)]


def test_scores_a_mixed_folder_with_overridden_production_settings(
    spark, mixed_dir, tmp_path
):
    journal_dir = tmp_path / "journal"
    cli.main(
        [
            "score-folder",
            str(mixed_dir),
            str(tmp_path),
            "--rounds=2",
            f"--journal={journal_dir}",
        ]
    )
    assert sorted(read_lines(tmp_path / "result")) == FIVE_USER_WIDE_LINES
    assert len(list(journal_dir.glob("trees/*.json"))) == 2
    settings = json.loads((journal_dir / "run.json").read_text())["settings"]
    assert (settings["rounds"], settings["max_depth"], settings["l2_penalty"]) == (
        2,
        10,
        300,
    )


def test_validates_and_watches_a_mixed_folder(spark, mixed_dir, tmp_path, capsys):
    # Synthetic record with a malformed key.
    write_files(mixed_dir, {"loan_more.txt": "u7,1"})
    cli.main(["validate", str(mixed_dir), str(tmp_path)])
    assert "bad_key" in capsys.readouterr().out
    cli.main(["watch", str(mixed_dir), str(tmp_path / "live"), "--table=summaries"])
    assert FolderIntake(spark, str(tmp_path / "live")).read().count() == 5


def test_unknown_query_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no query 'rollups.nothing'"):
        cli.main(["query", "rollups.nothing", str(tmp_path), str(tmp_path / "out")])


@pytest.mark.parametrize("in_pieces", [False, True])
def test_streaming_matches_batch_for_flat_and_partitioned_layouts(
    spark, tmp_path, in_pieces
):
    landing_dir = tmp_path / "landing"
    # The last file is synthetic, with special characters in its name and a malformed record.
    for name, text in (FIVE_USER_FILES | {"loan_50% a+b.txt": "u7,1"}).items():
        partition_dir = landing_dir / f"file_name={name.replace('%', '%25')}"
        write_files(
            *(
                (partition_dir, {"part-0": text})
                if in_pieces
                else (landing_dir, {name: text})
            )
        )
    cli.main(["watch", str(landing_dir), str(tmp_path / "live"), "--table=summaries"])
    streamed_rows = rows(FolderIntake(spark, str(tmp_path / "live")).read())
    assert (
        streamed_rows
        == rows(summarize_folder(spark, str(landing_dir), str(tmp_path)))
        != []
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "live" / "quarantine"))
    assert rows(quarantine_df.select("file_name")) == [("loan_50% a+b.txt",)]


def test_query_persists_and_reuses_state_in_output_dir(spark, dirty_dir, tmp_path):
    results = []
    for _ in range(2):
        cli.main(
            ["query", "wide_table.incremental_wide_merge", dirty_dir, str(tmp_path)]
        )
        results.append(rows(spark.read.parquet(str(tmp_path / "answer"))))
        assert len(list(tmp_path.glob("wide/versions/*.json"))) == 2
    assert results[0] == results[1]


def test_training_query_applies_overrides_and_saves_model(spark, dirty_dir, tmp_path):
    query_name = "training.train_regularized_ensemble"
    cli.main(["query", query_name, dirty_dir, str(tmp_path), "--rounds=2"])
    settings = load_model(spark, str(tmp_path / "model"))[1]["settings"]["boosting"]
    assert (settings["rounds"], settings["l2_penalty"]) == (2, 1)
    with pytest.raises(SystemExit, match="takes no boosting settings"):
        cli.main(
            ["query", "rollups.browse_totals", dirty_dir, str(tmp_path), "--rounds=2"]
        )
