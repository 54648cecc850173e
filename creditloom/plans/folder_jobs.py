"""Pipelines that ingest a folder of text files from mixed sources.

They run in stages, each of which publishes one subfolder of the output folder:

``buf``      per-user summaries, the accepted profile and loan records, and a quarantine table
``result``   the wide file
``labels``   the accepted label records and their quarantine table
``scoring``  the model and the score file (see :mod:`creditloom.plans.scoring`)

A failed stage aborts the job and publishes nothing. A restart reuses every stage that completed
with the same input files and settings, and reruns the others.
"""

from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.columns import string_array
from creditloom.operators.frames import union_all
from creditloom.operators.joins import build_wide_table
from creditloom.operators.rollups import build_user_summaries, build_aggregate_exprs
from creditloom.plans.scoring import (
    PRODUCTION_SETTINGS,
    ScoringSettings,
    read_output,
    train_from_wide_table,
)
from creditloom.plans.wide_table import wide_table
from creditloom.schemas import (
    BILL_COLUMNS,
    BROWSE_VALUES,
    FILE_SCHEMAS,
    KEY,
    OVERDUE,
    PROFILE_COLUMNS,
    USER_SUMMARIES,
)
from creditloom.sources.mixed_folder import (
    APPLICANT_SOURCES,
    get_accepted_tables,
    validate_records,
    exclude_sources,
    fingerprint,
    list_files,
    read_tagged_records,
    get_rejected_records,
    split_by_source,
    list_hidden_files,
)
from creditloom.sources.result_files import read_wide, write_wide
from creditloom.sources.tables import save_tables, get_table_path, write_tables
from creditloom.storage.folders import run_stage
from creditloom.storage.scratch import materialize, scratch_scope

_STAGED_SCHEMAS = {"summaries": USER_SUMMARIES, **FILE_SCHEMAS}
_LABEL_SOURCES = {"overdue": OVERDUE}


def build_wide_from_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the wide table from a folder as one lazy plan, which fails on any malformed record."""
    return wide_table(split_by_source(read_tagged_records(spark, input_dir)))


def preaggregate_logs(validated_df: DataFrame) -> DataFrame:
    """Pre-aggregate validated records without changing the resulting summaries or quarantine.

    Each user's accepted bills are reduced to one row of maxima and their browsing to one row of
    sums. All other records pass through unchanged. Materializing this small table lets a single
    scan of the text files serve every output.
    """
    passthrough_columns = ["file_name", "record_text", *PROFILE_COLUMNS, "loan_time"]
    is_log = F.expr("accepted AND source IN ('bill', 'browse')")
    passthrough_key = F.when(
        ~is_log,
        F.struct(F.monotonically_increasing_id().alias("id"), *passthrough_columns),
    )
    aggregates = build_aggregate_exprs(
        [*BILL_COLUMNS, "tm_encode_2"], "max({0})"
    ) | build_aggregate_exprs(BROWSE_VALUES, "sum({0})")
    aggregated_df = (
        validated_df.withColumn("record", passthrough_key)
        .groupBy(KEY, "source", "accepted", "record")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()))
    )
    return aggregated_df.select("*", "record.*").drop("record", "id")


def summarize_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the ``buf`` stage and return its summaries, one row per applicant."""
    _run_summary_stage(spark, input_dir, output_dir)
    return _read_staged(spark, f"{output_dir}/buf", "summaries")


def run_wide_table_pipeline(
    spark: SparkSession, input_dir: str, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Run the ``buf`` and ``result`` stages, then read back and return the wide file."""
    _merge(
        spark, output_dir, _run_summary_stage(spark, input_dir, output_dir), single_file
    )
    return read_wide(spark, f"{output_dir}/result")


@scratch_scope()
def folder_to_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: ScoringSettings = PRODUCTION_SETTINGS,
) -> DataFrame:
    """Run all four stages and return the scores of all applicants."""
    inputs = _run_summary_stage(spark, input_dir, output_dir)
    _merge(spark, output_dir, inputs, settings.single_file)

    def write_labels(staging_dir: str) -> None:
        validated_df = materialize(
            validate_records(read_tagged_records(spark, input_dir), _LABEL_SOURCES)
        )
        rejected_df = get_rejected_records(validated_df, _LABEL_SOURCES)
        write_tables(
            {
                **get_accepted_tables(validated_df, _LABEL_SOURCES),
                "quarantine": rejected_df,
            },
            staging_dir,
        )

    def train_and_score(staging_dir: str) -> None:
        labels = _read_staged(spark, f"{output_dir}/labels", "overdue")
        train_from_wide_table(
            read_wide(spark, f"{output_dir}/result"), labels, settings
        ).write(staging_dir)

    run_stage(spark, f"{output_dir}/labels", inputs, write_labels)
    run_stage(
        spark, f"{output_dir}/scoring", inputs | asdict(settings), train_and_score
    )
    return read_output(spark, output_dir, "scores")


@scratch_scope()
def folder_to_typed_tables(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish the four applicant tables and a quarantine under ``tables``; return per-file counts.

    Each record is counted as ``accepted``, ``rejected`` or, for non-applicant sources, ``skipped``.
    ``users`` is the number of distinct users among the accepted records. Files that Spark cannot
    open are listed in the ``unread_files`` table.
    """
    tagged_df = read_tagged_records(spark, input_dir)
    rejected_text = F.expr("CASE WHEN NOT accepted THEN record_text END")
    validated_df = materialize(
        validate_records(tagged_df).withColumn("record_text", rejected_text)
    )
    skipped_df = exclude_sources(tagged_df, APPLICANT_SOURCES)
    unread_files = list_hidden_files(spark, input_dir)
    outputs = get_accepted_tables(validated_df) | {
        "quarantine": get_rejected_records(validated_df),
        "files": _count_records_per_file(
            list_files(spark, input_dir), validated_df, skipped_df
        ),
        "unread_files": spark.range(1).select(
            F.explode(string_array(unread_files)).alias("file_name")
        ),
    }
    return save_tables(outputs, f"{output_dir}/tables")["files"]


def _count_records_per_file(
    files: DataFrame, validated_df: DataFrame, skipped_df: DataFrame
) -> DataFrame:
    file_keys = ["file_name", "source"]
    per_user = validated_df.groupBy(*file_keys, "accepted", KEY).count()
    partial_counts = [
        files.select(*file_keys),
        skipped_df.selectExpr(*file_keys, "1L AS skipped"),
        per_user.selectExpr(
            *file_keys,
            "if(accepted, count, 0) AS accepted",
            "if(accepted, 0, count) AS rejected",
            "bigint(accepted) AS users",
        ),
    ]
    count_columns = ["accepted", "rejected", "skipped", "users"]
    per_file = (
        union_all(partial_counts)
        .groupBy(*file_keys)
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns))
    )
    return per_file.selectExpr(
        *file_keys, "accepted + rejected + skipped AS record_count", *count_columns
    )


def _run_summary_stage(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, Any]:
    """Run the ``buf`` stage and return the fingerprint of its input files."""

    @scratch_scope()
    def write_stage(staging_dir: str) -> None:
        aggregated_df = materialize(
            preaggregate_logs(validate_records(read_tagged_records(spark, input_dir)))
        )
        tables = get_accepted_tables(aggregated_df)
        outputs = {
            "summaries": build_user_summaries(tables),
            "user_info": tables["user_info"],
            "loan_time": tables["loan_time"],
            "quarantine": get_rejected_records(aggregated_df),
        }
        write_tables(outputs, staging_dir)

    inputs = fingerprint(spark, input_dir)
    run_stage(spark, f"{output_dir}/buf", inputs, write_stage)
    return inputs


def _merge(
    spark: SparkSession, output_dir: str, inputs: dict[str, Any], single_file: bool
) -> None:
    def write_stage(staging_dir: str) -> None:
        table_names = ("summaries", "user_info", "loan_time")
        staged_tables = {
            name: _read_staged(spark, f"{output_dir}/buf", name) for name in table_names
        }
        write_wide(build_wide_table(staged_tables), staging_dir, single_file)

    run_stage(
        spark,
        f"{output_dir}/result",
        inputs | {"single_file": single_file},
        write_stage,
    )


def _read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(_STAGED_SCHEMAS[name]).parquet(
        get_table_path(folder, name)
    )
