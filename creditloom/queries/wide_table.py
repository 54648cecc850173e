"""Queries for the wide table and the other persisted per-user tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.frames import union_all
from creditloom.operators.ordering import with_row_number
from creditloom.plans.current_profiles import ProfileStore
from creditloom.plans.wide_table import (
    WideTableStore,
    preview_wide,
    stage_and_merge,
    wide_table,
)
from creditloom.queries.shared import (
    PROFILE_ORDER_SQL,
    WIDE_TABLE_SQL,
    format_each,
    resolve_output_path,
)
from creditloom.schemas import APPLICANT_TABLES, KEY, PROFILE_COLUMNS, WIDE_TABLE
from creditloom.sources.result_files import read_wide_lines, write_wide
from creditloom.sources.tables import Tables, load_tables
from creditloom.storage.scratch import new_output_path


def wide_table_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage per-user summaries, merge them into the zero-filled wide file, and read it back."""
    return stage_and_merge(
        load_tables(spark, data_dir), output_dir or new_output_path(spark, "wide")
    )


WIDE_TABLE_MERGE_SQL = WIDE_TABLE_SQL


def wide_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table rows of the five applicants with the lowest IDs."""
    return preview_wide(load_tables(spark, data_dir))


WIDE_TABLE_PREVIEW_SQL = f"{WIDE_TABLE_SQL} ORDER BY userid LIMIT 5"


def wide_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the wide table to ``result`` in lexicographic key order and return one row per line.

    ``text_order`` is the line's position in the output files, and ``numeric_order`` is the position
    it would have if the keys were sorted numerically.
    """
    path = resolve_output_path(spark, output_dir, "result")
    write_wide(
        wide_table(load_tables(spark, data_dir)), path, single_file, ordered=True
    )
    lines_df = with_row_number(read_wide_lines(spark, path), [KEY], "numeric_order")
    return lines_df.selectExpr(
        KEY, "line_no AS text_order", "numeric_order", "line_text"
    )


def incremental_wide_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest delivery into the ``wide`` table and report the change type per user.

    Earlier deliveries missing from the table are backfilled first; the others are not read. The
    merge is idempotent: a rerun changes nothing and returns the same report.
    """
    store = WideTableStore(spark, resolve_output_path(spark, output_dir, "wide"))
    tables = load_tables(spark, data_dir)
    last_applied = max(
        (end for _, end in store.summaries.version().batch_ranges), default=None
    )
    is_recent = (
        F.lit(True) if last_applied is None else F.col("delivery") >= last_applied
    )
    latest_delivery = _get_latest_delivery(_filter_tables(tables, is_recent))
    if latest_delivery is None:
        latest_delivery = _get_latest_delivery(tables) or 0
    store.apply_deliveries(
        _filter_tables(tables, (F.col("delivery") < latest_delivery) & store.lacks())
    )
    store.apply_deliveries(_filter_tables(tables, F.col("delivery") == latest_delivery))
    return store.changes(latest_delivery)


INCREMENTAL_WIDE_MERGE_SQL = f"""
    WITH newest AS (SELECT max(delivery) AS number
                    FROM ({format_each("SELECT delivery FROM {0}", APPLICANT_TABLES, " UNION ")})),
    {format_each("old_{0} AS (FROM {0} WHERE delivery < (FROM newest))", APPLICANT_TABLES)},
    earlier AS (WITH {format_each("{0} AS (FROM old_{0})", APPLICANT_TABLES)} {WIDE_TABLE_SQL})
    SELECT merged.*,
           CASE WHEN earlier.userid IS NULL THEN 'inserted'
                WHEN {format_each("earlier.{0} IS DISTINCT FROM merged.{0}", WIDE_TABLE.names, " OR ")}
                THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM ({WIDE_TABLE_SQL}) merged LEFT JOIN earlier USING (userid)
"""


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the earlier deliveries and then the latest one into the ``profiles`` table.

    The result holds the most recently delivered profile and loan time for each user.
    """
    store = ProfileStore(spark, resolve_output_path(spark, output_dir, "profiles"))
    tables = load_tables(spark, data_dir, ["user_info", "loan_time"])
    is_latest = F.col("delivery") == _get_latest_delivery(tables)
    for batch in (
        _filter_tables(tables, ~is_latest),
        _filter_tables(tables, is_latest),
    ):
        store.upsert(batch["user_info"], batch["loan_time"])
    return store.read()


PROFILE_UPSERT_SQL = f"""
    SELECT * FROM (
        SELECT userid, {", ".join(PROFILE_COLUMNS)}, delivery AS profile_delivery FROM user_info
        QUALIFY row_number() OVER (
            PARTITION BY userid ORDER BY delivery DESC, {PROFILE_ORDER_SQL}) = 1
    ) FULL JOIN (
        SELECT userid, loan_time, delivery AS loan_delivery FROM loan_time
        QUALIFY row_number() OVER (
            PARTITION BY userid ORDER BY delivery DESC, loan_time DESC NULLS LAST) = 1
    ) USING (userid)
    WHERE userid IS NOT NULL
"""


def _get_latest_delivery(tables: Tables) -> int | None:
    deliveries_df = union_all(df.select("delivery") for df in tables.values())
    return deliveries_df.agg(F.max("delivery")).first()[0]


def _filter_tables(tables: Tables, condition: Column) -> Tables:
    return {name: df.filter(condition) for name, df in tables.items()}
