"""Data-quality audits and log monitoring."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import audits, log_monitoring
from creditloom.plans.features import DEFAULT_FEATURE_OPTIONS
from creditloom.queries.features import FEATURES_NULLABLE_SQL, FEATURES_ZERO_FILLED_SQL
from creditloom.queries.history import ALL_LOGS_SQL
from creditloom.queries.shared import (
    APPLICANTS_SQL,
    LABELS_SQL,
    format_each,
    load_labels,
)
from creditloom.schemas import FILE_SCHEMAS, LOG_TIME_COLUMNS
from creditloom.sources.tables import load_tables


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user counts and overdue rates by the combination of sources that users appear in."""
    return audits.source_coverage(load_tables(spark, data_dir, FILE_SCHEMAS))


_ROWS_SQL = format_each(
    "SELECT '{0}' AS table_name, * FROM {0}", FILE_SCHEMAS, " UNION ALL BY NAME "
)
_FLAGS_SQL = ", ".join(
    f"bool_or(table_name = '{table}') AS {flag}"
    for flag, table in audits.COVERAGE_FLAGS.items()
)
SOURCE_COVERAGE_SQL = f"""
    SELECT {", ".join(audits.COVERAGE_FLAGS)}, count(*) AS users, count(label) AS labelled_users,
           count(*) FILTER (label = 1) AS positives, avg(label) AS overdue_rate,
           count(*) FILTER (splits = 2) AS mixed_split_users
    FROM (SELECT userid, {_FLAGS_SQL}, count(DISTINCT split) AS splits
          FROM ({_ROWS_SQL}) WHERE userid IS NOT NULL GROUP BY userid)
    LEFT JOIN ({LABELS_SQL}) USING (userid)
    GROUP BY ALL
"""


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting rows.

    Such rows would fan out profile joins, make labels ambiguous or inflate sums.
    """
    return audits.find_duplicate_keys(load_tables(spark, data_dir, FILE_SCHEMAS))


_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, userid, count(*) AS row_count,
               count(DISTINCT row({format_each("if(isnan({0}), NULL, {0})", schema.names)}))
                   AS distinct_rows
        FROM {name} WHERE userid IS NOT NULL GROUP BY userid"""
    for name, schema in FILE_SCHEMAS.items()
)
REPEATED_KEY_AUDIT_SQL = f"""
    SELECT *, table_name NOT IN {tuple(LOG_TIME_COLUMNS)} AND distinct_rows > 1 AS is_conflict
    FROM ({_ROW_COUNTS_SQL})
    WHERE row_count > if(table_name IN {tuple(LOG_TIME_COLUMNS)}, distinct_rows, 1)
"""


def mode_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the nullable and the zero-filled features, column by column."""
    return audits.compare_feature_modes(load_tables(spark, data_dir))


_COMPARISON_SQL = """
    SELECT '{0}' AS column_name, count(*) FILTER (a IS NOT DISTINCT FROM b) AS same_users,
           count(b) FILTER (a IS NULL) AS filled_users,
           count(a) FILTER (b IS NULL) AS emptied_users, count(*) FILTER (a <> b) AS changed_users
    FROM (SELECT gaps.{0} AS a, zeros.{0} AS b FROM gaps JOIN zeros USING (userid))
"""
MODE_DIFFERENCES_SQL = f"""
    WITH gaps AS ({FEATURES_NULLABLE_SQL}), zeros AS ({FEATURES_ZERO_FILLED_SQL})
    {format_each(_COMPARISON_SQL, [*DEFAULT_FEATURE_OPTIONS.numeric, "active_indicators"], " UNION ALL ")}
"""


def label_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applicants who would be mislabelled if labels were joined by row position."""
    return audits.audit_label_alignment(
        load_tables(spark, data_dir), load_labels(spark, data_dir)
    )


LABEL_ALIGNMENT_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS key_order, count(*) AS pairs,
               count(*) FILTER (a.userid = b.userid) AS same_user,
               count(*) FILTER (a.userid <> b.userid AND a.label IS NULL) AS unlabelled,
               count(*) FILTER (a.userid <> b.userid AND a.label <> b.label) AS wrong_label,
               count(*) FILTER (a.userid <> b.userid AND a.label = b.label) AS lucky_label
        FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS place
              FROM ({APPLICANTS_SQL}) LEFT JOIN ({LABELS_SQL}) USING (userid)) a
        JOIN (SELECT *, row_number() OVER (ORDER BY userid) AS place FROM ({LABELS_SQL})) b
        USING (place)"""
    for name, order in {"numeric": "userid", "text": "userid::VARCHAR"}.items()
)


def heavy_log_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users, such as bots or shared accounts, with at least 0.5% of a log's rows."""
    return log_monitoring.find_heavy_users(
        load_tables(spark, data_dir, LOG_TIME_COLUMNS)
    )


HEAVY_LOG_USERS_SQL = f"""
    SELECT table_name, userid, count(*) AS estimated_rows,
           sum(count(*)) OVER (PARTITION BY table_name)::BIGINT AS table_rows
    FROM ({ALL_LOGS_SQL}) WHERE userid IS NOT NULL GROUP BY table_name, userid
    QUALIFY 200 * estimated_rows >= table_rows
"""


def approximate_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each log's distinct users, per delivery and cumulatively, using HLL sketches."""
    return log_monitoring.estimate_active_users(
        load_tables(spark, data_dir, LOG_TIME_COLUMNS)
    )
