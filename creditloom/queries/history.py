"""Point-in-time features and audits relative to the loan timestamp."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import history
from creditloom.plans.features import POINT_IN_TIME_OPTIONS
from creditloom.queries.features import feature_output_sql, save_features
from creditloom.queries.shared import (
    DERIVED_SQL,
    MAXIMUM_SQL,
    TOTAL_SQL,
    format_each,
    summary_sql,
)
from creditloom.schemas import BILL_AMOUNTS, BROWSE_VALUES, LOG_TIME_COLUMNS
from creditloom.sources.tables import load_table, load_tables

LOAN_TIMES_SQL = """
    SELECT userid, max(loan_time) AS granted FROM loan_time
    WHERE userid IS NOT NULL AND loan_time > 0 GROUP BY userid
"""
ALL_LOGS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{log}' AS table_name, {time_col} AS logged, * FROM {log}"
    for log, time_col in LOG_TIME_COLUMNS.items()
)


def _as_of_loan_sql(log: str) -> str:
    return f"""(SELECT * FROM {log} JOIN ({LOAN_TIMES_SQL}) USING (userid)
                WHERE {LOG_TIME_COLUMNS[log]} BETWEEN 1 AND granted)"""


def point_in_time_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save nullable features computed only from data available when each loan was granted."""
    return save_features(spark, data_dir, POINT_IN_TIME_OPTIONS, output_dir)


POINT_IN_TIME_FEATURES_SQL = feature_output_sql(
    f"""SELECT *, {DERIVED_SQL}
        FROM ({summary_sql(*map(_as_of_loan_sql, ["bill_detail", "browse_history"]))})""",
    POINT_IN_TIME_OPTIONS,
)


def latest_bills_before_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest bill as of the loan time, rather than maxima across bills."""
    tables = load_tables(spark, data_dir, ["bill_detail", "loan_time"])
    return history.get_latest_bills_before_loan(tables)


LATEST_BILLS_BEFORE_LOAN_SQL = f"""
    SELECT * EXCLUDE (delivery)
    FROM (SELECT userid, tm_encode_3, bank_id,
                 {format_each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", BILL_AMOUNTS)},
                 repay_state, granted - tm_encode_3 AS age_seconds, delivery
          FROM {_as_of_loan_sql("bill_detail")} WHERE bank_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY userid, bank_id
        ORDER BY tm_encode_3 DESC, delivery DESC,
                 {format_each("{0} DESC NULLS LAST", [*BILL_AMOUNTS, "repay_state"])}) = 1
"""


def recent_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute browsing sums, bill maxima and bank means for 7, 30 and 90 days before each loan."""
    return history.aggregate_recent_activity(
        load_tables(spark, data_dir, [*LOG_TIME_COLUMNS, "loan_time"])
    )


RECENT_ACTIVITY_FEATURES_SQL = f"""
    SELECT loans.userid, window_days,
           count(tm_encode_2) AS browse_events, {format_each(TOTAL_SQL, BROWSE_VALUES)},
           count(tm_encode_3) AS bills, {format_each(MAXIMUM_SQL, ["account_balance", "repay_state"])},
           avg(trade_amount) FILTER (trade_type = 0 AND NOT isnan(trade_amount)) AS income,
           avg(trade_amount) FILTER (trade_type = 1 AND NOT isnan(trade_amount)) AS outcome
    FROM (SELECT *, unnest([7, 30, 90]) AS window_days FROM ({LOAN_TIMES_SQL})) loans
    LEFT JOIN ({ALL_LOGS_SQL}) logs ON logs.userid = loans.userid
        AND logged > greatest(0, granted - 86400 * window_days) AND logged <= granted
    GROUP BY loans.userid, window_days
"""


def post_loan_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data leakage by counting pre-loan, post-loan and undated rows per applicant and log."""
    return history.audit_post_loan_leakage(
        load_tables(spark, data_dir, [*LOG_TIME_COLUMNS, "loan_time"])
    )


POST_LOAN_LEAKAGE_AUDIT_SQL = f"""
    SELECT table_name, userid,
           count(*) FILTER (logged BETWEEN 1 AND granted) AS before_rows,
           count(*) FILTER (logged > granted) AS after_rows,
           count(*) FILTER (logged IS NULL OR logged <= 0 OR granted IS NULL) AS undated_rows,
           max(logged - granted) FILTER (logged > granted) AS max_seconds_after
    FROM ({ALL_LOGS_SQL}) LEFT JOIN ({LOAN_TIMES_SQL}) USING (userid)
    WHERE userid IS NOT NULL GROUP BY table_name, userid
"""


def repay_state_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between card repayment states."""
    return history.compute_roll_rates(load_table(spark, data_dir, "bill_detail"))


REPAY_STATE_ROLL_RATES_SQL = """
    WITH states AS (
        SELECT userid, bank_id, tm_encode_3 // 2592000 AS month_no, max(repay_state) AS state
        FROM bill_detail WHERE tm_encode_3 > 0 AND repay_state IS NOT NULL GROUP BY ALL)
    SELECT a.state AS from_state, b.state AS to_state, count(*) AS moves,
           count(DISTINCT a.userid) AS users,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS roll_rate
    FROM states a JOIN states b
      ON a.userid = b.userid AND a.bank_id = b.bank_id AND a.month_no + 1 = b.month_no
    GROUP BY a.state, b.state
"""
