"""Queries that aggregate logs into reusable per-user tables."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators import rollups
from creditloom.plans import features
from creditloom.queries.shared import (
    MAXIMUM_SQL,
    TOTAL_SQL,
    WIDE_TABLE_SQL,
    format_each,
)
from creditloom.schemas import (
    BILL_AMOUNTS,
    BILL_COLUMNS,
    BILL_TIME,
    BILL_VALUES,
    BROWSE_VALUES,
    KEY,
)
from creditloom.sources.tables import load_table, load_tables


def browse_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum ``browse_data`` and ``browse_tag`` per user as 64-bit integers."""
    return rollups.rollup_sum(
        load_table(spark, data_dir, "browse_history"), KEY, BROWSE_VALUES
    )


BROWSE_TOTALS_SQL = f"""
    SELECT userid, {format_each(TOTAL_SQL, BROWSE_VALUES)}
    FROM browse_history WHERE userid IS NOT NULL GROUP BY userid
"""


def bill_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum of each bill column per user, without flooring at 0."""
    return rollups.rollup_max(
        load_table(spark, data_dir, "bill_detail"), KEY, BILL_COLUMNS
    )


BILL_MAXIMA_SQL = f"""
    SELECT userid, {format_each(MAXIMUM_SQL, BILL_COLUMNS)}
    FROM bill_detail WHERE userid IS NOT NULL GROUP BY userid
"""


def floored_bill_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill maxima with negative and null results replaced by 0, as in the wide table."""
    return rollups.aggregate_floored_max(
        load_table(spark, data_dir, "bill_detail"), KEY, BILL_VALUES
    )


FLOORED_BILL_MAXIMA_SQL = f"""
    SELECT userid, {format_each("greatest({0}, 0) AS {0}", BILL_VALUES)} FROM ({BILL_MAXIMA_SQL})
"""


def last_bill_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cardholder's latest bill timestamp, or null if none is valid."""
    return rollups.get_latest_valid_time(
        load_table(spark, data_dir, "bill_detail"), KEY, BILL_TIME
    )


LAST_BILL_TIMES_SQL = """
    SELECT userid, max(tm_encode_3) FILTER (tm_encode_3 > 0) AS tm_encode_3
    FROM bill_detail WHERE userid IS NOT NULL GROUP BY userid
"""


def user_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled bill and browsing totals and profile and loan row counts per applicant.

    Bill columns are aggregated by maximum and browsing columns by sum.
    """
    return rollups.build_user_summaries(load_tables(spark, data_dir))


USER_SUMMARIES_SQL = f"""
    SELECT userid, {", ".join(BILL_COLUMNS + BROWSE_VALUES)},
           (SELECT count(*) FROM user_info p WHERE p.userid = wide.userid) AS profile_records,
           (SELECT count(*) FROM loan_time l WHERE l.userid = wide.userid) AS loan_records
    FROM ({WIDE_TABLE_SQL}) wide
"""


def trade_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount and timestamp per user and trade type, including invalid and null types."""
    transactions = load_table(spark, data_dir, "bank_detail")
    return rollups.aggregate_mean(
        transactions, [KEY, "trade_type"], ["trade_amount", "tm_encode"]
    )


TRADE_TYPE_MEANS_SQL = """
    SELECT userid, trade_type, avg(trade_amount) FILTER (NOT isnan(trade_amount)) AS trade_amount,
           avg(tm_encode) AS tm_encode
    FROM bank_detail WHERE userid IS NOT NULL GROUP BY userid, trade_type
"""


def bank_flow_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average amount and timestamp per user, with separate columns for income and spending."""
    return features.bank_flow_means(load_table(spark, data_dir, "bank_detail"))


BANK_FLOW_MEANS_SQL = """
    SELECT userid,
           avg(trade_amount) FILTER (trade_type = 0 AND NOT isnan(trade_amount)) AS income,
           avg(trade_amount) FILTER (trade_type = 1 AND NOT isnan(trade_amount)) AS outcome,
           avg(tm_encode) FILTER (trade_type = 0) AS income_tm,
           avg(tm_encode) FILTER (trade_type = 1) AS outcome_tm
    FROM bank_detail WHERE userid IS NOT NULL AND trade_type IN (0, 1) GROUP BY userid
"""


def pivoted_trade_type_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot :func:`trade_type_means` to produce the same result as :func:`bank_flow_means`."""
    return rollups.pivot_bank_means(trade_type_means(spark, data_dir))


PIVOTED_TRADE_TYPE_MEANS_SQL = BANK_FLOW_MEANS_SQL


def bill_means_and_browse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user counts of bills, banks and browsing events, and mean bill amounts."""
    tables = load_tables(spark, data_dir, ["bill_detail", "browse_history"])
    return features.build_activity_profile(tables)


BILL_MEANS_AND_BROWSE_COUNTS_SQL = f"""
    SELECT userid, count(is_bill) AS bills, count(DISTINCT bank_id) AS banks,
           count(is_action) AS browse_events, count(DISTINCT browse_data) AS distinct_actions,
           count(DISTINCT browse_tag) AS distinct_tags,
           {format_each("avg({0}) FILTER (NOT isnan({0})) AS mean_{0}", BILL_AMOUNTS)}
    FROM (SELECT *, true AS is_bill FROM bill_detail
          UNION ALL BY NAME SELECT *, true AS is_action FROM browse_history)
    WHERE userid IS NOT NULL GROUP BY userid
"""
