"""Point-in-time features and audits, relative to each applicant's loan time.

The standard features use a user's whole history, including rows dated after the loan. These jobs
compare every log row with its user's loan time to either avoid or measure that leakage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import union_all
from creditloom.operators.joins import join_deduplicated_profiles
from creditloom.operators.rollups import (
    build_aggregate_exprs,
    get_latest_valid_time,
    aggregate_by_key,
    deduplicate_by_max_row,
    rollup_max,
    rollup_sum,
    merge_aggregates,
)
from creditloom.operators.skew import skew_aware_lookup_join
from creditloom.schemas import (
    BILL_COLUMNS,
    BILL_DETAIL,
    BILL_TIME,
    BILL_VALUES,
    BROWSE_VALUES,
    KEY,
    LOG_TIME_COLUMNS,
    SECONDS_PER_DAY,
    SECONDS_PER_MONTH,
    TRADE_TYPES,
)
from creditloom.sources.tables import Tables

RECENT_WINDOWS = (7, 30, 90)


def get_latest_loan_times(tables: Tables) -> DataFrame:
    """Return each user's latest valid ``loan_time``, excluding users without one."""
    return get_latest_valid_time(tables["loan_time"], KEY, "loan_time").dropna()


def aggregate_as_of_loan(
    tables: Tables, log_name: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join ``loan_time`` to a log and aggregate each user's rows dated at or before the loan."""

    def filter_and_aggregate(joined_df: DataFrame) -> DataFrame:
        return aggregate_fn(joined_df.filter(_as_of_loan_condition(log_name)))

    return skew_aware_lookup_join(
        tables[log_name],
        get_latest_loan_times(tables),
        KEY,
        "inner",
        filter_and_aggregate,
    )


def summarize_before_loan(tables: Tables) -> DataFrame:
    """Summarize each applicant using only bill and browsing rows dated at or before the loan.

    A log with no such rows for a user is treated as missing, but the user is still an applicant.
    """
    loan_times = get_latest_loan_times(tables)

    def summarize_log(
        log_name: str, aggregate_fn: Callable[..., DataFrame], cols: Sequence[str]
    ) -> DataFrame:
        def aggregate_pre_loan_rows(joined_df: DataFrame) -> DataFrame:
            return aggregate_fn(joined_df, KEY, cols, _as_of_loan_condition(log_name))

        return skew_aware_lookup_join(
            tables[log_name], loan_times, KEY, "left", aggregate_pre_loan_rows
        )

    return join_deduplicated_profiles(
        {
            "bill_detail": summarize_log("bill_detail", rollup_max, BILL_COLUMNS),
            "browse_history": summarize_log(
                "browse_history", rollup_sum, BROWSE_VALUES
            ),
            "user_info": tables["user_info"],
            "loan_time": tables["loan_time"],
        }
    )


def get_latest_bills_before_loan(tables: Tables) -> DataFrame:
    """Return each card's latest bill record as of the loan time, with its ``age_seconds``.

    Ties on bill time are broken by the latest delivery, then by the greatest values.
    """
    order_cols = [
        BILL_TIME,
        "delivery",
        *(name for name in BILL_VALUES if name != "bank_id"),
    ]

    def get_latest_per_card(bills: DataFrame) -> DataFrame:
        card_bills = bills.filter("bank_id IS NOT NULL")
        return deduplicate_by_max_row(
            card_bills, [KEY, "bank_id"], [*order_cols, "loan_time"]
        )

    latest_bills = aggregate_as_of_loan(tables, "bill_detail", get_latest_per_card)
    return latest_bills.selectExpr(
        *BILL_DETAIL.names, f"loan_time - {BILL_TIME} AS age_seconds"
    )


def aggregate_recent_activity(
    tables: Tables, windows: Sequence[int] = RECENT_WINDOWS
) -> DataFrame:
    """Compute browsing sums, bill maxima and bank means over lookback windows before each loan.

    Every user with a loan time gets one row per ``window_days``, even without any activity.
    """
    loan_times = get_latest_loan_times(tables)
    keys = [KEY, "window_days"]
    explode_windows = f"explode(array({', '.join(map(str, windows))})) AS window_days"

    def aggregate_log(log_name: str, **aggregates: str) -> DataFrame:
        in_window = f"loan_time - {LOG_TIME_COLUMNS[log_name]} < {SECONDS_PER_DAY}L * window_days"

        def aggregate_per_window(pre_loan_df: DataFrame) -> DataFrame:
            return aggregate_by_key(
                pre_loan_df.selectExpr("*", explode_windows).filter(in_window),
                keys,
                **aggregates,
            )

        return aggregate_as_of_loan(tables, log_name, aggregate_per_window)

    bank_flow_exprs = {
        name: f"avg(trade_amount) FILTER (WHERE trade_type = {code})"
        for name, code in TRADE_TYPES.items()
    }
    bill_max_exprs = build_aggregate_exprs(
        ["account_balance", "repay_state"], "max({0})"
    )
    activity_dfs = [
        loan_times.selectExpr(KEY, explode_windows),
        aggregate_log(
            "browse_history",
            browse_events="count(*)",
            **build_aggregate_exprs(BROWSE_VALUES, "sum({0})"),
        ),
        aggregate_log("bill_detail", bills="count(*)", **bill_max_exprs),
        aggregate_log("bank_detail", **bank_flow_exprs),
    ]
    return merge_aggregates(activity_dfs, keys).fillna(
        0, ["browse_events", *BROWSE_VALUES, "bills"]
    )


def audit_post_loan_leakage(tables: Tables) -> DataFrame:
    """Count the pre-loan, post-loan and undated rows per log and user.

    All rows of a user without a loan time count as undated.
    """
    event_times = union_all(
        tables[log_name].selectExpr(f"{log_no} AS log_no", KEY, f"{time_col} AS logged")
        for log_no, (log_name, time_col) in enumerate(LOG_TIME_COLUMNS.items())
    )

    def count_rows(joined_df: DataFrame) -> DataFrame:
        seconds_after = (
            "CASE WHEN logged > 0 THEN logged - loan_time END AS seconds_after"
        )
        return aggregate_by_key(
            joined_df.selectExpr(KEY, "log_no", seconds_after),
            [KEY, "log_no"],
            before_rows="count_if(seconds_after <= 0)",
            after_rows="count_if(seconds_after > 0)",
            undated_rows="count_if(seconds_after IS NULL)",
            max_seconds_after="max(seconds_after) FILTER (WHERE seconds_after > 0)",
        )

    audit_df = skew_aware_lookup_join(
        event_times, get_latest_loan_times(tables), KEY, "left", count_rows
    )
    table_name = F.lit(list(LOG_TIME_COLUMNS))[F.col("log_no")]
    return audit_df.select(table_name.alias("table_name"), "*").drop("log_no")


def compute_roll_rates(bills: DataFrame) -> DataFrame:
    """Compute the month-over-month transition rates of cards between repayment states.

    A card is a (user, bank) pair, and its monthly state is the maximum over that month's dated
    bills. Only consecutive months form a transition. The rates of each ``from_state`` sum to 1.
    """
    valid_bills = bills.filter(
        f"bank_id IS NOT NULL AND {BILL_TIME} > 0 AND repay_state IS NOT NULL"
    )
    monthly_bills = valid_bills.withColumn(
        "month_no", F.expr(f"{BILL_TIME} DIV {SECONDS_PER_MONTH}")
    )
    states = aggregate_by_key(
        monthly_bills, [KEY, "bank_id", "month_no"], to_state="max(repay_state)"
    )
    # Each window partition is small: one row per month for a single card.
    previous_month = (
        Window.partitionBy(KEY, "bank_id").orderBy("month_no").rangeBetween(-1, -1)
    )
    transitions = states.withColumn(
        "from_state", F.max("to_state").over(previous_month)
    ).dropna()
    counts = transitions.groupBy("from_state", "to_state").agg(
        F.count("*").alias("moves"), F.count_distinct(KEY).alias("users")
    )
    from_state_total = F.sum("moves").over(Window.partitionBy("from_state"))
    return counts.withColumn("roll_rate", F.col("moves") / from_state_total)


def _as_of_loan_condition(log_name: str) -> str:
    return f"{LOG_TIME_COLUMNS[log_name]} > 0 AND {LOG_TIME_COLUMNS[log_name]} <= loan_time"
