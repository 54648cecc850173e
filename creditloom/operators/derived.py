"""Features derived from per-applicant aggregates. A feature is null if any of its inputs is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bill_recency(df: DataFrame) -> DataFrame:
    """Add ``time``: seconds from the last bill to the loan, negative if the bill came later."""
    return df.withColumn("time", F.try_subtract("loan_time", "tm_encode_3"))


def balance_headroom(df: DataFrame) -> DataFrame:
    """Add ``f3``: the available credit minus the previous bill, adjustments and new charges."""
    headroom = F.expr("avaliable_balance - prior_account - adjust_account - account")
    return df.withColumn("f3", headroom)


def browse_balance_gap(df: DataFrame) -> DataFrame:
    """Add ``f4``: browsing activity minus available credit."""
    return df.withColumn("f4", F.expr("browse_data - avaliable_balance"))


def browse_repay_gap(df: DataFrame) -> DataFrame:
    """Set ``f4`` to its alternative definition: browsing activity minus the minimum repayment."""
    return df.withColumn("f4", F.expr("browse_data - minimun_repay"))


def bank_time_offset(df: DataFrame) -> DataFrame:
    """Add ``f2``: the summed offsets of the mean income and spending times from the loan time."""
    return df.withColumn("f2", F.expr("income_tm + outcome_tm - 2D * loan_time"))


def derive_features(df: DataFrame) -> DataFrame:
    """Add the three features that every model uses: ``time``, ``f3`` and ``f4``."""
    return (
        df.transform(bill_recency)
        .transform(balance_headroom)
        .transform(browse_balance_gap)
    )
