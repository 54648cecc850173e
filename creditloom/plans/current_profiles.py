"""Persist each user's current profile and loan time, keeping values from the latest delivery."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.frames import union_all
from creditloom.operators.rollups import max_row_sql, aggregate_by_key
from creditloom.schemas import INT, KEY, LONG, PROFILE_COLUMNS, USER_INFO, build_schema
from creditloom.storage.upserts import UpsertTable

CURRENT_PROFILES = build_schema(
    USER_INFO, profile_delivery=INT, loan_time=LONG, loan_delivery=INT
)


def keep_latest(rows: DataFrame) -> DataFrame:
    """Return each user's full profile and loan time, each taken from its latest delivery.

    Ties within a delivery are broken by taking the greatest row. Using a maximum makes the merge
    idempotent and independent of the order in which deliveries are applied.
    """
    latest_df = aggregate_by_key(
        rows,
        KEY,
        profile=max_row_sql(["profile_delivery", *PROFILE_COLUMNS]),
        loan=max_row_sql(["loan_delivery", "loan_time"]),
    )
    return latest_df.select(KEY, "profile.*", "loan.*")


class ProfileStore:
    """Persistent table of current profiles, with one row per user."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, CURRENT_PROFILES, keep_latest)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read()

    def upsert(self, profiles: DataFrame, loans: DataFrame) -> None:
        """Insert new users and update existing ones. Both inputs need a ``delivery`` column."""
        updates = [
            profiles.selectExpr(KEY, *PROFILE_COLUMNS, "delivery AS profile_delivery"),
            loans.selectExpr(KEY, "loan_time", "delivery AS loan_delivery"),
        ]
        self._table.upsert(keep_latest(union_all(updates)))
