"""Score each loan as it arrives."""

from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.models.prediction import Model, with_scores
from creditloom.operators.derived import derive_features
from creditloom.operators.joins import join_deduplicated_profiles
from creditloom.operators.rollups import rollup_max, rollup_sum
from creditloom.schemas import (
    BILL_COLUMNS,
    BILL_DETAIL,
    BROWSE_TOTALS,
    BROWSE_VALUES,
    DOUBLE,
    INT,
    KEY,
    LOAN_TIME,
    USER_INFO,
    build_schema,
)
from creditloom.sources.tables import Tables
from creditloom.storage.folders import publish, read_json, write_json
from creditloom.storage.scratch import materialize
from creditloom.storage.upserts import UpsertTable, append_batch_idempotent
from creditloom.streaming.job import StreamJob

LOAN_SCORES_SCHEMA = build_schema(LOAN_TIME, margin=DOUBLE, probability=DOUBLE)

_HISTORY_SCHEMA = build_schema(USER_INFO, BILL_DETAIL, BROWSE_TOTALS, bucket=INT)


class UserHistoryTable:
    """Lookup table of each user's profile, bill maxima and browsing sums.

    The table is partitioned by a hash bucket of the user id and sorted by user id within files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._buckets = read_json(spark, f"{path}/_layout.json")["buckets"]
        self._rows = spark.read.schema(_HISTORY_SCHEMA).parquet(path)

    @classmethod
    def save(cls, tables: Tables, path: str, buckets: int | None = None) -> Self:
        """Aggregate the logs and write the table. ``buckets`` defaults to the shuffle partition count."""
        rollups = {
            "user_info": tables["user_info"],
            "bill_detail": rollup_max(tables["bill_detail"], KEY, BILL_COLUMNS),
            "browse_history": rollup_sum(tables["browse_history"], KEY, BROWSE_VALUES),
        }
        spark = tables["user_info"].sparkSession
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        history_df = join_deduplicated_profiles(rollups).withColumn(
            "bucket", _hash_bucket(buckets)
        )
        with publish(spark, path) as staging_path:
            sorted_df = history_df.repartitionById(
                buckets, "bucket"
            ).sortWithinPartitions("bucket", KEY)
            sorted_df.write.partitionBy("bucket").parquet(staging_path)
            write_json(spark, f"{staging_path}/_layout.json", {"buckets": buckets})
        return cls(spark, path)

    def of_users(self, users_df: DataFrame) -> DataFrame:
        """Look up the given users, pruning the scan by bucket partition and user id range."""
        bucket_ids, min_key, max_key = users_df.agg(
            F.collect_set(_hash_bucket(self._buckets)), F.min(KEY), F.max(KEY)
        ).first()
        partition_filter = f"bucket IN ({', '.join(map(str, bucket_ids or [-1]))})"
        pruned_df = self._rows.filter(partition_filter).filter(
            F.col(KEY).between(min_key, max_key)
        )
        return pruned_df.drop("bucket").join(
            users_df.select(KEY).distinct(), KEY, "left_semi"
        )


class LoanScoringJob(StreamJob):
    """Write one row to ``scores`` per distinct user and loan time, despite duplicate or late input.

    A loan is scored using the user's row in ``history``, or with nulls if there is none. Loans are
    deduplicated against the stored scores to avoid unbounded streaming state; each batch skips
    the scores outside its own range of loan times and user ids. Rows with a null user id or loan
    time are routed to ``incomplete``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: UserHistoryTable, model: Model
    ) -> None:
        super().__init__(spark, folder)
        self._history, self._model = history, model
        # The table is insert-only, so merging parts only needs to preserve the sort order.
        self._scores = UpsertTable(
            spark, f"{folder}/scores", LOAN_SCORES_SCHEMA, _sort_by_loan_time
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_complete = F.expr(f"{KEY} IS NOT NULL AND loan_time IS NOT NULL")
        append_batch_idempotent(
            batch_df.filter(~is_complete), f"{self.folder}/incomplete", batch_id
        )
        loans_df = materialize(
            batch_df.filter(is_complete).select(*LOAN_TIME.names).distinct()
        )

        existing_df = self._scores.read()
        key_ranges = loans_df.agg(
            *(F.array(F.min(name), F.max(name)) for name in LOAN_TIME.names)
        ).first()
        for name, bounds in zip(LOAN_TIME.names, key_ranges):
            existing_df = existing_df.filter(F.col(name).between(*bounds))
        # Spark broadcasts a small enough batch, which avoids shuffling the two large tables.
        duplicates_df = existing_df.join(loans_df, LOAN_TIME.names, "left_semi")
        new_loans_df = loans_df.join(duplicates_df, LOAN_TIME.names, "left_anti")
        features_df = derive_features(
            new_loans_df.join(self._history.of_users(loans_df), KEY, "left")
        )
        scores = with_scores(self._model, features_df).select(*LOAN_SCORES_SCHEMA.names)
        self._scores.upsert(_sort_by_loan_time(scores), [batch_id])

    def read(self) -> DataFrame:
        return self._scores.read()


def _hash_bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _sort_by_loan_time(scores: DataFrame) -> DataFrame:
    return scores.sortWithinPartitions("loan_time")
