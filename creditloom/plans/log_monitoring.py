"""Low-cost event log checks that use sampling and sketches to avoid a per-user shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import union_all
from creditloom.operators.skew import detect_hot_keys
from creditloom.schemas import KEY
from creditloom.sources.tables import Tables

HEAVY_USER_MIN_SHARE = 0.005

# 2^14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def find_heavy_users(
    logs: Tables, min_share: float = HEAVY_USER_MIN_SHARE
) -> DataFrame:
    """Return exact row counts for users with at least ``min_share`` of a log's non-null-key rows.

    Hot key detection selects the few hundred candidates with about half that share or more; its
    probability of missing a heavy user is below 10^-14. A second pass over the key column counts
    each candidate's rows and collapses all other users into one group.
    """

    def mask_non_candidate_keys(log_name: str) -> DataFrame:
        keys = logs[log_name].select(KEY).dropna()
        candidates = detect_hot_keys(
            keys, KEY, max(1, int(keys.count() * min_share / 2))
        )
        candidate_key = F.when(F.col(KEY).isin(candidates), F.col(KEY)).alias(KEY)
        return keys.select(F.lit(log_name).alias("table_name"), candidate_key)

    counts = (
        union_all(map(mask_non_candidate_keys, logs))
        .groupBy("table_name", KEY)
        .agg(F.count("*").alias("estimated_rows"))
    )
    table_rows = F.sum("estimated_rows").over(Window.partitionBy("table_name"))
    is_heavy = F.col("estimated_rows") / F.col("table_rows") >= min_share
    return (
        counts.withColumn("table_rows", table_rows).dropna(subset=KEY).filter(is_heavy)
    )


def estimate_active_users(logs: Tables) -> DataFrame:
    """Count rows and estimate distinct and cumulative distinct users per log and delivery."""
    events = union_all(
        log_df.select(F.lit(name).alias("table_name"), "delivery", KEY)
        for name, log_df in logs.items()
    )
    sketches = events.groupBy("table_name", "delivery").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(KEY, SKETCH_BITS).alias("users"),
    )
    cumulative_sketch = F.hll_union_agg("users").over(
        Window.partitionBy("table_name").orderBy("delivery")
    )
    # The estimate of an unmerged HLL sketch depends on its update order. Merging the sketch with
    # itself makes the estimate depend only on the set of users.
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union(name, name))
        for name in ("users", "users_so_far")
    }
    return sketches.withColumn("users_so_far", cumulative_sketch).withColumns(estimates)
