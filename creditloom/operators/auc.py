"""ROC curves and AUC, which measure how well scores rank overdue loans above repaid ones.

The AUC is the fraction of positive-negative pairs in which the positive row has the higher score,
with ties counting as half. Pairs are never materialized: rows are counted per distinct score, and
each score's positives are multiplied by the cumulative count of negatives with lower scores.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import double_array
from creditloom.operators.ordering import (
    RANGE_ID_COLUMN,
    with_running_totals,
    with_range_id,
    with_row_number,
)
from creditloom.storage.scratch import materialize

CLASS_COUNTS = ("positives", "negatives")

# Number of quantiles that approximate each class, and the sketch accuracy (inverse rank error).
# Together they bound the AUC error at 2 * (1 / (2 * 2000) + 1 / 5000) = 0.0009.
_SKETCH_POINTS = 2_000
_SKETCH_ACCURACY = 5_000

# Sketches are merged in groups of this many partitions. Each group produces its own quantiles.
_SKETCHES_PER_TASK = 64

# Number of distinct scores resampled per UDF call.
_RESAMPLE_BLOCK = 4_096


def count_classes_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``positives`` (label 1) and ``negatives`` (label 0) for each distinct ``score``."""
    label_col = F.col(label)
    per_score = df.filter(label_col.isin(0, 1)).groupBy(
        *by, F.col(score).alias("score")
    )
    return per_score.agg(
        F.count_if(label_col == 1).alias("positives"),
        F.count_if(label_col == 0).alias("negatives"),
    )


def auc_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``auc`` per group from :func:`count_classes_by_score`. Extra columns are summed."""
    with_ties = counts.withColumn(
        "ordered_pairs", F.expr("0.5D * positives * negatives")
    )
    per_range = _merge_score_ranges(
        with_range_id(with_ties, [*by, "score"]), [*by, RANGE_ID_COLUMN], "score"
    )
    return auc_from_score_ranges(per_range, by, RANGE_ID_COLUMN)


def auc_from_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Compute ``auc`` per group from contiguous score ranges, ordered by ``order_col``.

    Each row holds the ``positives``, ``negatives`` and ``ordered_pairs`` within one range.
    """
    totals = _merge_score_ranges(score_ranges, by, order_col).fillna(
        0, list(CLASS_COUNTS)
    )
    auc = F.expr("try_divide(ordered_pairs, double(positives) * negatives)")
    return totals.withColumn("auc", auc).drop("ordered_pairs")


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives`` and exact ``auc`` per group (null without both classes)."""
    return auc_from_counts(
        count_classes_by_score(df.dropna(subset=score), label, score, by), by
    )


def approximate_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Approximate :func:`roc_auc` to within 0.001 in one pass, shuffling only quantile sketches."""
    probabilities = double_array(
        (k + 0.5) / _SKETCH_POINTS for k in range(_SKETCH_POINTS)
    )
    quantiles = F.percentile_approx(score, probabilities, _SKETCH_ACCURACY)
    per_class = (
        df.filter(F.col(label).isin(0, 1))
        .withColumn("_group", F.expr(f"spark_partition_id() DIV {_SKETCHES_PER_TASK}"))
        .groupBy(F.col(label).alias("label"), "_group")
        .agg(F.count(score).alias("size"), quantiles.alias("points"))
    )
    weighted_quantiles = per_class.selectExpr(
        "explode(points) AS score",
        f"label * size / {_SKETCH_POINTS} AS positives",
        f"(1 - label) * size / {_SKETCH_POINTS} AS negatives",
    )
    counts = weighted_quantiles.groupBy("score").agg(
        *(F.sum(name).alias(name) for name in CLASS_COUNTS)
    )
    return auc_from_counts(counts).withColumns(
        {name: F.round(name).cast("long") for name in CLASS_COUNTS}
    )


def bootstrap_auc(
    df: DataFrame, label: str, score: str, num_resamples: int = 200, seed: int = 0
) -> DataFrame:
    """Return one row with ``users``, ``auc``, its 95% confidence interval and its ``std_error``.

    Uses a Poisson bootstrap: each row gets a Poisson(1) weight per resample, so the k rows that
    share a score and a label have a combined Poisson(k) weight. All resamples are drawn in one
    pass over the distinct scores. Resamples that lack a class are skipped.
    """

    def resample_block(block: pa.Table) -> pa.Table:
        block_no = block["block_no"][0].as_py()
        rng = np.random.default_rng([seed, block_no])
        positives, negatives = (
            rng.poisson(
                block.sort_by("score")[name].to_numpy(), (num_resamples, block.num_rows)
            )
            for name in CLASS_COUNTS
        )
        negatives_below = negatives.cumsum(axis=1) - negatives / 2
        return pa.table(
            {
                "resample": np.arange(num_resamples),
                "block_no": np.full(num_resamples, block_no),
                "positives": positives.sum(axis=1),
                "negatives": negatives.sum(axis=1),
                "ordered_pairs": (positives * negatives_below).sum(axis=1),
            }
        )

    counts = with_row_number(
        count_classes_by_score(df.dropna(subset=score), label, score), ["score"]
    )
    schema = "resample LONG, block_no LONG, positives LONG, negatives LONG, ordered_pairs DOUBLE"
    blocks = counts.withColumn("block_no", F.expr(f"row_no DIV {_RESAMPLE_BLOCK}"))
    resampled_blocks = blocks.groupBy("block_no").applyInArrow(resample_block, schema)
    resampled = auc_from_score_ranges(resampled_blocks, ["resample"], "block_no")
    observed = auc_from_counts(counts.drop("row_no"))
    combined = observed.unionByName(
        resampled.selectExpr("auc AS drawn"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "max(positives + negatives) AS users",
        "max(auc) AS auc",
        "percentile(drawn, 0.025) AS auc_low",
        "percentile(drawn, 0.975) AS auc_high",
        "stddev_samp(drawn) AS std_error",
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one ROC point per distinct score, treating rows at or above it as predicted positive.

    ``is_best_cut`` marks the highest score that maximizes ``tpr - fpr``, if both classes occur.
    """
    counts = count_classes_by_score(df.dropna(subset=score), label, score)
    curve = materialize(with_running_totals(counts, [F.desc("score")], CLASS_COUNTS))
    # Youden's J (tpr - fpr), scaled by the product of the class sizes to get an exact integer.
    scaled_youden_j = F.expr(
        "CAST(positives_so_far AS DECIMAL(18, 0)) * negatives_total"
        " - CAST(negatives_so_far AS DECIMAL(18, 0)) * positives_total"
    )
    valid_points = curve.filter("positives_total > 0 AND negatives_total > 0")
    (best_threshold,) = valid_points.agg(
        F.max(F.struct(scaled_youden_j, "score"))["score"]
    ).first()
    return curve.select(
        F.col("score").alias(score),
        F.col("positives_so_far").alias("true_positives"),
        F.col("negatives_so_far").alias("false_positives"),
        F.try_divide("positives_so_far", "positives_total").alias("tpr"),
        F.try_divide("negatives_so_far", "negatives_total").alias("fpr"),
        F.col("score").eqNullSafe(best_threshold).alias("is_best_cut"),
    )


def _merge_score_ranges(
    score_ranges: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge score ranges per group, pairing each range's positives with all preceding negatives."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(
        F.sum("negatives").over(preceding).cast("double"), F.lit(0.0)
    )
    pair_counts = score_ranges.withColumn(
        "ordered_pairs", F.col("ordered_pairs") + F.col("positives") * negatives_below
    )
    sums = (
        F.sum(name).alias(name)
        for name in pair_counts.columns
        if name not in (*by, order_col)
    )
    return pair_counts.groupBy(*by).agg(*sums)
