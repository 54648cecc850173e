"""Profile features before training: distribution, predictive power, correlation and drift.

Each report takes one row per applicant, with a ``label`` column where required, and processes all
features in the same passes over the data.
"""

from collections.abc import Sequence
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import quoted
from creditloom.models.correlation import correlation_matrix
from creditloom.models.exact_splits import SplitSearch
from creditloom.models.objective import Objective
from creditloom.operators.auc import (
    CLASS_COUNTS,
    auc_from_counts,
    count_classes_by_score,
)
from creditloom.operators.frames import (
    lookup_feature_name,
    build_feature_index,
    create_small_dataframe,
    unpivot_features,
)
from creditloom.operators.labels import with_label_status
from creditloom.operators.ordering import exact_quantiles
from creditloom.schemas import BOOLEAN, DOUBLE, LONG, TEXT, build_schema

_BEST_SPLITS_SCHEMA = build_schema(
    feature=TEXT,
    threshold=DOUBLE,
    missing_left=BOOLEAN,
    gain=DOUBLE,
    left_users=LONG,
    right_users=LONG,
)
_CORRELATIONS_SCHEMA = build_schema(
    feature_a=TEXT, feature_b=TEXT, users=LONG, correlation=DOUBLE
)

# Additive smoothing: pseudocount added to both groups in each bin when comparing distributions.
_BIN_PRIOR = 0.5


def feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute null count, range, mean, standard deviation and exact median by label status."""
    values = unpivot_features(with_label_status(df), features, keep=["dataset"])
    group_keys = ["feature_no", "dataset"]
    stats = values.groupBy(*group_keys).agg(
        F.count("*").alias("users"),
        F.count_if(F.isnull("value")).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    quantiles = exact_quantiles(values, "value", 2, group_keys)
    medians = quantiles.where("quantile_no = 1").selectExpr(
        *group_keys, "value AS median_value"
    )
    return _with_feature_names(stats.join(medians, group_keys, "left"), features)


def overdue_rate_by_level(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each category level's overdue rate and its ``lift`` over all labelled users."""
    level_exprs = (
        f"('{name}' AS column_name, {quoted(name)} AS code)" for name in columns
    )
    codes = df.dropna(subset="label").selectExpr(
        "label", f"inline(array({', '.join(level_exprs)}))"
    )
    per_level = codes.groupBy("column_name", "code").agg(
        F.count("*").alias("users"), F.sum("label").alias("positives")
    )
    column_window = Window.partitionBy("column_name")
    rate = F.col("positives") / F.col("users")
    overall_rate = F.sum("positives").over(column_window) / F.sum("users").over(
        column_window
    )
    return per_level.select(
        "column_name",
        F.expr("coalesce(string(code), 'missing') AS level_name"),
        "users",
        "positives",
        rate.alias("overdue_rate"),
        F.try_divide(rate, overall_rate).alias("lift"),
    )


def single_feature_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC of each feature over the users with a non-null value."""
    values = unpivot_features(df, features, keep=["label"])
    counts = count_classes_by_score(
        values, "label", "value", ["feature_no"]
    ).selectExpr(
        "feature_no",
        "score",
        *(f"if(score IS NULL, 0, {name}) AS {name}" for name in CLASS_COUNTS),
        "if(score IS NULL, positives + negatives, 0) AS missing_users",
        "if(score IS NULL, positives, 0) AS missing_positives",
    )
    auc_df = build_feature_index(df.sparkSession, features).join(
        auc_from_counts(counts, ["feature_no"]), "feature_no", "left"
    )
    missing_counts = ["missing_users", "missing_positives"]
    filled_df = auc_df.fillna(0, [*CLASS_COUNTS, *missing_counts])
    return _with_feature_names(
        filled_df.select("feature_no", *CLASS_COUNTS, "auc", *missing_counts), features
    )


def best_split_per_feature(
    df: DataFrame, inputs: Sequence[str], objective: Objective
) -> DataFrame:
    """Find each input's best split for the first boosted tree, searching all distinct values."""
    with SplitSearch(df, inputs, objective) as search:
        rows = [
            vars(split)
            | {"left_users": split.left.users, "right_users": split.right.users}
            for split in search.best_per_feature()
        ]
    return create_small_dataframe(
        df.sparkSession,
        pd.DataFrame(rows, columns=_BEST_SPLITS_SCHEMA.names),
        _BEST_SPLITS_SCHEMA,
    )


def feature_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the users who have both values.

    The result is null if either feature is constant among those users, or there are fewer than two.
    """
    names = sorted(features)
    user_counts, correlations = correlation_matrix(df, names)
    rows = [
        (names[i], names[j], user_counts[i, j], correlations[i, j])
        for i, j in combinations(range(len(names)), 2)
    ]
    report = pd.DataFrame(rows, columns=_CORRELATIONS_SCHEMA.names)
    return create_small_dataframe(df.sparkSession, report, _CORRELATIONS_SCHEMA)


def population_stability(
    df: DataFrame, features: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (``psi``), unlabelled versus labelled.

    Bin edges are the labelled users' exact quantiles, and nulls get their own bin. ``df`` is read
    twice.
    """
    binned = _assign_quantile_bins(df, features, bins).selectExpr(
        "feature_no", f"coalesce(bin, {bins}) AS bin", "label IS NOT NULL AS known"
    )
    empty_bins = build_feature_index(df.sparkSession, features).selectExpr(
        "feature_no", f"explode(sequence(0, {bins})) AS bin", "boolean(NULL) AS known"
    )
    counts = (
        binned.union(empty_bins)
        .groupBy("feature_no", "bin")
        .agg(
            F.count_if("known").alias("labelled"),
            F.count_if(~F.col("known")).alias("unlabelled"),
        )
    )

    expected = _smoothed_share("labelled")
    actual = _smoothed_share("unlabelled")
    drift = (
        counts.withColumn("term", (expected - actual) * F.log(expected / actual))
        .groupBy("feature_no")
        .agg(
            F.sum("labelled").alias("labelled_users"),
            F.sum("unlabelled").alias("unlabelled_users"),
            F.sum("term").alias("psi"),
        )
    )
    return _with_feature_names(drift, features)


def information_value(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute the weight of evidence per bin and the information value per feature.

    Only bins with labelled users are reported. Numeric features are binned by exact quantiles and
    categorical features by code. ``woe`` is positive where repaid loans are overrepresented, and
    null if either class is entirely absent. ``df`` is read more than once.
    """
    labelled_df = df.dropna(subset="label")
    codes = unpivot_features(labelled_df, categorical, keep=["label"]).withColumns(
        {
            "feature_no": F.col("feature_no") + len(numeric),
            "bin": F.col("value").cast("int"),
        }
    )
    counts = (
        _assign_quantile_bins(labelled_df, numeric, bins)
        .unionByName(codes)
        .groupBy("feature_no", F.expr("coalesce(string(bin), 'missing') AS bin_name"))
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("label").alias("positives"),
            F.sum(1 - F.col("label")).alias("negatives"),
        )
    )
    feature_window = Window.partitionBy("feature_no")
    neg_share = _smoothed_share("negatives")
    pos_share = _smoothed_share("positives")
    has_both_classes = (
        F.least(*(F.sum(name).over(feature_window) for name in CLASS_COUNTS)) > 0
    )
    woe_df = counts.withColumns(
        {
            "woe": F.when(has_both_classes, F.log(neg_share / pos_share)),
            "gap": neg_share - pos_share,
        }
    )
    total_iv = F.sum(F.col("gap") * F.col("woe")).over(feature_window)
    report = woe_df.withColumn("information_value", total_iv).drop("gap")
    return _with_feature_names(report, [*numeric, *categorical])


def _assign_quantile_bins(
    df: DataFrame, features: Sequence[str], bins: int
) -> DataFrame:
    """Unpivot the features and add ``bin``, the number of labelled-row quantiles below a value."""
    values = unpivot_features(df, features, keep=["label"])
    quantiles = exact_quantiles(
        values.dropna(subset="label"), "value", bins, ["feature_no"]
    )
    edges = (
        quantiles.where(F.col("quantile_no").between(1, bins - 1))
        .groupBy("feature_no")
        .agg(F.collect_list("value").alias("edges"))
    )
    bin_expr = " + ".join(
        f"if(get(edges, {index}) < value, 1, 0)" for index in range(bins - 1)
    )
    # The bin edges have one row per feature, so they are safe to broadcast.
    return values.join(F.broadcast(edges), "feature_no", "left").selectExpr(
        "feature_no", "label", "value", f"if(value IS NULL, NULL, {bin_expr}) AS bin"
    )


def _smoothed_share(count_column: str) -> Column:
    """Return a bin's share of its feature's ``count_column`` total, smoothed to stay above 0."""
    smoothed = F.col(count_column) + _BIN_PRIOR
    return smoothed / F.sum(smoothed).over(Window.partitionBy("feature_no"))


def _with_feature_names(report: DataFrame, features: Sequence[str]) -> DataFrame:
    return report.select(lookup_feature_name(features).alias("feature"), "*").drop(
        "feature_no"
    )
