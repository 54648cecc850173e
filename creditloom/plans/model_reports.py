"""Reports on how a trained tree model behaves on a population of applicants."""

from dataclasses import asdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.columns import sigmoid
from creditloom.models.calibration import fit_calibration
from creditloom.models.curves import learning_curve
from creditloom.models.prediction import save_model
from creditloom.models.trees import TreeEnsemble
from creditloom.operators.auc import CLASS_COUNTS, auc_from_counts, roc_auc
from creditloom.operators.derived import derive_features
from creditloom.operators.frames import create_small_dataframe
from creditloom.operators.joins import zero_fill
from creditloom.operators.rollups import (
    max_row_sql,
    aggregate_by_key,
    rollup_max,
    rollup_sum,
    merge_aggregates,
)
from creditloom.plans.features import summarize_users
from creditloom.schemas import (
    BILL_COLUMNS,
    BROWSE_VALUES,
    CATEGORY_COLUMNS,
    INT,
    KEY,
    PROFILE_COLUMNS,
    SECONDS_PER_MONTH,
    build_schema,
)
from creditloom.sources.tables import Tables


def auc_by_segment(scores: DataFrame) -> DataFrame:
    """Compute the exact AUC for the ``all`` segment and each category level, such as ``sex#1``."""
    level_exprs = ", ".join(f"concat('{name}#', {name})" for name in CATEGORY_COLUMNS)
    segment_scores = scores.selectExpr(
        "label", "margin", f"explode(array('all', {level_exprs})) AS segment"
    )
    aucs = roc_auc(
        segment_scores.dropna(subset="segment"), "label", "margin", ["segment"]
    )
    overall_segment = scores.sparkSession.sql("SELECT 'all' AS segment")
    return merge_aggregates([overall_segment, aucs], "segment").fillna(
        0, list(CLASS_COUNTS)
    )


def auc_by_tree(model: TreeEnsemble, features: DataFrame) -> DataFrame:
    """Compute AUC and log loss on the labelled rows after each tree.

    ``is_best`` marks the first tree that reaches the highest AUC.
    """
    tree_numbers_pdf = pd.DataFrame(
        enumerate(model.tree_numbers, 1), columns=["round_no", "tree_no"]
    )
    trees = create_small_dataframe(
        features.sparkSession, tree_numbers_pdf, build_schema(round_no=INT, tree_no=INT)
    )
    curve = trees.join(learning_curve(model, features), "round_no", "left")
    # An unpartitioned window is safe here: there is only one row per tree.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("auc"), "tree_no"))
    is_best = (rank == 1) & F.col("auc").isNotNull()
    return curve.select("tree_no", "auc", "log_loss", is_best.alias("is_best"))


def recalibrate(model: TreeEnsemble, scores: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``calibrated`` probability to the scores, and save the model with its calibration.

    The column is null if no calibration can be fitted to the labelled rows.
    """
    calibration = fit_calibration(scores)
    calibration_params = asdict(calibration) if calibration else None
    save_model(scores.sparkSession, model, model_dir, calibration=calibration_params)
    calibrated = (
        calibration.probability() if calibration else F.lit(None).cast("double")
    )
    return scores.withColumn("calibrated", calibrated)


def mode_score_shift(model: TreeEnsemble, tables: Tables) -> DataFrame:
    """Compare each applicant's scores from the nullable and the zero-filled features.

    Both versions are projections of the same summary row, so no join is needed.
    """
    nullable_df = model.with_margin(
        derive_features(summarize_users(tables)), "nullable"
    )
    margins_df = model.with_margin(
        derive_features(zero_fill(nullable_df)), "zero_filled"
    )
    return margins_df.select(
        KEY,
        sigmoid(F.col("nullable")).alias("nullable_probability"),
        sigmoid(F.col("zero_filled")).alias("zero_filled_probability"),
        F.expr("zero_filled - nullable AS margin_shift"),
        F.expr("(zero_filled > 0) != (nullable > 0) AS decision_flips"),
    )


def vintage_report(scores: DataFrame) -> DataFrame:
    """Report outcomes, mean scores and AUC per 30-day loan month; undated loans go in month -1."""
    month = F.expr(
        f"if(loan_time > 0, loan_time DIV {SECONDS_PER_MONTH}, -1) AS month_no"
    )
    is_labelled = F.col("label").isNotNull()
    counts = scores.groupBy(
        month, F.when(is_labelled, F.col("margin")).alias("score")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count("*").alias("users"),
        F.sum("probability").alias("risk"),
        F.sum(F.when(is_labelled, F.col("probability"))).alias("labelled_risk"),
    )
    return auc_from_counts(counts, ["month_no"]).selectExpr(
        "month_no",
        "users",
        "positives + negatives AS labelled_users",
        "positives",
        "try_divide(positives, labelled_users) AS overdue_rate",
        "risk / users AS mean_probability",
        "try_divide(labelled_risk, labelled_users) AS labelled_mean_probability",
        "auc",
    )


def score_history(model: TreeEnsemble, tables: Tables) -> DataFrame:
    """Build each applicant's score history, with the delivery range in which each score was valid.

    The logs are aggregated once, per user and delivery. Running maxima and sums over these few
    rows then give the user's features as of each delivery.
    """
    keys = [KEY, "delivery"]
    delivery_aggregates = merge_aggregates(
        [
            aggregate_by_key(
                tables["user_info"], keys, profile=max_row_sql(PROFILE_COLUMNS)
            ),
            rollup_max(tables["bill_detail"], keys, BILL_COLUMNS),
            rollup_sum(tables["browse_history"], keys, BROWSE_VALUES),
            rollup_max(tables["loan_time"], keys, ["loan_time"]),
        ],
        keys,
    )
    # Each window partition is small: one row per delivery for a single user.
    user_window = Window.partitionBy(KEY).orderBy("delivery")
    running_aggs = {
        name: F.max(name).over(user_window)
        for name in ("profile", *BILL_COLUMNS, "loan_time")
    }
    running_aggs |= {name: F.sum(name).over(user_window) for name in BROWSE_VALUES}
    snapshots = (
        delivery_aggregates.withColumns(running_aggs)
        .select("*", "profile.*")
        .drop("profile")
    )
    margins = model.with_margin(derive_features(snapshots)).select(*keys, "margin")

    margin_change = F.col("margin") - F.lag("margin").over(user_window)
    changes = margins.withColumn("margin_change", margin_change).where(
        "NOT margin_change <=> 0"
    )
    return changes.select(
        KEY,
        F.col("delivery").alias("from_delivery"),
        F.lead("delivery").over(user_window).alias("to_delivery"),
        "margin",
        sigmoid(F.col("margin")).alias("probability"),
        "margin_change",
    )
