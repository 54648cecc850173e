"""Data quality audits of the input tables and of how the feature modes affect them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.inputs import active_indicators
from creditloom.operators.derived import derive_features
from creditloom.operators.frames import (
    lookup_feature_name,
    build_feature_index,
    union_all,
)
from creditloom.operators.joins import zero_fill
from creditloom.operators.labels import deduplicate_labels, with_labels
from creditloom.operators.ordering import key_order, with_row_number
from creditloom.operators.rollups import aggregate_by_key
from creditloom.plans.features import (
    DEFAULT_FEATURE_OPTIONS,
    get_applicant_keys,
    summarize_users,
)
from creditloom.schemas import CATEGORY_COLUMNS, FILE_SCHEMAS, KEY, LOG_TIME_COLUMNS
from creditloom.session import run_concurrent_jobs
from creditloom.sources.tables import Tables
from creditloom.storage.scratch import materialize

COVERAGE_FLAGS = {
    "has_profile": "user_info",
    "has_loan": "loan_time",
    "has_bills": "bill_detail",
    "has_browsing": "browse_history",
    "has_bank": "bank_detail",
}


def source_coverage(tables: Tables) -> DataFrame:
    """Report the user count and overdue rate for each combination of sources that users appear in.

    ``mixed_split_users`` counts users with rows in both the train and the test files.
    """
    split_exprs = {"in_train": "any(split = 'train')", "in_test": "any(split = 'test')"}
    presence_dfs = [
        aggregate_by_key(tables[name], KEY, **split_exprs).withColumn(flag, F.lit(True))
        for flag, name in COVERAGE_FLAGS.items()
    ]
    # Users whose labels are invalid are still counted.
    labels = aggregate_by_key(
        tables["overdue"], KEY, label="max(label) FILTER (WHERE label IN (0, 1))"
    )
    per_user = aggregate_by_key(
        union_all([*presence_dfs, labels]),
        KEY,
        label="max(label)",
        mixed="any(in_train) AND any(in_test)",
        **{flag: f"count({flag}) > 0" for flag in COVERAGE_FLAGS},
    )
    return per_user.groupBy(*COVERAGE_FLAGS).agg(
        F.count("*").alias("users"),
        F.count("label").alias("labelled_users"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.avg("label").alias("overdue_rate"),
        F.count_if("mixed").alias("mixed_split_users"),
    )


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find users with duplicate rows in a log, or with multiple rows in a one-row-per-user table.

    Only source file columns are compared. Differing rows for a key that should be unique are
    flagged as a conflict.
    """

    def find_table_duplicates(name: str) -> DataFrame:
        row_counts = aggregate_by_key(
            tables[name], FILE_SCHEMAS[name].names, copies="count(*)"
        )
        per_user = aggregate_by_key(
            row_counts, KEY, row_count="sum(copies)", distinct_rows="count(*)"
        )
        is_log = name in LOG_TIME_COLUMNS
        return per_user.filter(
            "row_count > distinct_rows" if is_log else "row_count > 1"
        ).select(
            F.lit(name).alias("table_name"),
            "*",
            F.expr("false" if is_log else "distinct_rows > 1").alias("is_conflict"),
        )

    return union_all(map(find_table_duplicates, tables))


def compare_feature_modes(tables: Tables) -> DataFrame:
    """Count, per feature column, the applicants whose value changes in zero-filled mode.

    Both versions are projections of the same summary row, so no join is needed.
    """
    feature_names = [*DEFAULT_FEATURE_OPTIONS.numeric, "active_indicators"]

    def featurize(summary: DataFrame) -> DataFrame:
        return derive_features(summary).withColumn(
            feature_names[-1], active_indicators(CATEGORY_COLUMNS)
        )

    nullable_df = featurize(summarize_users(tables)).withColumn(
        "nullable", F.struct(*feature_names)
    )
    both_modes_df = featurize(zero_fill(nullable_df))
    outcome_exprs = (
        f"CASE WHEN nullable.{name} <=> {name} THEN 'same' WHEN {name} IS NULL THEN 'emptied'"
        f" WHEN nullable.{name} IS NULL THEN 'filled' ELSE 'changed' END"
        for name in feature_names
    )
    outcomes_df = both_modes_df.selectExpr(
        f"posexplode(array({', '.join(outcome_exprs)})) AS (feature_no, outcome)"
    )
    count_exprs = (
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_users")
        for outcome in ("same", "filled", "emptied", "changed")
    )
    all_features_df = union_all(
        [outcomes_df, build_feature_index(both_modes_df.sparkSession, feature_names)]
    )
    report = all_features_df.groupBy("feature_no").agg(*count_exprs)
    return report.select(
        lookup_feature_name(feature_names).alias("column_name"), "*"
    ).drop("feature_no")


def audit_label_alignment(tables: Tables, labels: DataFrame) -> DataFrame:
    """Count the errors caused by joining features to labels by row position instead of by key.

    Labels are sorted in numeric key order, and applicants in both numeric and lexicographic order.
    A row matched to the wrong user may still get the correct label by chance.
    """
    applicants = materialize(with_labels(get_applicant_keys(tables), labels))
    sort_specs = [
        (deduplicate_labels(labels), False),
        (applicants, False),
        (applicants, True),
    ]
    numbered_labels, *numbered_applicants = run_concurrent_jobs(
        labels.sparkSession,
        lambda spec: with_row_number(spec[0], [key_order(as_text=spec[1])]),
        sort_specs,
    )
    positional_labels = numbered_labels.selectExpr(
        "row_no", f"{KEY} AS partner", "label AS paired_label"
    )

    def audit_ordering(order: str, numbered_df: DataFrame) -> DataFrame:
        return numbered_df.join(positional_labels, "row_no").selectExpr(
            f"'{order}' AS key_order",
            "count(*) AS pairs",
            f"count_if({KEY} = partner) AS same_user",
            "count_if(label IS NULL) AS unlabelled",
            "count_if(label != paired_label) AS wrong_label",
            f"count_if({KEY} != partner AND label = paired_label) AS lucky_label",
        )

    return union_all(map(audit_ordering, ("numeric", "text"), numbered_applicants))
