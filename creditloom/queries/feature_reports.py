"""Reports on the standard features."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models.binning import approximate_edges
from creditloom.models.objective import Objective
from creditloom.plans import feature_reports
from creditloom.plans.features import DEFAULT_FEATURE_OPTIONS
from creditloom.queries.features import INDICATOR_VALUES_SQL
from creditloom.queries.shared import (
    CATEGORY_CODES_SQL,
    NUMERIC_VALUES_SQL,
    auc_sql,
    build_features_with_labels,
    build_standard_features,
    build_training_set,
)
from creditloom.schemas import CATEGORY_COLUMNS
from creditloom.storage.scratch import materialize


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics per numeric feature and label status."""
    features = materialize(build_features_with_labels(spark, data_dir))
    return feature_reports.feature_statistics(features, DEFAULT_FEATURE_OPTIONS.numeric)


FEATURE_STATISTICS_SQL = f"""
    SELECT feature, if(label IS NULL, 'unlabelled', 'labelled') AS dataset, count(*) AS users,
           count(*) - count(value) AS null_count, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value,
           list(value ORDER BY value NULLS LAST)[(count(value) + 1) // 2] AS median_value
    FROM ({NUMERIC_VALUES_SQL}) GROUP BY feature, dataset
"""


def overdue_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed overdue rate and lift per category level, including nulls."""
    features = build_features_with_labels(spark, data_dir)
    return feature_reports.overdue_rate_by_level(features, CATEGORY_COLUMNS)


OVERDUE_RATE_BY_LEVEL_SQL = f"""
    WITH codes AS (SELECT * FROM ({CATEGORY_CODES_SQL}) WHERE label IS NOT NULL)
    SELECT column_name, coalesce(level_code::VARCHAR, 'missing') AS level_name, count(*) AS users,
           sum(label)::BIGINT AS positives, avg(label) AS overdue_rate,
           avg(label) / nullif((SELECT avg(label) FROM codes), 0) AS lift
    FROM codes GROUP BY column_name, level_code
"""


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature against the overdue label."""
    features = build_features_with_labels(spark, data_dir)
    return feature_reports.single_feature_auc(features, DEFAULT_FEATURE_OPTIONS.numeric)


SINGLE_FEATURE_AUC_SQL = f"""
    WITH cells AS (SELECT feature, label, value AS score FROM ({NUMERIC_VALUES_SQL})
                   WHERE label IS NOT NULL)
    SELECT feature, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc,
           missing_users, missing_positives
    FROM (SELECT feature, count(*) FILTER (score IS NULL) AS missing_users,
                 count(*) FILTER (score IS NULL AND label = 1) AS missing_positives
          FROM cells GROUP BY feature)
    LEFT JOIN ({auc_sql("FROM cells", by="feature")}) USING (feature)
"""


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen model inputs by finding each one's best split and default direction for nulls."""
    features = build_training_set(spark, data_dir)
    return feature_reports.best_split_per_feature(
        features.table, features.tree_inputs, Objective(l2_penalty=1.0)
    )


BEST_SPLIT_PER_FEATURE_SQL = f"""
    WITH cells AS (
        SELECT feature, value, count(*) AS n, sum(0.5::DOUBLE - label) AS g
        FROM ({NUMERIC_VALUES_SQL} UNION ALL BY NAME {INDICATOR_VALUES_SQL})
        WHERE label IS NOT NULL GROUP BY feature, value),
    running AS (
        SELECT feature, value, sum(n) OVER upto - n AS n_below, sum(g) OVER upto - g AS g_below,
               sum(if(value IS NULL, n, 0)) OVER whole AS n_null, sum(n) OVER whole AS n_all,
               sum(if(value IS NULL, g, 0)) OVER whole AS g_null, sum(g) OVER whole AS g_all,
               unnest([false, true]) AS missing_left
        FROM cells
        WINDOW whole AS (PARTITION BY feature), upto AS (whole ORDER BY value NULLS LAST)),
    candidates AS (
        SELECT feature, value AS threshold, missing_left,
               (n_below + if(missing_left, n_null, 0))::BIGINT AS left_users,
               (n_all - left_users)::BIGINT AS right_users,
               g_below + if(missing_left, g_null, 0) AS g_left,
               (g_left ** 2 / (left_users / 4 + 1) + (g_all - g_left) ** 2 / (right_users / 4 + 1)
                - g_all ** 2 / (n_all / 4 + 1)) / 2 AS gain
        FROM running WHERE value IS NOT NULL)
    SELECT feature, threshold, missing_left, gain, left_users, right_users
    FROM (SELECT *, max(gain) OVER (PARTITION BY feature) AS best FROM candidates
          WHERE least(left_users, right_users) / 4 >= 5)
    WHERE gain >= best - 1e-9 * abs(best)
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY threshold, missing_left) = 1
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features to identify redundant ones."""
    features = materialize(build_standard_features(spark, data_dir))
    return feature_reports.feature_correlations(
        features, DEFAULT_FEATURE_OPTIONS.numeric
    )


FEATURE_CORRELATIONS_SQL = f"""
    WITH cells AS ({NUMERIC_VALUES_SQL})
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS users,
           nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells a JOIN cells b ON a.userid = b.userid AND a.feature < b.feature
    GROUP BY feature_a, feature_b
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift (PSI) between the training and scoring populations."""
    features = materialize(build_features_with_labels(spark, data_dir))
    return feature_reports.population_stability(
        features, DEFAULT_FEATURE_OPTIONS.numeric
    )


TRAIN_TEST_DRIFT_SQL = f"""
    WITH cells AS ({NUMERIC_VALUES_SQL}),
    edges AS (
        SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM cells
              WHERE label IS NOT NULL AND value IS NOT NULL GROUP BY feature)),
    binned AS (
        SELECT feature, label, unnest(range(11)) AS bin,
               if(value IS NULL, 10, coalesce(len([e FOR e IN edges IF e < value]), 0)) AS own_bin
        FROM cells LEFT JOIN edges USING (feature)),
    shares AS (
        SELECT feature, count(label) AS labelled_users, count(*) - count(label) AS unlabelled_users,
               (count(label) FILTER (bin = own_bin) + 0.5) / (labelled_users + 5.5) AS a,
               (count(*) FILTER (bin = own_bin AND label IS NULL) + 0.5)
                   / (unlabelled_users + 5.5) AS b
        FROM binned GROUP BY feature, bin)
    SELECT feature, labelled_users, unlabelled_users, sum((a - b) * ln(a / b)) AS psi
    FROM shares GROUP BY ALL
"""


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the edges of 32 quantile bins per numeric feature, as split candidates."""
    features = materialize(build_standard_features(spark, data_dir))
    return approximate_edges(features, DEFAULT_FEATURE_OPTIONS.numeric, bins=32)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature for scorecard review."""
    features = materialize(
        build_features_with_labels(spark, data_dir).dropna(subset="label")
    )
    return feature_reports.information_value(
        features, DEFAULT_FEATURE_OPTIONS.numeric, CATEGORY_COLUMNS
    )


FEATURE_INFORMATION_VALUE_SQL = f"""
    WITH numbers AS (FROM ({NUMERIC_VALUES_SQL}) WHERE label IS NOT NULL),
    edges AS (
        SELECT feature, [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS edges
        FROM (SELECT feature, list(value ORDER BY value) AS ordered
              FROM numbers WHERE value IS NOT NULL GROUP BY feature)),
    binned AS (
        SELECT feature, label, value,
               if(value IS NULL, NULL, len([e FOR e IN edges IF e < value])) AS bin
        FROM numbers LEFT JOIN edges USING (feature)
        UNION ALL
        SELECT column_name, label, level_code, level_code
        FROM ({CATEGORY_CODES_SQL}) WHERE label IS NOT NULL),
    counts AS (
        SELECT feature, coalesce(bin::VARCHAR, 'missing') AS bin_name, min(value) AS min_value,
               max(value) AS max_value, sum(label)::BIGINT AS positives,
               sum(1 - label)::BIGINT AS negatives
        FROM binned GROUP BY ALL),
    shares AS (
        SELECT *, (negatives + 0.5) / sum(negatives + 0.5) OVER own AS a,
               (positives + 0.5) / sum(positives + 0.5) OVER own AS b,
               sum(negatives) OVER own * sum(positives) OVER own > 0 AS has_both
        FROM counts WINDOW own AS (PARTITION BY feature))
    SELECT * EXCLUDE (a, b, has_both), if(has_both, ln(a / b), NULL) AS woe,
           sum((a - b) * woe) OVER (PARTITION BY feature) AS information_value
    FROM shares
"""
