"""Score, evaluate and explain the tree ensemble stored in the ``tree_nodes`` table."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.models import explanation, response
from creditloom.models.prediction import predict_class, with_prediction, with_scores
from creditloom.models.trees import TreeEnsemble
from creditloom.operators import auc, score_reports
from creditloom.operators.labels import split_by_label_status
from creditloom.plans import model_reports
from creditloom.plans.features import DEFAULT_FEATURE_OPTIONS
from creditloom.queries.features import ZERO_FILLED_SQL
from creditloom.queries.shared import (
    FEATURES_SQL,
    INDICATORS_SQL,
    LABELS_SQL,
    auc_sql,
    build_features_with_labels,
    format_each,
    load_labels,
    resolve_output_path,
    build_standard_features,
)
from creditloom.schemas import KEY
from creditloom.sources.result_files import write_scores
from creditloom.sources.tables import load_table, load_tables, save_table
from creditloom.storage.scratch import materialize, new_output_path


def load_stored_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Load and validate the model stored in ``data_dir``."""
    return TreeEnsemble.from_table(load_table(spark, data_dir, "tree_nodes"))


def score_labelled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, label, margin and probability of each labelled applicant."""
    labelled, _ = split_by_label_status(
        build_standard_features(spark, data_dir), load_labels(spark, data_dir)
    )
    return with_scores(load_stored_model(spark, data_dir), labelled)


def decision_paths_sql(features_sql: str) -> str:
    """Build SQL for the nodes each row of ``features_sql`` visits, with split feature values."""
    value_expr = f"""CASE WHEN contains(feature, '#')
                THEN coalesce(list_contains([{INDICATORS_SQL}], feature), false)::DOUBLE
                {format_each("WHEN feature = '{0}' THEN {0}", DEFAULT_FEATURE_OPTIONS.numeric, " ")} END"""
    return f"""
        WITH RECURSIVE applicants AS MATERIALIZED ({features_sql}),
        visits AS (
            SELECT userid, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no,
                   1 AS node_no
            FROM applicants
            UNION ALL
            SELECT userid, tree_no,
                   2 * node_no + if(coalesce({value_expr} < threshold, missing_left), 0, 1)
            FROM visits JOIN tree_nodes USING (tree_no, node_no) JOIN applicants USING (userid)
            WHERE NOT is_leaf)
        SELECT userid, tree_no, node_no, is_leaf, feature, leaf_value, {value_expr} AS value
        FROM visits JOIN tree_nodes USING (tree_no, node_no) JOIN applicants USING (userid)
    """


def scores_sql(features_sql: str) -> str:
    """Build SQL for the margin and probability of each row of ``features_sql``."""
    return f"""
        SELECT userid, sum(leaf_value) AS margin, 1 / (1 + exp(-sum(leaf_value))) AS probability
        FROM ({decision_paths_sql(features_sql)}) WHERE is_leaf GROUP BY userid
    """


PATHS_SQL = decision_paths_sql(FEATURES_SQL)


def stored_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every applicant, saving the ``scores`` table and the ``result`` score file.

    If ``model_dir`` is set, the tree model is loaded from there instead of ``data_dir``.
    """
    output_path = output_dir or new_output_path(spark, "scores")
    model = load_stored_model(spark, model_dir or data_dir)
    scored = with_scores(model, build_standard_features(spark, data_dir))
    saved_df = save_table(
        scored.select(KEY, "margin", "probability"), f"{output_path}/scores"
    )
    write_scores(saved_df, f"{output_path}/result", single_file)
    return saved_df


STORED_MODEL_SCORES_SQL = scores_sql(FEATURES_SQL)
SCORES_AND_LABELS_SQL = (
    f"FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({LABELS_SQL}) USING (userid)"
)


def stored_model_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's overdue probability and predicted class."""
    return predict_class(
        load_stored_model(spark, data_dir), build_standard_features(spark, data_dir)
    )


STORED_MODEL_DECISIONS_SQL = f"""
    SELECT userid, probability, (probability > 0.5)::INT AS prediction
    FROM ({STORED_MODEL_SCORES_SQL})
"""


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC overall and per category level to find underperforming segments."""
    return model_reports.auc_by_segment(score_labelled_applicants(spark, data_dir))


AUC_BY_SEGMENT_SQL = auc_sql(
    f"""SELECT * FROM (
            SELECT unnest(['all', {INDICATORS_SQL}]) AS segment, label, margin AS score
            FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({FEATURES_SQL}) USING (userid))
        WHERE segment IS NOT NULL AND label IS NOT NULL""",
    by="segment",
)


def auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and log loss after each boosting round to find the best number of trees."""
    labelled, _ = split_by_label_status(
        build_standard_features(spark, data_dir), load_labels(spark, data_dir)
    )
    return model_reports.auc_by_tree(
        load_stored_model(spark, data_dir), materialize(labelled)
    )


AUC_BY_ROUND_SQL = f"""
    WITH staged AS MATERIALIZED (
        SELECT tree_no, label, sum(leaf_value) OVER (PARTITION BY userid ORDER BY tree_no) AS score
        FROM ({PATHS_SQL}) JOIN ({LABELS_SQL}) USING (userid) WHERE is_leaf)
    SELECT tree_no, auc, log_loss,
           auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, tree_no) = 1 AS is_best
    FROM ({auc_sql("FROM staged", by="tree_no")})
    JOIN (SELECT tree_no, avg(ln(1 + exp(score)) - label * score) AS log_loss
          FROM staged GROUP BY tree_no) USING (tree_no)
"""


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC to within 0.001, for datasets too large to rank exactly."""
    return auc.approximate_auc(
        score_labelled_applicants(spark, data_dir), "label", "margin"
    )


def auc_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 95% confidence interval for the AUC from 200 seeded bootstrap resamples."""
    return auc.bootstrap_auc(
        score_labelled_applicants(spark, data_dir), "label", "margin"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve and flag the threshold that maximizes Youden's J (TPR - FPR)."""
    return auc.roc_curve(score_labelled_applicants(spark, data_dir), "label", "margin")


ROC_CURVE_SQL = f"""
    SELECT margin, hits::BIGINT AS true_positives, false_alarms::BIGINT AS false_positives,
           hits / nullif(p, 0) AS tpr, false_alarms / nullif(n, 0) AS fpr,
           p * n > 0
               AND row_number() OVER (ORDER BY hits * n - false_alarms * p DESC, margin DESC) = 1
               AS is_best_cut
    FROM (SELECT DISTINCT margin, sum(label) OVER () AS p, sum(1 - label) OVER () AS n,
                 sum(label) OVER (ORDER BY margin DESC) AS hits,
                 sum(1 - label) OVER (ORDER BY margin DESC) AS false_alarms
          FROM ({SCORES_AND_LABELS_SQL}))
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for the model's class predictions."""
    predictions = with_prediction(score_labelled_applicants(spark, data_dir))
    return score_reports.classification_report(predictions, "label", "prediction")


CLASSIFICATION_REPORT_SQL = f"""
    WITH classes AS (
        SELECT class::VARCHAR AS class_name, count(*) FILTER (label = class) AS support,
               count(*) FILTER (guess = class) AS predicted,
               count(*) FILTER (label = class AND guess = class) AS correct,
               if(predicted = 0, 0, correct / predicted) AS precision_score,
               if(support = 0, 0, correct / support) AS recall_score,
               if(correct = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score
        FROM (SELECT label, (probability > 0.5)::INT AS guess, unnest([0, 1]) AS class
              FROM ({SCORES_AND_LABELS_SQL}))
        GROUP BY class)
    FROM classes UNION ALL
    SELECT 'weighted', {format_each("sum({0})::BIGINT", ["support", "predicted", "correct"])},
           {format_each("sum(support * {0}_score) / sum(support)", ["precision", "recall", "f1"])}
    FROM classes
"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gains and calibration table of predicted and observed rates per risk decile."""
    return score_reports.risk_bands(
        score_labelled_applicants(spark, data_dir), 10, "decile"
    )


SCORE_DECILES_SQL = f"""
    SELECT decile, count(*) AS users, sum(label)::BIGINT AS positives,
           avg(probability) AS mean_probability, avg(label) AS overdue_rate,
           sum(sum(label)) OVER (ORDER BY decile) / nullif(sum(sum(label)) OVER (), 0)
               AS captured_share
    FROM (SELECT *, (10 * (row_number() OVER (ORDER BY margin DESC, userid) - 1)
                     // count(*) OVER () + 1)::INT AS decile
          FROM ({SCORES_AND_LABELS_SQL}))
    GROUP BY decile
"""


def riskiest_applicants(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` unlabelled applicants by overdue probability, for manual review."""
    _, unlabelled = split_by_label_status(
        build_standard_features(spark, data_dir), load_labels(spark, data_dir)
    )
    scores = with_scores(load_stored_model(spark, data_dir), unlabelled)
    return score_reports.riskiest(scores, n).select(KEY, "risk_rank", "probability")


RISKIEST_APPLICANTS_SQL = f"""
    SELECT userid, row_number() OVER (ORDER BY margin DESC, userid)::INT AS risk_rank, probability
    FROM ({STORED_MODEL_SCORES_SQL}) ANTI JOIN ({LABELS_SQL}) USING (userid)
    QUALIFY risk_rank <= 100
"""


def score_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate probabilities to observed overdue rates and save the fit with the ``model``."""
    model = load_stored_model(spark, data_dir)
    scored = with_scores(model, build_features_with_labels(spark, data_dir))
    scores = materialize(scored.select(KEY, "label", "probability", "margin"))
    model_path = resolve_output_path(spark, output_dir, "model")
    return model_reports.recalibrate(model, scores, model_path).drop("margin")


def model_feature_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the model's splits on each feature and how often applicants reach those splits."""
    model = load_stored_model(spark, data_dir)
    return explanation.compute_feature_usage(
        model, build_standard_features(spark, data_dir)
    )


MODEL_FEATURE_USAGE_SQL = f"""
    SELECT feature, splits, trees, coalesce(met, 0) AS visits, coalesce(gaps, 0) AS missing_visits,
           coalesce(met, 0) / sum(met) OVER () AS visit_share
    FROM (SELECT feature, count(*) AS splits, count(DISTINCT tree_no) AS trees
          FROM tree_nodes WHERE NOT is_leaf GROUP BY feature)
    LEFT JOIN (SELECT feature, count(*) AS met, count(*) - count(value) AS gaps
               FROM ({PATHS_SQL}) WHERE NOT is_leaf GROUP BY feature) USING (feature)
"""


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by positive contribution to each applicant's score."""
    features = materialize(build_standard_features(spark, data_dir))
    return explanation.explain_scores(load_stored_model(spark, data_dir), features)


SCORE_REASONS_SQL = f"""
    SELECT userid,
           row_number() OVER (PARTITION BY userid ORDER BY round(sum(credit), 9) DESC, feature)::INT
               AS reason_rank,
           feature, sum(credit) AS contribution
    FROM (SELECT *, lead(expected) OVER (PARTITION BY userid, tree_no ORDER BY node_no) - expected
                    AS credit
          FROM (SELECT *, avg(outcome) OVER (PARTITION BY tree_no, node_no) AS expected
                FROM (SELECT *, sum(leaf_value) FILTER (is_leaf)
                                OVER (PARTITION BY userid, tree_no) AS outcome
                      FROM ({PATHS_SQL}))))
    GROUP BY userid, feature HAVING sum(credit) > 0.000001
    QUALIFY reason_rank <= 3
"""


def mode_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each applicant's score using nullable versus zero-filled features."""
    model = load_stored_model(spark, data_dir)
    return model_reports.mode_score_shift(model, load_tables(spark, data_dir))


MODE_SCORE_SHIFT_SQL = f"""
    SELECT userid, gaps.probability AS nullable_probability,
           zeros.probability AS zero_filled_probability, zeros.margin - gaps.margin AS margin_shift,
           (zeros.margin > 0) <> (gaps.margin > 0) AS decision_flips
    FROM ({STORED_MODEL_SCORES_SQL}) gaps JOIN ({scores_sql(ZERO_FILLED_SQL)}) zeros USING (userid)
"""


def loan_vintage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overdue rate, mean score and AUC per origination month to monitor model drift."""
    scores = with_scores(
        load_stored_model(spark, data_dir), build_features_with_labels(spark, data_dir)
    )
    return model_reports.vintage_report(scores)


_VINTAGES_SQL = f"""
    SELECT if(loan_time > 0, loan_time // 2592000, -1) AS month_no, label, probability,
           margin AS score
    FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({FEATURES_SQL}) USING (userid)
"""
LOAN_VINTAGE_REPORT_SQL = f"""
    WITH vintages AS MATERIALIZED ({_VINTAGES_SQL})
    SELECT month_no, count(*) AS users, count(label) AS labelled_users,
           count(*) FILTER (label = 1) AS positives, avg(label) AS overdue_rate,
           avg(probability) AS mean_probability,
           avg(probability) FILTER (label IS NOT NULL) AS labelled_mean_probability,
           max(auc) AS auc
    FROM vintages LEFT JOIN ({auc_sql("FROM vintages WHERE label IS NOT NULL", by="month_no")})
         USING (month_no)
    GROUP BY month_no
"""


def score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill scores as of each delivery and save them as the ``score_history`` table."""
    history_df = model_reports.score_history(
        load_stored_model(spark, data_dir), load_tables(spark, data_dir)
    )
    return save_table(
        history_df, resolve_output_path(spark, output_dir, "score_history")
    )


def feature_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial dependence of predicted risk at each numeric feature's deciles and null."""
    features = materialize(build_standard_features(spark, data_dir))
    return response.compute_response_curves(
        load_stored_model(spark, data_dir), features, DEFAULT_FEATURE_OPTIONS.numeric
    )
