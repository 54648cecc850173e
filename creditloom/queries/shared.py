"""Helper functions and SQL fragments shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.labels import with_labels
from creditloom.plans.features import (
    DEFAULT_FEATURE_OPTIONS,
    FeatureSet,
    build_applicant_features,
)
from creditloom.schemas import (
    APPLICANT_TABLES,
    BILL_COLUMNS,
    BILL_VALUES,
    BROWSE_VALUES,
    CATEGORY_COLUMNS,
    PROFILE_COLUMNS,
)
from creditloom.sources.tables import load_table, load_tables
from creditloom.storage.scratch import new_output_path


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new shared directory."""
    return f"{output_dir or new_output_path(spark, name)}/{name}"


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw label rows from the ``overdue`` table."""
    return load_table(spark, data_dir, "overdue")


def build_standard_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nullable features for all applicants without materializing them."""
    return build_applicant_features(load_tables(spark, data_dir))


def build_features_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each applicant's ``label``, if any, to the result of :func:`build_standard_features`."""
    return with_labels(
        build_standard_features(spark, data_dir), load_labels(spark, data_dir)
    )


def build_training_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Materialize the result of :func:`build_features_with_labels` and fit its category levels."""
    return FeatureSet.prepare(
        build_features_with_labels(spark, data_dir), DEFAULT_FEATURE_OPTIONS
    )


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def summary_sql(
    bill_table: str = "bill_detail", browse_table: str = "browse_history"
) -> str:
    """Build SQL for one nullable summary row per applicant from the given tables or subqueries."""
    return f"""
        SELECT * FROM ({APPLICANTS_SQL})
        LEFT JOIN (SELECT userid, {format_each(MAXIMUM_SQL, BILL_COLUMNS)}
                   FROM {bill_table} GROUP BY userid) USING (userid)
        LEFT JOIN (SELECT userid, {format_each(TOTAL_SQL, BROWSE_VALUES)}
                   FROM {browse_table} GROUP BY userid) USING (userid)
        LEFT JOIN (SELECT userid, {", ".join(PROFILE_COLUMNS)} FROM user_info
                   QUALIFY row_number() OVER (PARTITION BY userid ORDER BY {PROFILE_ORDER_SQL}) = 1
                  ) USING (userid)
        LEFT JOIN (SELECT userid, max(loan_time) AS loan_time
                   FROM loan_time GROUP BY userid) USING (userid)
    """


def auc_sql(source_sql: str, by: str) -> str:
    """Build SQL for the AUC grouped by ``by``, using mid-ranks for tied scores.

    ``source_sql`` must provide ``label`` and ``score`` columns.
    """
    return f"""
        SELECT {by}, sum(label)::BIGINT AS positives, sum(1 - label)::BIGINT AS negatives,
               (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2)
                   / nullif(sum(label) * sum(1 - label), 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                        + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
              FROM ({source_sql}) WHERE score IS NOT NULL)
        GROUP BY {by}
    """


MAXIMUM_SQL = "max({0}) FILTER (NOT isnan({0})) AS {0}"
TOTAL_SQL = "coalesce(sum({0}), 0)::BIGINT AS {0}"
PROFILE_ORDER_SQL = format_each("{0} DESC NULLS LAST", PROFILE_COLUMNS)
INDICATORS_SQL = format_each("'{0}#' || {0}", CATEGORY_COLUMNS)
DERIVED_SQL = """
    loan_time - tm_encode_3 AS time,
    avaliable_balance - prior_account - adjust_account - account AS f3,
    browse_data - avaliable_balance AS f4
"""

APPLICANTS_SQL = format_each(
    "SELECT userid FROM {0} WHERE userid IS NOT NULL", APPLICANT_TABLES, " UNION "
)
LABELS_SQL = """
    SELECT userid, max(label) AS label FROM overdue
    WHERE userid IS NOT NULL AND label IN (0, 1) GROUP BY userid
"""
WIDE_TABLE_SQL = f"""
    SELECT userid, CASE WHEN tm_encode_3 > 0 THEN tm_encode_3 END AS tm_encode_3,
           {format_each("greatest({0}, 0) AS {0}", BILL_VALUES)},
           {format_each("coalesce({0}, 0) AS {0}", BROWSE_VALUES + PROFILE_COLUMNS)}, loan_time
    FROM ({summary_sql()})
"""
FEATURES_SQL = f"""
    SELECT *, {DERIVED_SQL} FROM ({summary_sql()}) LEFT JOIN ({LABELS_SQL}) USING (userid)
"""
NUMERIC_VALUES_SQL = f"""
    SELECT userid, label, unnest({DEFAULT_FEATURE_OPTIONS.numeric}) AS feature,
           unnest([{format_each("{0}::DOUBLE", DEFAULT_FEATURE_OPTIONS.numeric)}]) AS value
    FROM ({FEATURES_SQL})
"""
CATEGORY_CODES_SQL = f"""
    SELECT userid, label, unnest({list(CATEGORY_COLUMNS)}) AS column_name,
           unnest([{", ".join(CATEGORY_COLUMNS)}]) AS level_code
    FROM ({FEATURES_SQL})
"""
