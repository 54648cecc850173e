"""Applicant feature queries: unencoded, one-hot encoded and assembled into model input arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.inputs import active_indicators_from_encoded
from creditloom.operators import encoding
from creditloom.operators.frames import lookup_feature_name
from creditloom.plans.features import (
    DEFAULT_FEATURE_OPTIONS,
    WITH_BANK_OPTIONS,
    ZERO_FILLED_OPTIONS,
    FeatureOptions,
    FeatureSet,
    build_features,
    get_category_codes,
    build_credit_profiles,
)
from creditloom.queries.rollups import (
    BANK_FLOW_MEANS_SQL,
    BILL_MAXIMA_SQL,
    BROWSE_TOTALS_SQL,
)
from creditloom.queries.shared import (
    APPLICANTS_SQL,
    CATEGORY_CODES_SQL,
    DERIVED_SQL,
    FEATURES_SQL,
    INDICATORS_SQL,
    NUMERIC_VALUES_SQL,
    WIDE_TABLE_SQL,
    build_features_with_labels,
    resolve_output_path,
)
from creditloom.schemas import CATEGORY_COLUMNS, KEY
from creditloom.sources.tables import load_tables, save_table
from creditloom.storage.scratch import materialize, scratch_scope


@scratch_scope()
def save_features(
    spark: SparkSession, data_dir: str, options: FeatureOptions, output_dir: str | None
) -> DataFrame:
    """Save the one-hot encoded table as ``features`` and return a view with a fixed schema.

    The indicator columns depend on the data, so the view replaces them with
    ``active_indicators``, which lists the indicators that are set.
    """
    features = FeatureSet.from_tables(
        load_tables(spark, data_dir, options.tables), options
    )
    saved_df = features.save_encoded(resolve_output_path(spark, output_dir, "features"))
    indicators = active_indicators_from_encoded(
        encoding.get_indicator_names(features.levels)
    )
    return saved_df.select(KEY, *options.numeric, indicators.alias("active_indicators"))


def feature_output_sql(source_sql: str, options: FeatureOptions) -> str:
    """Build SQL that selects the output columns of :func:`save_features` from ``source_sql``."""
    return f"""
        SELECT userid, {", ".join(options.numeric)},
               concat_ws(',', {INDICATORS_SQL}) AS active_indicators
        FROM ({source_sql})
    """


def features_nullable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main feature job, saving one encoded row per applicant with nulls preserved."""
    return save_features(spark, data_dir, DEFAULT_FEATURE_OPTIONS, output_dir)


FEATURES_NULLABLE_SQL = feature_output_sql(FEATURES_SQL, DEFAULT_FEATURE_OPTIONS)


def features_zero_filled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save features using the wide table's conventions: nulls zero-filled, maxima floored at 0."""
    return save_features(spark, data_dir, ZERO_FILLED_OPTIONS, output_dir)


ZERO_FILLED_SQL = f"SELECT *, {DERIVED_SQL} FROM ({WIDE_TABLE_SQL})"
FEATURES_ZERO_FILLED_SQL = feature_output_sql(ZERO_FILLED_SQL, ZERO_FILLED_OPTIONS)


def features_with_bank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save nullable features plus bank income and spending, including users with only bank data."""
    return save_features(spark, data_dir, WITH_BANK_OPTIONS, output_dir)


FEATURES_WITH_BANK_SQL = feature_output_sql(
    f"""SELECT * REPLACE (browse_data - minimun_repay AS f4),
               income_tm + outcome_tm - 2 * loan_time AS f2
        FROM ({FEATURES_SQL}) FULL JOIN ({BANK_FLOW_MEANS_SQL}) USING (userid)""",
    WITH_BANK_OPTIONS,
)


def encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table: numeric features and a one-hot column per observed level."""
    return build_features(load_tables(spark, data_dir))


def credit_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unencoded credit profiles, with one row per applicant, profile row and loan row."""
    return build_credit_profiles(load_tables(spark, data_dir))


CREDIT_PROFILE_JOIN_SQL = f"""
    SELECT * EXCLUDE (bank_id), {DERIVED_SQL} FROM ({APPLICANTS_SQL})
    LEFT JOIN (SELECT * EXCLUDE (split, delivery) FROM user_info) USING (userid)
    LEFT JOIN ({BILL_MAXIMA_SQL}) USING (userid)
    LEFT JOIN ({BROWSE_TOTALS_SQL}) USING (userid)
    LEFT JOIN (SELECT userid, loan_time FROM loan_time) USING (userid)
"""


@scratch_scope()
def category_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the category levels that define the indicator columns and their order as ``levels``."""
    codes = get_category_codes(
        load_tables(spark, data_dir, ["user_info", "bill_detail"])
    )
    levels = encoding.category_levels(codes, CATEGORY_COLUMNS)
    return save_table(levels, resolve_output_path(spark, output_dir, "levels"))


CATEGORY_LEVELS_SQL = f"""
    SELECT column_name, level_code, column_name || '#' || level_code AS indicator,
           row_number() OVER (
               ORDER BY list_position({list(CATEGORY_COLUMNS)}, column_name), level_code
           )::INT AS indicator_no,
           count(*) AS users
    FROM ({CATEGORY_CODES_SQL}) WHERE level_code IS NOT NULL GROUP BY column_name, level_code
"""


def encode_with_training_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save ``levels`` on labelled applicants, then one-hot encode the unlabelled ones.

    This keeps the indicators aligned with a trained model when new applicants have unseen codes.
    """
    features = build_features_with_labels(spark, data_dir)
    codes = materialize(features.select(KEY, "label", *CATEGORY_COLUMNS))
    training_levels = encoding.category_levels(
        codes.filter("label IS NOT NULL"), CATEGORY_COLUMNS
    )
    saved_df = save_table(
        training_levels, resolve_output_path(spark, output_dir, "levels")
    )
    levels = encoding.collect_category_levels(saved_df, CATEGORY_COLUMNS)
    return encoding.one_hot_encode_long(codes.filter("label IS NULL"), KEY, levels)


ENCODE_WITH_TRAINING_LEVELS_SQL = f"""
    WITH codes AS ({CATEGORY_CODES_SQL}),
    levels AS (SELECT DISTINCT column_name, level_code AS known FROM codes
               WHERE label IS NOT NULL AND level_code IS NOT NULL)
    SELECT userid, column_name || '#' || known AS indicator,
           (level_code IS NOT DISTINCT FROM known)::INT AS is_set,
           coalesce(bool_and(level_code <> known) OVER (PARTITION BY userid, column_name), false)
               AS unseen
    FROM codes JOIN levels USING (column_name) WHERE label IS NULL
"""


@scratch_scope()
def model_input_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one imputed input array per applicant as ``inputs`` and return it in long format."""
    features = FeatureSet.from_tables(load_tables(spark, data_dir))
    inputs_df = features.save_packed(resolve_output_path(spark, output_dir, "inputs"))
    return inputs_df.select(
        KEY, F.posexplode("inputs").alias("feature_no", "feature_value")
    ).select(
        KEY,
        F.expr("feature_no + 1 AS input_no"),
        lookup_feature_name(features.filled_inputs).alias("feature"),
        "feature_value",
    )


INDICATOR_VALUES_SQL = f"""
    SELECT userid, label, indicator AS feature, indicator_no,
           (codes.level_code IS NOT DISTINCT FROM levels.level_code)::DOUBLE AS value
    FROM ({CATEGORY_CODES_SQL}) codes JOIN ({CATEGORY_LEVELS_SQL}) levels USING (column_name)
"""
MODEL_INPUT_MATRIX_SQL = f"""
    WITH numbers AS (SELECT *, list_position({DEFAULT_FEATURE_OPTIONS.numeric}, feature) AS place
                     FROM ({NUMERIC_VALUES_SQL}))
    SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY part, place)::INT AS input_no,
           feature, feature_value
    FROM (SELECT userid, 1 AS part, place, feature, coalesce(value, 0) AS feature_value FROM numbers
          UNION ALL SELECT userid, 2, indicator_no, feature, value FROM ({INDICATOR_VALUES_SQL})
          UNION ALL SELECT userid, 3, place, feature || '_missing', (value IS NULL)::DOUBLE
                    FROM numbers)
"""
