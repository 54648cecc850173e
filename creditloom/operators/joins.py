"""Join applicant profiles with per-user aggregates and loan times."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.operators.frames import fill_missing_with_zero, select_features
from creditloom.operators.rollups import (
    floor_bill_maxima,
    deduplicate_by_max_row,
    rollup_max,
    merge_aggregates,
)
from creditloom.operators.skew import salted_outer_join
from creditloom.schemas import KEY, PROFILE_COLUMNS, TIME_COLUMNS, WIDE_TABLE

# Tables that should have one row per user, but arrive with duplicate and revised records.
UNAGGREGATED_TABLES = ("user_info", "loan_time")


def join_profiles(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Full outer join ``tables`` in order, keeping every profile and loan row.

    A user with p profiles and l loans gets p * l rows; unmatched sources produce nulls. All tables
    except ``user_info`` and ``loan_time`` must already be aggregated to one row per user.
    """
    keyed_dfs = [table.filter(table[key].isNotNull()) for table in tables.values()]
    unaggregated_indices = [
        i for i, name in enumerate(tables) if name in UNAGGREGATED_TABLES
    ]
    return salted_outer_join(keyed_dfs, key, unaggregated_indices)


def join_deduplicated_profiles(
    tables: Mapping[str, DataFrame], key: str = KEY
) -> DataFrame:
    """Like :func:`join_profiles`, but deduplicated to exactly one row per user.

    Keeps the maximum profile row (compared as a struct) and the latest loan time, so the result
    does not depend on row order.
    """
    deduplicated = dict(tables)
    if "user_info" in tables:
        deduplicated["user_info"] = deduplicate_by_max_row(
            tables["user_info"], key, PROFILE_COLUMNS
        )
    if "loan_time" in tables:
        deduplicated["loan_time"] = rollup_max(tables["loan_time"], key, ["loan_time"])
    return merge_aggregates(deduplicated.values(), key)


def zero_fill(profiles: DataFrame) -> DataFrame:
    """Floor bill maxima at 0 and fill nulls with 0 in the wide table's non-time columns."""
    extra_cols = [name for name in profiles.columns if name not in WIDE_TABLE.names]
    return fill_missing_with_zero(
        floor_bill_maxima(profiles), exclude=[*TIME_COLUMNS, *extra_cols]
    )


def build_wide_table(tables: Mapping[str, DataFrame], key: str = KEY) -> DataFrame:
    """Build the zero-filled 23-column wide table from user aggregates, profiles and loan times."""
    merged = zero_fill(join_deduplicated_profiles(tables, key))
    return select_features(merged, keep=WIDE_TABLE.names[1:], key=key)


def join_bank_features(
    profile: DataFrame, bank: DataFrame, key: str = KEY
) -> DataFrame:
    """Full outer join bank transaction means to profiles that have one row per user."""
    return merge_aggregates([profile, bank], key)
