"""Build one row of model features per applicant from the raw tables.

There are two modes for missing values. In ``nullable`` mode they stay null and maxima are not
clamped. In ``zero_filled`` mode, which the wide file uses, missing numbers and codes become 0,
maxima are floored at 0, and the maximum ``bank_id`` is also a feature.
"""

from dataclasses import dataclass
from typing import Literal, Self, get_args

from pyspark.sql import DataFrame

from creditloom.functions.inputs import FLAG_SUFFIX
from creditloom.operators.derived import (
    bank_time_offset,
    browse_repay_gap,
    derive_features,
)
from creditloom.operators.encoding import (
    assemble_features,
    get_indicator_names,
    fit_category_levels,
    one_hot_encode,
)
from creditloom.operators.frames import select_features
from creditloom.operators.joins import (
    join_bank_features,
    join_profiles,
    join_deduplicated_profiles,
    zero_fill,
)
from creditloom.operators.labels import with_labels
from creditloom.operators.rollups import (
    build_aggregate_exprs,
    aggregate_by_key,
    aggregate_by_trade_type,
    aggregate_counts,
    rollup_max,
    rollup_sum,
    merge_aggregates,
)
from creditloom.plans.history import aggregate_as_of_loan, summarize_before_loan
from creditloom.schemas import (
    APPLICANT_TABLES,
    BILL_AMOUNTS,
    BILL_COLUMNS,
    BROWSE_VALUES,
    CATEGORY_COLUMNS,
    KEY,
    WIDE_TABLE,
)
from creditloom.sources.tables import Tables, save_table
from creditloom.storage.scratch import materialize

Mode = Literal["nullable", "zero_filled"]

MODES = get_args(Mode)
DERIVED_FEATURES = ("time", "f3", "f4")
BANK_FEATURES = ("income", "outcome", "income_tm", "outcome_tm", "f2")


@dataclass(frozen=True)
class FeatureOptions:
    """Options that select which version of the features to build.

    ``bank`` adds the bank flow features and computes ``f4`` against the minimum repayment.
    ``point_in_time`` excludes log rows with no timestamp or a timestamp after the loan.
    """

    mode: Mode = "nullable"
    bank: bool = False
    point_in_time: bool = False

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")

    @property
    def tables(self) -> tuple[str, ...]:
        """Names of the source tables that these features require."""
        return (*APPLICANT_TABLES, "bank_detail") if self.bank else APPLICANT_TABLES

    @property
    def numeric(self) -> list[str]:
        """Numeric feature names, in model input order."""
        excluded = {
            KEY,
            *CATEGORY_COLUMNS,
            *(["bank_id"] if self.mode == "nullable" else []),
        }
        base_features = [name for name in WIDE_TABLE.names if name not in excluded]
        return [
            *base_features,
            *DERIVED_FEATURES,
            *(BANK_FEATURES if self.bank else ()),
        ]


DEFAULT_FEATURE_OPTIONS = FeatureOptions()
ZERO_FILLED_OPTIONS = FeatureOptions(mode="zero_filled")
WITH_BANK_OPTIONS = FeatureOptions(bank=True)
POINT_IN_TIME_OPTIONS = FeatureOptions(point_in_time=True)


def aggregate_logs(tables: Tables) -> dict[str, DataFrame]:
    """Return the four applicant tables, aggregating bills (max) and browsing (sum) per user."""
    return {
        "user_info": select_features(tables["user_info"], drop=("split", "delivery")),
        "bill_detail": rollup_max(tables["bill_detail"], KEY, BILL_COLUMNS),
        "browse_history": rollup_sum(tables["browse_history"], KEY, BROWSE_VALUES),
        "loan_time": select_features(tables["loan_time"], keep=["loan_time"]),
    }


def summarize_users(tables: Tables) -> DataFrame:
    """Return one row per applicant with the wide table's columns, leaving missing values null."""
    return join_deduplicated_profiles(aggregate_logs(tables))


def get_applicant_keys(tables: Tables) -> DataFrame:
    """Return the distinct ``userid`` values of all applicants."""
    return summarize_users(tables).select(KEY)


def get_category_codes(tables: Tables) -> DataFrame:
    """Return the six category codes of every user who has a profile or a bill."""
    repay_states = rollup_max(tables["bill_detail"], KEY, ["repay_state"])
    return join_deduplicated_profiles(
        {"user_info": tables["user_info"], "bill_detail": repay_states}
    )


def bank_flow_means(transactions: DataFrame) -> DataFrame:
    """Compute each user's mean transaction amount and time, pivoted by income and spending."""
    return aggregate_by_trade_type(transactions, "avg")


def build_credit_profiles(tables: Tables) -> DataFrame:
    """Build human-readable, unencoded profiles, keeping all conflicting profile and loan rows."""
    return derive_features(join_profiles(aggregate_logs(tables)).drop("bank_id"))


def build_activity_profile(tables: Tables) -> DataFrame:
    """Count each user's bills, banks and browsing actions, and average each bill amount."""
    bills = tables["bill_detail"]
    browsing = tables["browse_history"]
    distinct_columns = {
        "distinct_actions": "browse_data",
        "distinct_tags": "browse_tag",
    }
    per_user_bank = aggregate_by_key(
        bills,
        [KEY, "bank_id"],
        bills="count(*)",
        **build_aggregate_exprs(BILL_AMOUNTS, "sum({0})"),
        **{f"known_{name}": f"count({name})" for name in BILL_AMOUNTS},
    )
    mean_exprs = {
        f"mean_{name}": f"try_divide(sum({name}), sum(known_{name}))"
        for name in BILL_AMOUNTS
    }
    profile = merge_aggregates(
        [
            aggregate_by_key(
                per_user_bank,
                KEY,
                bills="sum(bills)",
                banks="count(bank_id)",
                **mean_exprs,
            ),
            aggregate_counts(browsing, KEY, "browse_events", **distinct_columns),
        ]
    )
    count_columns = ["bills", "banks", "browse_events", *distinct_columns]
    return profile.select(KEY, *count_columns, *mean_exprs).fillna(0, count_columns)


def build_applicant_features(
    tables: Tables, options: FeatureOptions = DEFAULT_FEATURE_OPTIONS
) -> DataFrame:
    """Build one row per applicant with the numeric features and unencoded category codes."""
    summarize = summarize_before_loan if options.point_in_time else summarize_users
    return build_features_from_summary(
        add_bank_flows(summarize(tables), tables, options), options
    )


def add_bank_flows(
    summary: DataFrame, tables: Tables, options: FeatureOptions
) -> DataFrame:
    """Join the bank flow means to a per-user summary if ``options.bank`` is set."""
    if not options.bank:
        return summary
    if options.point_in_time:
        return join_bank_features(
            summary, aggregate_as_of_loan(tables, "bank_detail", bank_flow_means)
        )
    return join_bank_features(summary, bank_flow_means(tables["bank_detail"]))


def build_features_from_summary(
    summary: DataFrame, options: FeatureOptions
) -> DataFrame:
    """Project each summary row to features, the last step of :func:`build_applicant_features`."""
    features = derive_features(
        zero_fill(summary) if options.mode == "zero_filled" else summary
    )
    if options.bank:
        features = features.transform(bank_time_offset).transform(browse_repay_gap)
    return select_features(features, keep=[*options.numeric, *CATEGORY_COLUMNS])


@dataclass(frozen=True)
class FeatureSet:
    """Materialized applicant features and their fitted category levels."""

    table: DataFrame
    options: FeatureOptions
    levels: dict[str, list[int]]

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        options: FeatureOptions,
        labels: DataFrame | None = None,
    ) -> Self:
        """Materialize the features, joined to ``labels`` if given, and fit levels on all rows."""
        table = materialize(
            features if labels is None else with_labels(features, labels)
        )
        return cls(table, options, fit_category_levels(table, CATEGORY_COLUMNS))

    @classmethod
    def from_tables(
        cls,
        tables: Tables,
        options: FeatureOptions = DEFAULT_FEATURE_OPTIONS,
        labels: DataFrame | None = None,
    ) -> Self:
        """Build features from the raw tables and :meth:`prepare` them."""
        return cls.prepare(build_applicant_features(tables, options), options, labels)

    @property
    def tree_inputs(self) -> list[str]:
        """Input names for models that handle nulls natively: numeric features, then indicators."""
        return [*self.options.numeric, *get_indicator_names(self.levels)]

    @property
    def filled_inputs(self) -> list[str]:
        """Input names for models that impute nulls as 0: tree inputs, then missing-value flags."""
        return [
            *self.tree_inputs,
            *(name + FLAG_SUFFIX for name in self.options.numeric),
        ]

    def encoded(self) -> DataFrame:
        """Return the table with the category codes replaced by one-hot columns."""
        return one_hot_encode(self.table, CATEGORY_COLUMNS, self.levels)

    def save_encoded(self, path: str) -> DataFrame:
        """Publish :meth:`encoded` as Parquet, with the levels in ``_levels.json``."""
        return save_table(self.encoded(), path, levels=self.levels)

    def save_packed(self, path: str) -> DataFrame:
        """Publish one array of :attr:`filled_inputs` per user, their names in ``_inputs.json``."""
        assembled_df = assemble_features(self.table, self.filled_inputs, missing="fill")
        return save_table(
            assembled_df.select(KEY, "inputs"), path, inputs=self.filled_inputs
        )


def build_features(
    tables: Tables,
    mode: Mode = "nullable",
    bank: bool = False,
    point_in_time: bool = False,
) -> DataFrame:
    """Build one encoded row per applicant. Levels are fitted on train and test users together."""
    return FeatureSet.from_tables(
        tables, FeatureOptions(mode, bank, point_in_time)
    ).encoded()
