"""Build, preview, export and incrementally update the zero-filled 23-column wide table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.frames import collect_bounded, select_features, union_all
from creditloom.operators.joins import build_wide_table, zero_fill
from creditloom.operators.ordering import preview
from creditloom.operators.rollups import (
    build_aggregate_exprs,
    max_row_sql,
    aggregate_by_key,
)
from creditloom.plans.features import aggregate_logs, summarize_users
from creditloom.schemas import (
    APPLICANT_TABLES,
    BILL_COLUMNS,
    BROWSE_VALUES,
    FILE_SCHEMAS,
    KEY,
    PROFILE_COLUMNS,
    WIDE_TABLE,
)
from creditloom.settings import MAX_DELIVERIES
from creditloom.sources.result_files import read_wide, write_wide
from creditloom.sources.tables import Tables, save_tables
from creditloom.storage.upserts import UpsertTable


def wide_table(tables: Tables) -> DataFrame:
    """Build the wide table directly from the raw tables."""
    return build_wide_table(aggregate_logs(tables))


def stage_aggregates(tables: Tables, path: str) -> dict[str, DataFrame]:
    """Save the per-user log summaries, profiles and loan times, one Parquet folder per source."""
    return save_tables(aggregate_logs(tables), path)


def stage_and_merge(
    tables: Tables, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Stage aggregates in ``buf``, merge them into wide files in ``result`` and read those back."""
    wide_df = build_wide_table(stage_aggregates(tables, f"{output_dir}/buf"))
    write_wide(wide_df, f"{output_dir}/result", single_file)
    return read_wide(wide_df.sparkSession, f"{output_dir}/result")


def preview_wide(tables: Tables, n: int = 5) -> DataFrame:
    """Return the wide rows for the ``n`` lowest keys, without aggregating all other users.

    The n-th lowest profile key is an upper bound on the result's keys, so predicate pushdown lets
    the Parquet scans skip the rest.
    """
    lowest_keys = preview(tables["user_info"].select(KEY).distinct(), KEY, n)
    key_count, max_key = lowest_keys.agg(F.count(KEY), F.max(KEY)).first()
    if key_count == n:
        tables = {
            name: table.filter(F.col(KEY) <= max_key) for name, table in tables.items()
        }
    return preview(wide_table(tables), KEY, n)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge each user's partial summaries, as if all source rows had been aggregated at once."""
    merged = aggregate_by_key(
        summaries,
        KEY,
        profile=max_row_sql(PROFILE_COLUMNS),
        **build_aggregate_exprs([*BILL_COLUMNS, "loan_time"], "max({0})"),
        **build_aggregate_exprs(BROWSE_VALUES, "sum({0})"),
    )
    return merged.select("*", "profile.*").drop("profile")


class WideTableStore:
    """A persisted wide table that is updated incrementally, without rereading older source rows.

    Summaries are stored before zero-filling, because a filled 0 would be indistinguishable from a
    real one when a conflicting profile arrives later.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.summaries = UpsertTable(spark, path, WIDE_TABLE, merge_summaries, key=KEY)

    def read(self) -> DataFrame:
        """Read the current version of the wide table."""
        return zero_fill(self.summaries.read())

    def lacks(self) -> Column:
        """Build a filter for unapplied deliveries, using ranges so that scans can skip files."""
        applied_ranges = self.summaries.version().batch_ranges
        predicates = (
            f"(delivery < {first} OR delivery > {last})"
            for first, last in applied_ranges
        )
        return F.expr(" AND ".join(["true", *predicates]))

    def apply_deliveries(self, tables: Tables) -> None:
        """Atomically upsert the rows of every ``delivery`` that has not been applied yet.

        Each delivery must be passed in full. Reapplying it is a no-op, and passing different rows
        under an applied delivery number is an error.
        """
        applied = dict(self.summaries.version().notes or [])
        incoming = _compute_delivery_checksums(tables)
        if conflicts := [
            delivery
            for delivery, checksum in incoming.items()
            if applied.get(delivery, checksum) != checksum
        ]:
            raise ValueError(
                f"deliveries {sorted(conflicts)} were applied before, with other rows"
            )
        if new_deliveries := sorted(incoming.keys() - applied.keys()):
            unapplied_tables = {
                name: df.filter(self.lacks()) for name, df in tables.items()
            }
            checksums = sorted((applied | incoming).items())
            self.summaries.upsert(
                summarize_users(unapplied_tables), new_deliveries, checksums
            )

    def changes(self, delivery: int) -> DataFrame:
        """Return the wide table with each row's ``change_type`` for an applied delivery.

        Only the users in that delivery are merged and compared.
        """
        base_df, delta_df = self.summaries.read_apart(delivery)
        before_df = base_df.join(delta_df, KEY, "left_semi")
        after_df = merge_summaries(before_df.unionByName(delta_df)).select(
            *WIDE_TABLE.names
        )
        unchanged_df = zero_fill(base_df.join(delta_df, KEY, "left_anti"))
        return unchanged_df.withColumn("change_type", F.lit("unchanged")).unionByName(
            with_change_type(zero_fill(before_df), zero_fill(after_df))
        )


def _compute_delivery_checksums(tables: Tables) -> dict[int, list[int]]:
    """Compute each delivery's row count and order-independent checksum."""
    hashed_df = union_all(
        tables[name].withColumn("hash", F.hash(F.lit(name), *FILE_SCHEMAS[name].names))
        for name in APPLICANT_TABLES
    )
    checksums_df = hashed_df.groupBy("delivery").agg(F.count("*"), F.sum("hash"))
    checksums_pdf = collect_bounded(checksums_df, MAX_DELIVERIES, "deliveries")
    return {delivery: checksum for delivery, *checksum in checksums_pdf.values.tolist()}


def with_change_type(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add a ``change_type`` column to ``after_df``: inserted, updated or unchanged."""
    value_struct = F.expr(f"struct({', '.join(select_features(after_df).columns[1:])})")
    joined_df = after_df.join(
        before_df.select(KEY, value_struct.alias("earlier")), KEY, "left"
    )
    change_type = (
        F.when(F.isnull("earlier"), "inserted")
        .when(F.col("earlier").eqNullSafe(value_struct), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumn("change_type", change_type).drop("earlier")
