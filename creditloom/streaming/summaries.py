"""Per-user summaries maintained incrementally from streams.

The aggregates (column maxima, sums and greatest rows) are associative and commutative, so each
micro-batch is aggregated independently and upserted. Late rows are never dropped, and no stream
waits for another.
"""

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.frames import union_all
from creditloom.operators.rollups import (
    build_user_summaries,
    build_aggregate_exprs,
    aggregate_by_key,
)
from creditloom.plans.folder_jobs import preaggregate_logs
from creditloom.plans.wide_table import WideTableStore, merge_summaries
from creditloom.schemas import (
    APPLICANT_TABLES,
    BILL_COLUMNS,
    BROWSE_VALUES,
    KEY,
    PROFILE_COLUMNS,
    USER_SUMMARIES,
)
from creditloom.sources.mixed_folder import (
    get_accepted_tables,
    validate_records,
    get_rejected_records,
    stream_lines,
    tag_records,
)
from creditloom.sources.tables import get_table_path
from creditloom.storage.scratch import materialize
from creditloom.storage.upserts import UpsertTable, append_batch_idempotent
from creditloom.streaming.job import StreamJob, create_file_stream_reader, stream_table


def stream_applicant_tables(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return the union of the streams of the four applicant tables in ``folder``."""
    streams = (
        stream_table(
            spark, get_table_path(folder, table_name), table_name, files_per_batch
        )
        for table_name in APPLICANT_TABLES
    )
    return union_all(streams).drop("tm_encode_2", "split", "delivery")


def stream_mixed_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream tagged records from the text files, whole or split into parts, in a mixed folder."""
    return tag_records(
        stream_lines(create_file_stream_reader(spark, files_per_batch), folder)
    )


class WideTable(StreamJob):
    """Maintain the wide table in ``wide`` from :func:`stream_applicant_tables`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._store = WideTableStore(spark, f"{folder}/wide")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Selecting a whole profile row needs a sort, so reduce the logs by hash aggregation first.
        preaggregated_df = aggregate_by_key(
            batch_df,
            [KEY, *PROFILE_COLUMNS],
            **build_aggregate_exprs([*BILL_COLUMNS, "loan_time"], "max({0})"),
            **build_aggregate_exprs(BROWSE_VALUES, "sum({0})"),
        )
        self._store.summaries.upsert(merge_summaries(preaggregated_df), [batch_id])

    def read(self) -> DataFrame:
        return self._store.read()


class FolderIntake(StreamJob):
    """Ingest :func:`stream_mixed_folder` into per-user ``summaries`` and a ``quarantine`` table.

    Malformed records and files from other sources never fail the query.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._summaries = UpsertTable(
            spark, f"{folder}/summaries", USER_SUMMARIES, self._merge
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return validate_records(stream_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        preaggregated_df = materialize(preaggregate_logs(batch_df))
        append_batch_idempotent(
            get_rejected_records(preaggregated_df),
            f"{self.folder}/quarantine",
            batch_id,
        )
        self._summaries.upsert(
            build_user_summaries(get_accepted_tables(preaggregated_df)), [batch_id]
        )

    def read(self) -> DataFrame:
        return self._summaries.read()

    @staticmethod
    def _merge(summaries_df: DataFrame) -> DataFrame:
        sum_columns = [*BROWSE_VALUES, "profile_records", "loan_records"]
        return aggregate_by_key(
            summaries_df,
            KEY,
            **build_aggregate_exprs(BILL_COLUMNS, "max({0})"),
            **build_aggregate_exprs(sum_columns, "sum({0})"),
        )
