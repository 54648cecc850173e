"""Shared streaming utilities: typed file sources and an exactly-once micro-batch base class."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from creditloom.sources.tables import STORED_SCHEMAS
from creditloom.storage.scratch import scratch_scope


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each new file once, oldest first."""
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the schema of ``table_name``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(STORED_SCHEMAS[table_name])
        .parquet(path)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and outputs under ``folder``.

    On restart, Spark replays the uncommitted micro-batch with the same batch id. Every sink
    records the batch ids it has committed, so no row is lost or counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the sinks. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current snapshot of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without ``trigger_interval``, process the available files and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(scratch_scope()(self.apply_batch))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available files and block until the query terminates."""
        self.start(stream_df).awaitTermination()
