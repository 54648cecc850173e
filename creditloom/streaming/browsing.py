"""Streaming aggregation of the browsing log into per-user and per-day totals."""

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators.frames import collect_bounded, create_small_dataframe
from creditloom.operators.rollups import rollup_max, rollup_sum
from creditloom.schemas import (
    BROWSE_TOTALS,
    BROWSE_VALUES,
    INT,
    KEY,
    LONG,
    SECONDS_PER_DAY,
    build_schema,
)
from creditloom.settings import MAX_DELIVERIES
from creditloom.storage.upserts import UpsertTable, append_batch_idempotent
from creditloom.streaming.job import StreamJob

USER_TOTALS_SCHEMA = build_schema(BROWSE_TOTALS, browse_events=LONG)
DAILY_TOTALS_SCHEMA = build_schema(
    day_no=LONG, browse_events=LONG, browse_data=LONG, browse_tag=LONG, late_events=LONG
)
MAX_DELAY_SECONDS = 7 * SECONDS_PER_DAY


class BrowseTotals(StreamJob):
    """Maintain per-user browsing sums and event counts in the ``totals`` table.

    Each micro-batch is aggregated and upserted, so the query itself is stateless. Totals are not
    duplicated in a state store, and late rows are always counted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._totals = UpsertTable(
            spark, f"{folder}/totals", USER_TOTALS_SCHEMA, self._add_up
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.upsert(
            self._add_up(batch_df.withColumn("browse_events", F.lit(1))), [batch_id]
        )

    def read(self) -> DataFrame:
        return self._totals.read()

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        return rollup_sum(totals_df, KEY, USER_TOTALS_SCHEMA.names[1:])


class DailyBrowsing(StreamJob):
    """Maintain browsing totals per event-time day in ``daily`` and route late rows to ``late``.

    A row is late if it is more than ``max_delay_seconds`` behind the maximum event time of all
    lower-numbered deliveries. Spark's built-in watermark advances per batch and drops rows
    silently, so the job tracks each delivery's maximum event time itself and commits it with the
    totals. The result is independent of batch size. Deliveries are expected in ascending order.
    Rows that arrive after a higher-numbered delivery was processed would retroactively change
    which rows are late, so they are routed to ``out_of_order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay_seconds: int = MAX_DELAY_SECONDS,
    ) -> None:
        super().__init__(spark, folder)
        self._max_delay = max_delay_seconds
        self._daily = UpsertTable(
            spark, f"{folder}/daily", DAILY_TOTALS_SCHEMA, self._add_up
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(f"{KEY} IS NOT NULL AND tm_encode_2 > 0")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        current_version = self._daily.version()
        if current_version.includes(batch_id):
            return
        max_times, batch_max_times = dict(
            current_version.notes or []
        ), self._newest_times(batch_df)
        if max_times and batch_max_times and min(batch_max_times) < max(max_times):
            is_out_of_order = F.col("delivery") < max(max_times)
            append_batch_idempotent(
                batch_df.where(is_out_of_order), f"{self.folder}/out_of_order", batch_id
            )
            batch_df = batch_df.where(~is_out_of_order)
            batch_max_times = {
                delivery: ts
                for delivery, ts in batch_max_times.items()
                if delivery >= max(max_times)
            }
        max_times |= {
            delivery: max(ts, max_times.get(delivery, 0))
            for delivery, ts in batch_max_times.items()
        }
        # The broadcast side has one row per delivery.
        flagged_df = batch_df.join(
            F.broadcast(self._deadlines(batch_df.sparkSession, max_times)), "delivery"
        )
        flagged_df = flagged_df.withColumn("late", F.expr("tm_encode_2 < deadline"))

        append_batch_idempotent(
            flagged_df.where("late").select(*batch_df.columns),
            f"{self.folder}/late",
            batch_id,
        )
        increments_df = flagged_df.selectExpr(
            f"tm_encode_2 DIV {SECONDS_PER_DAY} AS day_no",
            "int(NOT late) AS browse_events",
            *(f"if(late, 0, {name}) AS {name}" for name in BROWSE_VALUES),
            "int(late) AS late_events",
        )
        self._daily.upsert(
            self._add_up(increments_df), [batch_id], notes=sorted(max_times.items())
        )

    def read(self) -> DataFrame:
        return self._daily.read()

    @staticmethod
    def _add_up(daily_df: DataFrame) -> DataFrame:
        return rollup_sum(daily_df, "day_no", DAILY_TOTALS_SCHEMA.names[1:])

    @staticmethod
    def _newest_times(batch_df: DataFrame) -> dict[int, int]:
        max_times_df = rollup_max(batch_df, "delivery", ["tm_encode_2"])
        return dict(
            collect_bounded(max_times_df, MAX_DELIVERIES, "deliveries").values.tolist()
        )

    def _deadlines(
        self, spark: SparkSession, max_times: Mapping[int, int]
    ) -> DataFrame:
        """Return each delivery's watermark: the event time below which its rows are late."""
        event_times = pd.Series(max_times, dtype="int64").sort_index()
        watermarks = event_times.cummax().shift(fill_value=0) - self._max_delay
        watermarks_pdf = pd.DataFrame(
            {"delivery": event_times.index, "deadline": watermarks}
        )
        return create_small_dataframe(
            spark, watermarks_pdf, build_schema(delivery=INT, deadline=LONG)
        )
