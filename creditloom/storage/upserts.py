"""Parquet tables with exactly-once batch writes, for incremental and streaming jobs."""

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.storage.folders import (
    exists,
    list_visible_entries,
    publish,
    read_json,
    write_json,
)


def append_batch_idempotent(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append ``rows`` to a Parquet table as a ``batch`` partition, unless it already exists."""
    partition_path = f"{path}/batch={batch_id}"
    if not exists(rows.sparkSession, partition_path):
        with publish(rows.sparkSession, partition_path) as staging_path:
            rows.write.parquet(staging_path)


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of an :class:`UpsertTable`. ``added`` is the part its upsert wrote."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    batch_ranges: list[list[int]] = field(default_factory=list)
    notes: Any = None
    added: str | None = None

    def includes(self, batch_id: int) -> bool:
        """Return whether the batch has been applied."""
        return any(start <= batch_id <= end for start, end in self.batch_ranges)

    def ranges_with(self, batch_ids: Collection[int]) -> list[list[int]]:
        """The applied batches and some more, as runs of consecutive ids."""
        ranges: list[list[int]] = []
        for start, end in sorted(
            [*self.batch_ranges, *([batch_id, batch_id] for batch_id in batch_ids)]
        ):
            if ranges and start <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], end)
            else:
                ranges.append([start, end])
        return ranges


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with batch size rather than table size.

    An upsert writes only the changed keys as a new Parquet part, then commits a small version file
    that lists the live parts. Readers therefore always see a consistent snapshot. ``merge`` reduces
    rows with the same key to one. It runs on read and during compaction, which combines every
    ``fan_in`` parts of one level into a part of the next. Both the part count and write
    amplification thus grow logarithmically with the number of upserts. Only one writer is supported.

    If ``key`` is set, ``merge`` receives only the keys present in newer parts. The remaining rows
    of the oldest part, which make up most of a slowly changing table, bypass the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        key: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._merge = merge
        self._fan_in = fan_in
        self._key = key
        version_files = list_visible_entries(spark, f"{path}/versions")
        self._number = (
            int(version_files[-1].removesuffix(".json")) if version_files else 0
        )

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        while exists(self._spark, self._version_file(self._number + 1)):
            self._number += 1
        return self._load(self._number)

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key. Later upserts do not affect it."""
        return self._read_parts(self.version().parts)

    def read_apart(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return the table excluding the upsert that applied ``batch_id``, and that upsert's rows.

        This reads the parts of all versions since then, so they must not have been deleted.
        """
        version, added_parts = self.version(), []
        while version.includes(batch_id):
            added_parts.insert(0, version.added)
            version = self._load(version.number - 1)
        return self._read_parts(version.parts + added_parts[1:]), self._read_parts(
            added_parts[:1]
        )

    def upsert(
        self, rows: DataFrame, batch_ids: Collection[int] = (), notes: Any = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key, unless ``batch_ids`` were already applied.

        ``notes`` is JSON-serializable metadata that is committed together with the rows.
        """
        current_version = self.version()
        applied_ids = [
            batch_id for batch_id in batch_ids if current_version.includes(batch_id)
        ]
        if applied_ids and len(applied_ids) < len(batch_ids):
            raise ValueError(
                f"the rows mix new batches with the applied batches {applied_ids}"
            )
        if applied_ids:
            return
        new_part = self._write_part(rows)
        parts = self._compact(
            [*current_version.parts, new_part], current_version.number + 1
        )
        next_version = TableVersion(
            current_version.number + 1,
            parts,
            current_version.ranges_with(batch_ids),
            notes,
            new_part,
        )
        write_json(
            self._spark, self._version_file(next_version.number), asdict(next_version)
        )

    def unused_parts(self) -> list[str]:
        """Return the part folders no longer needed by the table or by a retry of its last upsert."""
        latest_version = self.version()
        live_parts = {
            *latest_version.parts,
            latest_version.added,
            *self._load(latest_version.number - 1).parts,
        }
        part_names = list_visible_entries(self._spark, f"{self._path}/parts")
        return [
            self._part_folder(name) for name in part_names if name not in live_parts
        ]

    def _compact(self, parts: list[str], upsert_count: int) -> list[str]:
        """Compact the newest parts, one level for each time ``fan_in`` divides ``upsert_count``."""
        num_to_compact = 1
        while upsert_count % self._fan_in == 0:
            upsert_count = upsert_count // self._fan_in
            num_to_compact = num_to_compact + self._fan_in - 1
        if num_to_compact == 1:
            return parts
        return [
            *parts[:-num_to_compact],
            self._write_part(self._read_parts(parts[-num_to_compact:])),
        ]

    def _write_part(self, rows: DataFrame) -> str:
        part_name = uuid.uuid4().hex
        rows.select(*self._schema.names).to(self._schema).write.parquet(
            self._part_folder(part_name)
        )
        return part_name

    def _read_parts(self, parts: list[str]) -> DataFrame:
        columns = self._schema.names
        if len(parts) <= 1:
            return self._scan(parts)
        if self._key is None:
            return self._merge(self._scan(parts)).select(*columns)
        base_df = self._scan(parts[:1])
        updates_df = self._scan(parts[1:])
        changed_df = base_df.join(updates_df, self._key, "left_semi").unionByName(
            updates_df
        )
        unchanged_df = base_df.join(updates_df, self._key, "left_anti")
        return unchanged_df.select(*columns).union(
            self._merge(changed_df).select(*columns)
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *map(self._part_folder, parts)
        )

    def _load(self, version_number: int) -> TableVersion:
        if version_number < 1:
            return TableVersion()
        return TableVersion(
            **read_json(self._spark, self._version_file(version_number))
        )

    def _part_folder(self, part_name: str) -> str:
        return f"{self._path}/parts/{part_name}"

    def _version_file(self, version_number: int) -> str:
        return f"{self._path}/versions/{version_number:010d}.json"
