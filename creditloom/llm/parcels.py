"""Shuffle small per-word records in batches to avoid Spark's per-row overhead.

All records from one block of documents to one bucket are packed into a single row, with one binary
column per field. Hashes are stored raw, and integers as delta-encoded zigzag varints.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_run_starts,
    split_by_size,
)
from creditloom.llm.corpus import group_by_bucket, get_shuffle_partitions

# Splitting a block into more packed rows than this would leave too few records in each.
MAX_FAN_OUT = 8192

# Approximate number of records a task unpacks at once when streaming packed rows.
FOLD_RECORDS = 2**21

HASHES = "hashes"
_FINAL_BUCKETS = "final_buckets"


class BatchedShuffle:
    """Shuffles records with the given fields into ``buckets`` groups.

    The ``hashes`` field holds unsigned 64-bit hashes; all other fields hold integers. The first
    field may be None in some packed rows. Above ``MAX_FAN_OUT`` buckets the shuffle runs in two
    stages, by bucket range and then by final bucket, so packed rows stay large at any corpus size.
    """

    def __init__(self, buckets: int, *fields: str) -> None:
        self.buckets, self._fields = buckets, fields
        self._range = 1 if buckets <= MAX_FAN_OUT else math.isqrt(buckets) + 1
        self.schema = _schema([*fields, _FINAL_BUCKETS])

    def pack(
        self, partition_hashes: np.ndarray, *values: np.ndarray | None
    ) -> pa.RecordBatch:
        """Pack records into rows, bucketing each record by its unsigned partition hash."""
        range_ids, range_offsets = np.divmod(
            (partition_hashes % self.buckets).astype(np.int64), self._range
        )
        fields = dict(zip(self._fields, values, strict=True))
        return _pack_by_bucket(
            range_ids,
            fields | {_FINAL_BUCKETS: range_offsets if self._range > 1 else None},
        )

    def deliver(self, packed_df: DataFrame) -> GroupedData:
        """Shuffle the rows produced by :meth:`pack` and group them by ``bucket``."""
        if self._range == 1:
            return group_by_bucket(packed_df.drop(_FINAL_BUCKETS), self.buckets)
        # Spread each range over several tasks. Salting by source partition is stable on task retry.
        num_partitions = get_shuffle_partitions(packed_df.sparkSession)
        salt = F.spark_partition_id() % math.ceil(4 * num_partitions / self._range)
        salted_df = packed_df.withColumn("salt", salt).repartition(
            num_partitions, "bucket", "salt"
        )
        sorted_df = salted_df.sortWithinPartitions("bucket")
        return group_by_bucket(
            sorted_df.mapInArrow(self._pass_on, _schema(self._fields)), self.buckets
        )

    def _pass_on(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            null_rows = table.filter(table[self._fields[0]].is_null())
            for packed_rows, present_fields in (
                (table.drop_null(), self._fields),
                (null_rows, self._fields[1:]),
            ):
                range_ids = np.repeat(
                    packed_rows["bucket"].to_numpy(), packed_rows["records"].to_numpy()
                )
                buckets = range_ids * self._range + unpack_field(
                    packed_rows, _FINAL_BUCKETS
                )
                values = {
                    name: unpack_field(packed_rows, name) for name in present_fields
                }
                yield _pack_by_bucket(buckets, dict.fromkeys(self._fields) | values)


def unpack_field(packed_rows: pa.Table, field: str) -> np.ndarray:
    """Decode one field for all records, in row order."""
    data = flatten_bytes(packed_rows[field])[0]
    if field == HASHES:
        return np.require(data.view(np.uint64), requirements="A")
    zigzag = decode_varints(data)
    prefix_sums = sizes_to_offsets(((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64))
    record_counts = packed_rows["records"].to_numpy()
    return prefix_sums[1:] - np.repeat(
        prefix_sums[sizes_to_offsets(record_counts)[:-1]], record_counts
    )


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a stream of packed rows into tables of about ``FOLD_RECORDS`` records."""
    pending, num_records = [], 0
    for batch in batches:
        sizes = batch["records"].to_numpy()
        for rows in split_by_size(sizes, FOLD_RECORDS // 2):
            pending.append(batch[rows])
            num_records += sizes[rows].sum()
            if num_records >= FOLD_RECORDS:
                yield pa.Table.from_batches(pending)
                pending, num_records = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as LEB128 (7 bits per byte, low first); return bytes and offsets."""
    sizes = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        unfinished = np.flatnonzero(has_more)
        values = values[unfinished] >> 7
        positions = positions[unfinished] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode the LEB128 bytes produced by :func:`encode_varints`."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    indices = np.arange(len(positions))
    while len(unfinished := np.flatnonzero(data[positions - 1] > 127)):
        indices = indices[unfinished]
        positions = positions[unfinished] - 1
        values[indices] = (values[indices] << 7) | (data[positions] & 127)
    return values


def _schema(fields: Iterable[str]) -> str:
    return ", ".join(
        ["bucket int", "records long", *(f"{name} binary" for name in fields)]
    )


def _pack_by_bucket(
    buckets: np.ndarray, fields: dict[str, np.ndarray | None]
) -> pa.RecordBatch:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    starts = find_run_starts(buckets)
    bounds = np.append(starts, len(buckets))
    columns = {"bucket": buckets[starts], "records": np.diff(bounds)}
    for name, values in fields.items():
        if values is None:
            columns[name] = pa.nulls(len(starts), pa.binary())
        elif name == HASHES:
            columns[name] = binary_array(values[order], bounds)
        else:
            values = values[order].astype(np.int64, copy=False)
            deltas = np.diff(values, prepend=0)
            deltas[starts] = values[starts]
            data, offsets = encode_varints(
                ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
            )
            columns[name] = binary_array(data, offsets[bounds])
    return pa.record_batch(columns)
