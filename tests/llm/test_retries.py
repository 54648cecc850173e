"""Tests that shuffle output is deterministic: a retried task must route each record identically.

After an executor is lost, some buckets have read the original attempt's output while the others
read the retry's.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from creditloom.llm import shingle_sets
from creditloom.llm.parcels import HASHES, BatchedShuffle, unpack_field


def test_shingle_ids_are_independent_of_input_order():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 300, 1_000).astype(np.uint64)
    doc_ids = np.arange(1_000)
    hash_shuffle = BatchedShuffle(1, HASHES, "doc_ids")
    doc_shuffle = BatchedShuffle(7, "rarities", "serials", "doc_ids")

    def get_output_records(order: np.ndarray) -> set[tuple]:
        input_table = pa.Table.from_batches(
            [hash_shuffle.pack(hashes, hashes[order], doc_ids[order])]
        )
        hot_hashes = pd.Index(hashes[:1])
        output_table = pa.Table.from_batches(
            [shingle_sets._count_shingles(input_table, doc_shuffle, hot_hashes)]
        )
        buckets = np.repeat(
            output_table["bucket"].to_numpy(), output_table["records"].to_numpy()
        )
        fields = (
            unpack_field(output_table, name)
            for name in ("rarities", "serials", "doc_ids")
        )
        return set(zip(buckets, *fields))

    assert get_output_records(doc_ids) == get_output_records(rng.permutation(1_000))
