"""Moving between Arrow batches and NumPy arrays inside tasks."""

import gc
import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from creditloom.schemas import build_schema
from creditloom.storage.scratch import releasing_shuffles

Result = TypeVar("Result")

# About this many partial results meet in one place; fewer if together they would exceed the bytes.
FAN_IN = 32
FAN_IN_BYTES = 128 * 2**20

_PARTIAL = build_schema(partial=BinaryType())


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix with one row per table row."""
    return lists.flatten().to_numpy().reshape(len(lists), width)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one (the SplitMix64 finaliser)."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def reduce_batches(
    df: DataFrame,
    partitions: int,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    empty: Callable[[], np.ndarray],
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray] = np.add,
    finish: Callable[[np.ndarray], Result] = lambda total: total,
) -> Result:
    """``finish`` of the combined fixed-size arrays that ``summarize`` makes of the batches.

    ``empty`` gives the summary of no rows. Each of the table's ``partitions`` yields one partial
    result. These are merged through a tree of shuffles, so that every task receives only a few of
    them. The last task applies ``finish``, and only its answer travels back to the caller. That
    has to consist of plain values and arrays, since a worker may lack this package's classes.
    """

    def folding(
        term: Callable[[pa.RecordBatch], np.ndarray],
        encode: Callable[[np.ndarray], bytes],
    ) -> Callable:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A worker collects garbage after every task. Exempting its imported modules from that
            # takes a third off the many short passes of a training run.
            if not gc.get_freeze_count():
                gc.freeze()
            partial = reduce(combine, map(term, batches), empty())
            yield pa.record_batch({"partial": [encode(partial)]})

        return task

    def merge(partials: pa.RecordBatch) -> np.ndarray:
        start = empty()
        flat = (
            np.frombuffer(one.as_buffer(), start.dtype) for one in partials["partial"]
        )
        return reduce(combine, (array.reshape(start.shape) for array in flat), start)

    fan_in, term = max(2, min(FAN_IN, FAN_IN_BYTES // empty().nbytes)), summarize
    with releasing_shuffles(df.sparkSession):
        while partitions > 1:
            partitions = math.ceil(partitions / fan_in)
            partials = df.mapInArrow(folding(term, np.ndarray.tobytes), _PARTIAL)
            df, term = partials.repartition(partitions), merge
        # A table counted as one partition may be planned with more when it is run again.
        last = folding(term, lambda total: pickle.dumps(finish(total)))
        answer = df.coalesce(1).mapInArrow(last, _PARTIAL).toArrow()["partial"]
    return pickle.loads(answer[0].as_py()) if len(answer) else finish(empty())
