"""Split applicants into training, validation and test sets.

Random splits rank the keys by a seeded hash. They depend only on the set of keys and the seed, not
on row order, partitioning, features or labels. Keys must be unique.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.operators.frames import collect_bounded
from creditloom.operators.ordering import with_row_number
from creditloom.schemas import KEY

# Fraction of labelled applicants held out for validation.
HOLDOUT_FRACTION = 0.05

_HASH_BITS = 64
_BUCKET_BITS = 16


def with_position_split(df: DataFrame, key: str, n: int) -> DataFrame:
    """Add ``row_no`` in key order and ``dataset``: ``train`` for the first n rows, else ``test``."""
    dataset = F.when(F.col("row_no") <= n, "train").otherwise("test")
    return with_row_number(df, [key]).withColumn("dataset", dataset)


def split_by_position(df: DataFrame, key: str, n: int) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the first ``n`` rows in key order and the remaining rows."""
    split_df = with_position_split(df, key, n)
    is_train = F.col("dataset") == "train"
    return split_df.filter(is_train).select(*df.columns), split_df.filter(
        ~is_train
    ).select(*df.columns)


def build_holdout_condition(
    df: DataFrame,
    key: str = KEY,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = 0,
    exact: bool = True,
) -> Column:
    """Build a condition on ``key`` that is true for the holdout rows of ``df``.

    With ``exact``, it selects ceil(fraction * n) rows. Otherwise it selects approximately that
    many, reads no data, and keeps each key's assignment stable as the table grows.
    """
    if not 0 <= fraction < 1:
        raise ValueError(
            f"the holdout fraction must be at least 0 and below 1, not {fraction}"
        )
    exact_fraction = Fraction(str(fraction))
    if not exact:
        return _draw(key, seed) < math.floor(
            (exact_fraction - Fraction(1, 2)) * 2**_HASH_BITS
        )
    return _build_exact_sample_conditions(
        df, key, seed, lambda n: [math.ceil(exact_fraction * n)]
    )[0]


def holdout_split(
    df: DataFrame,
    key: str = KEY,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = 0,
    exact: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and validation sets using :func:`build_holdout_condition`."""
    is_holdout = build_holdout_condition(df, key, fraction, seed, exact)
    return df.filter(~is_holdout), df.filter(is_holdout)


def with_train_val_test_split(
    df: DataFrame,
    key: str = KEY,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = 0,
    exact: bool = True,
) -> DataFrame:
    """Add ``dataset``: ``test`` if unlabelled, ``val`` if held out, and ``train`` otherwise."""
    is_holdout = build_holdout_condition(
        df.dropna(subset="label"), key, fraction, seed, exact
    )
    dataset = (
        F.when(F.isnull("label"), "test").when(is_holdout, "val").otherwise("train")
    )
    return df.withColumn("dataset", dataset)


def with_folds(
    df: DataFrame, key: str = KEY, folds: int = 5, seed: int = 0
) -> DataFrame:
    """Add a random ``fold`` from 1 to ``folds``. Fold sizes differ by at most 1."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    conditions = _build_exact_sample_conditions(
        df, key, seed, lambda n: [k * n // folds for k in range(1, folds)]
    )
    return df.withColumn(
        "fold", folds - sum(condition.cast("int") for condition in conditions)
    )


def _draw(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed).cast("long"), key)


def _build_exact_sample_conditions(
    df: DataFrame, key: str, seed: int, get_sizes: Callable[[int], Sequence[int]]
) -> list[Column]:
    """For each size k in ``get_sizes(row count)``, build a condition selecting the k lowest hashes.

    This avoids a global sort. Hashes are uniform, so a histogram of their leading bits shows which
    of 65,536 similarly sized buckets contains the k-th hash, and only that bucket is ranked.
    """
    sort_key = F.struct(_draw(key, seed).alias("draw"), F.col(key).alias("key"))
    bucket = F.shiftright(_draw(key, seed), _HASH_BITS - _BUCKET_BITS)
    hashed_df = df.select(sort_key.alias("ticket"), bucket.alias("bucket"))
    counts = collect_bounded(
        hashed_df.groupBy("bucket").count(), 2**_BUCKET_BITS, "buckets"
    )
    counts = counts.sort_values("bucket")
    offsets = np.concatenate([[0], counts["count"].cumsum()])

    sizes = get_sizes(int(offsets[-1]))
    cutoff_positions = {}
    for size in filter(None, sizes):
        index = int(np.searchsorted(offsets, size)) - 1
        cutoff_positions[size] = (
            int(counts.bucket.iloc[index]),
            size - int(offsets[index]),
        )

    cutoffs_df = (
        hashed_df.filter(
            F.col("bucket").isin([bucket for bucket, _ in cutoff_positions.values()])
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("bucket").orderBy("ticket"))
        )
        .filter(F.col("rank").isin([rank for _, rank in cutoff_positions.values()]))
    )
    cutoffs = {(row.bucket, row.rank): row.ticket for row in cutoffs_df.collect()}

    def build_condition(size: int) -> Column:
        cutoff = cutoffs[cutoff_positions[size]]
        return sort_key <= F.struct(
            F.lit(cutoff.draw).alias("draw"), F.lit(cutoff.key).alias("key")
        )

    return [build_condition(size) if size else F.lit(False) for size in sizes]
