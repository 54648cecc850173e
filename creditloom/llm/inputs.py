"""Input tables, tokenizer paths and holdout splits for the corpus jobs."""

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


class Holdout(NamedTuple):
    """A holdout split of the documents where ``crc32(str(doc_id)) % folds == fold``."""

    fold: int
    folds: int

    def holds(self) -> Column:
        """Return a predicate that is true for held-out rows. Null ids are never held out."""
        fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.fold)

    def training_labels(self, spark: SparkSession, tables_dir: str) -> DataFrame:
        """Read the ``labels`` table, excluding held-out rows."""
        return read_table(spark, tables_dir, "labels").filter(~self.holds())


TOXICITY_HOLDOUT = Holdout(fold=2, folds=4)
QUALITY_HOLDOUT = Holdout(fold=0, folds=5)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
