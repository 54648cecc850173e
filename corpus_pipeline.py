"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input columns. Null and empty texts are never treated as toxic or duplicate
and reach the last stage, as do non-toxic rows with a null id. From the second stage on, rows that
share an id are represented by the row with the lexicographically greatest text.

Usage: ``spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER``.
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.corpus import materialize
from creditloom.llm.inputs import (
    TOXICITY_HOLDOUT,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from creditloom.llm.jaccard_join import drop_near_duplicates
from creditloom.llm.line_dedup import dedup_lines
from creditloom.llm.packing import tokenize_into_pieces, pack_pieces
from creditloom.llm.substring_dedup import dedup_substrings
from creditloom.llm.toxicity import drop_toxic
from creditloom.llm.toxicity_fit import fit_toxicity_model
from creditloom.session import build_session
from creditloom.sources.mixed_folder import fingerprint
from creditloom.storage.folders import run_stage
from creditloom.storage.scratch import (
    releasing_shuffles,
    create_scratch_folder,
    scratch_scope,
)

_INPUT_TABLES = ("documents", "labels")


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity lexicon on the labelled documents and drop the documents it flags."""
    labelled_docs = read_table(spark, sf_dir, "documents")
    return drop_toxic(
        docs,
        fit_toxicity_model(
            labelled_docs, TOXICITY_HOLDOUT.training_labels(spark, sf_dir)
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left blank."""
    return _apply_text_removals(docs, dedup_lines, "n_dropped")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 20 or more words that occur earlier, and drop documents left blank."""
    return _apply_text_removals(docs, dedup_substrings, "n_removed")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    result_folder = create_scratch_folder(spark)
    with scratch_scope():
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), result_folder)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output under its name in ``output_dir``.

    A resumed run skips completed stages, unless the input files have changed.
    """
    fingerprints = {
        name: fingerprint(spark, f"{sf_dir}/{name}.parquet") for name in _INPUT_TABLES
    }
    docs = read_table(spark, sf_dir, "documents")

    def write_stage(
        stage: Callable[..., DataFrame], input_df: DataFrame, staging_dir: str
    ) -> None:
        with scratch_scope(), releasing_shuffles(spark):
            stage(spark, input_df, sf_dir).write.parquet(
                staging_dir, compression="zstd"
            )

    for name, stage in STAGES:
        run_stage(
            spark,
            f"{output_dir}/{name}",
            fingerprints,
            partial(write_stage, stage, docs),
        )
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run_with_checkpoints(build_session(), args.tables, args.output)


def _apply_text_removals(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], count_col: str
) -> DataFrame:
    """Update the text and length of documents that ``operator`` modifies; drop any left blank."""
    # Pack the other columns into a struct to avoid name collisions with the operator's columns.
    passthrough = (
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("row")
    )
    result = operator(docs.select("doc_id", "text", passthrough))
    was_modified = F.col(count_col) > 0
    had_text = F.col("row.text")
    row = F.col("row").withField("text", F.when(had_text, F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(was_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    should_keep = ~was_modified | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    # Avoid a filter here: predicate pushdown would make the operator process every text twice.
    return result.select(F.inline(F.when(should_keep, F.array(row))))


if __name__ == "__main__":
    main()
