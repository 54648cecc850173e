"""Queries that run each corpus operator on a directory of tables, hashing large output values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm import byte_bpe, neighbours
from creditloom.llm.corpus import collapse_whitespace
from creditloom.llm.exact_dedup import find_exact_duplicates
from creditloom.llm.inputs import (
    BYTE_RANKS,
    QUALITY_HOLDOUT,
    TOXICITY_HOLDOUT,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
)
from creditloom.llm.jaccard_join import find_near_duplicates
from creditloom.llm.line_dedup import dedup_lines
from creditloom.llm.packing import tokenize_into_pieces, pack_pieces
from creditloom.llm.quality import fit_quality_model, score_quality
from creditloom.llm.substring_dedup import dedup_substrings
from creditloom.llm.token_counts import count_tokens
from creditloom.llm.toxicity import score_toxicity
from creditloom.llm.toxicity_fit import fit_toxicity_model

CONTEXT_TOKENS = 2048
NEIGHBOURS = 20
QUERY_STRIDE = 20


def _read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the first document with the same whitespace-normalized text."""
    return find_exact_duplicates(_read_documents(spark, tables_dir))


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalised AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding a 2,048-token context."""
    counted = count_tokens(
        _read_documents(spark, tables_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    pieces = tokenize_into_pieces(
        _read_documents(spark, tables_dir), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's lines dropped as duplicates of earlier documents, and hash the rest."""
    deduped = dedup_lines(_read_documents(spark, tables_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


_LOWER_CASE_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_SPLIT_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

REPEATED_LINE_REPORT_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
  SELECT *, regexp_replace({_LOWER_CASE_SQL.format("line")},
                           '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
  FROM lines),
judged AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
  FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
         AS kept_sha256
FROM judged GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents at 90% Jaccard similarity of three-word shingles."""
    return find_near_duplicates(_read_documents(spark, tables_dir), words=3, percent=90)


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (
  SELECT doc_id, {_SPLIT_WORDS_SQL.format(_LOWER_CASE_SQL.format("text"))} AS words FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 2], ' ')
                                  FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
  SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
  WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM sizes
  UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained with 25% of the labels held out."""
    docs = _read_documents(spark, tables_dir)
    model = fit_toxicity_model(
        docs, TOXICITY_HOLDOUT.training_labels(spark, tables_dir)
    )
    held_out = TOXICITY_HOLDOUT.holds().alias("held_out")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", "predicted")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier passages, and hash the rest."""
    deduped = dedup_substrings(_read_documents(spark, tables_dir))
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


REPEATED_PASSAGE_REPORT_SQL = f"""
WITH split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format("text")} AS parts FROM documents),
words AS (SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM split),
windows AS (
  SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 20 AS is_whole
  FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
  SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
              AS repeats
  FROM windows),
covered AS (
  SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
  FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality with a model trained with 20% of the labels held out."""
    docs = _read_documents(spark, tables_dir)
    model = fit_quality_model(docs, QUALITY_HOLDOUT.training_labels(spark, tables_dir))
    held_out = QUALITY_HOLDOUT.holds().alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS)
    decoded = byte_bpe.decode(
        byte_bpe.encode(_read_documents(spark, tables_dir), ranks_path), ranks_path
    )
    decimal_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, tables_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, NEIGHBOURS)
