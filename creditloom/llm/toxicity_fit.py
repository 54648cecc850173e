"""Learn a toxicity lexicon from labelled documents."""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    iter_document_blocks,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
    sigmoid,
    split_by_size,
)
from creditloom.llm.corpus import sample_labelled_examples, materialize
from creditloom.llm.lexicon import STEM_WILDCARD
from creditloom.llm.toxicity import (
    CONTEXT_WEIGHTS,
    NO_DISCOUNT,
    TOXICITY_THRESHOLD,
    ToxicityScanner,
    ToxicityModel,
    build_discount_features,
    split_tokens,
    extract_words,
)
from creditloom.llm.windows import hash_windows
from creditloom.storage.scratch import scratch_scope

MAX_EXAMPLES = 20_000
MAX_LOOK_ALIKES = 200_000

WORD_CHARS = range(3, 41)
STEM_CHARS = range(4, 9)

# Minimum fraction of the documents containing a candidate term that must be toxic.
MIN_PRECISION = 0.6
# Maximum number of (example, candidate) pairs to process in memory. Larger inputs stay in Spark.
LOCAL_PAIRS = 2**22
# Prior strength of each default context weight, as a pseudo-count of examples.
CONTEXT_PRIOR = 10

_BLOCK_BYTES = 2**21
_NEWTON_STEPS = 20
_WEIGHT_STEP = 2**-32


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    known_terms: Mapping[str, float] | None = None,
    max_examples: int = MAX_EXAMPLES,
    max_look_alikes: int = MAX_LOOK_ALIKES,
) -> ToxicityModel:
    """Fit on the full text of up to ``max_examples`` documents labelled 0 or 1 in ``labels``.

    1. Count the toxic and clean examples containing each word and stem in Spark. A cluster of
       toxic near-duplicates counts as one example.
    2. From the mostly toxic candidates, select the terms that explain toxic examples better than
       chance. Add ``known_terms`` with their given strengths.
    3. Scan the examples with this lexicon. Allowlist the ``max_look_alikes`` most frequent matches
       that occur mostly in clean examples, and weight each context by its toxic rate.
    4. Scan again to fit the discount for long texts with few hits.

    Training uses only texts and labels. With no examples, the lexicon is ``known_terms``.
    """
    with scratch_scope():
        examples = materialize(
            sample_labelled_examples(docs, labels, label, max_examples)
        )
        model = ToxicityModel(_learn_terms(examples) | dict(known_terms or {}))
        return _learn_discount(
            _learn_exceptions(model, examples, max_look_alikes), examples
        )


def _learn_terms(examples: DataFrame) -> dict[str, float]:
    is_toxic = F.col("label") == 1
    clusters = examples.where(is_toxic).mapInArrow(
        _assign_minhash_clusters, "doc_id long, family long"
    )
    clusters = clusters.toArrow().to_pandas().set_index("doc_id")["family"]
    shares = 1 / clusters.map(clusters.value_counts())
    n_clean = examples.where(~is_toxic).count()
    if shares.empty or not n_clean:
        return {}
    # Roughly the highest log-likelihood ratio (LLR) any word in the examples reaches by chance.
    llr_threshold = math.log(10 * (n_clean + len(shares)))
    candidates = _find_candidates(examples, shares, n_clean, llr_threshold)
    if candidates.empty:
        return {}
    match_fn = partial(
        _match_candidates, pd.Index(candidates["term"], dtype=object), shares
    )
    matches_df = examples.where(is_toxic).mapInArrow(
        match_fn, "share double, candidates array<long>"
    )
    return _select_terms(
        candidates,
        _make_weight_fn(materialize(matches_df), len(candidates)),
        n_clean,
        llr_threshold,
    )


def _find_candidates(
    examples: DataFrame, shares: pd.Series, n_clean: int, llr_threshold: float
) -> pd.DataFrame:
    """Return ``term, toxic, clean`` for every eligible word and stem, best supported first.

    A candidate's log-likelihood ratio grows as other terms explain toxic examples and lower the
    base rate. This filter uses the lowest possible base rate, so it only prunes candidates that
    could never be selected.
    """
    toxic = F.col("toxic")
    clean = F.col("clean")
    base_rate = 1 / (n_clean + 2)
    toxic_rate = toxic / (toxic + clean)
    llr = toxic * F.log(toxic_rate / base_rate) + clean * F.log(
        (1 - toxic_rate + 1e-9) / (1 - base_rate)
    )
    return (
        examples.mapInArrow(
            partial(_count_terms, shares), "term string, toxic double, clean long"
        )
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where((toxic >= MIN_PRECISION * (toxic + clean)) & (llr >= llr_threshold))
        .orderBy(
            clean - toxic,
            F.col("term").endswith(STEM_WILDCARD),
            -F.length("term"),
            "term",
        )
        .toArrow()
        .to_pandas()
    )


class _SelectedTerm(NamedTuple):
    """A selected candidate index. ``nested`` indexes the term, its stems and its longer forms."""

    term: int
    nested: np.ndarray


class _CandidateCoverage:
    """Tracks the candidates in each toxic example and the example's residual weight."""

    def __init__(self, matches: pa.Table, n_candidates: int) -> None:
        candidate_lists = matches["candidates"].combine_chunks()
        self._rows = candidate_lists.value_parent_indices().to_numpy()
        self._terms = candidate_lists.flatten().to_numpy()
        self._shares = matches["share"].to_numpy()
        self._unexplained = self._shares.copy()
        self._n_candidates = n_candidates
        self._applied = 0

    def weigh(self, picks: list[_SelectedTerm]) -> np.ndarray:
        """Return two rows, the full and the residual weight of each candidate.

        The last column holds the totals over all examples. ``picks`` is append-only across calls.
        """
        if len(picks) > self._applied:
            self._explain(picks[self._applied :])
            self._applied = len(picks)
        example_weights = _quantize_weights(np.array([self._shares, self._unexplained]))
        sums = [
            np.bincount(self._terms, weights[self._rows], self._n_candidates)
            for weights in example_weights
        ]
        return np.column_stack([sums, example_weights.sum(axis=1)])

    def _explain(self, picks: list[_SelectedTerm]) -> None:
        affected = np.flatnonzero(
            np.isin(self._terms, np.hstack([pick.nested for pick in picks]))
        )
        rows = self._rows[affected]
        terms = self._terms[affected]
        consumed = np.zeros(len(affected), bool)
        for term, nested in picks:
            explained = (
                np.bincount(
                    rows[~consumed & (terms == term)], minlength=len(self._shares)
                )
                > 0
            )
            self._unexplained[explained] /= 2
            # Examples explained by a term no longer count towards its stems or longer forms.
            consumed |= np.isin(terms, nested) & explained[rows]
        self._rows = np.delete(self._rows, affected[consumed])
        self._terms = np.delete(self._terms, affected[consumed])


def _make_weight_fn(
    matches_df: DataFrame, n_candidates: int
) -> Callable[[list[_SelectedTerm]], np.ndarray]:
    """Return a function that computes :meth:`_CandidateCoverage.weigh` over all examples.

    It runs in memory if the examples fit, and otherwise launches one Spark job per call.
    """
    if matches_df.select(F.sum(F.size("candidates"))).first()[0] <= LOCAL_PAIRS:
        return _CandidateCoverage(matches_df.toArrow(), n_candidates).weigh

    def compute_weights(picks: list[_SelectedTerm]) -> np.ndarray:
        schema = "term long, toxic double, fresh double"
        partials_df = matches_df.mapInArrow(
            partial(_compute_block_weights, n_candidates, picks), schema
        )
        sums = partials_df.groupBy("term").sum("toxic", "fresh").toArrow()
        terms, toxic, residual = (column.to_numpy() for column in sums.columns)
        weights = np.zeros((2, n_candidates + 1))
        weights[:, terms] = toxic, residual
        return weights

    return compute_weights


def _compute_block_weights(
    n_candidates: int, picks: list[_SelectedTerm], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in split_by_size(
            batch["candidates"].value_lengths().to_numpy(), LOCAL_PAIRS
        ):
            toxic, residual = _CandidateCoverage(
                pa.table(batch[block]), n_candidates
            ).weigh(picks)
            nonzero = np.flatnonzero(toxic)
            yield pa.record_batch(
                [nonzero, toxic[nonzero], residual[nonzero]], ["term", "toxic", "fresh"]
            )


def _select_terms(
    candidates: pd.DataFrame,
    weight_fn: Callable[[list[_SelectedTerm]], np.ndarray],
    n_clean: int,
    llr_threshold: float,
) -> dict[str, float]:
    """Select terms greedily, halving a toxic example's weight for each selected term it contains.

    A near-duplicate cluster counts as one example, and an explained example gives little evidence
    for its other words. This keeps rare words from heavily duplicated texts out of the lexicon.
    """
    clean = candidates["clean"].to_numpy()

    def score_candidates(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's toxic weight and log-likelihood ratio against the base rate."""
        toxic, total = weights[:-1], weights[-1]
        base_rate = max(total, 1) / (total + n_clean + 1)
        toxic_rate = np.clip(
            toxic / np.maximum(toxic + clean, 1e-9), base_rate, 1 - 1e-9
        )
        return toxic, toxic * np.log(toxic_rate / base_rate) + clean * np.log(
            (1 - toxic_rate) / (1 - base_rate)
        )

    bare_terms = (
        candidates["term"].str.removesuffix(STEM_WILDCARD).to_numpy().astype(str)
    )
    strengths, picks = {}, []
    while True:
        (toxic, llr), (residual, residual_llr) = map(score_candidates, weight_fn(picks))
        is_precise = toxic >= MIN_PRECISION * (toxic + clean)
        is_significant = (residual_llr >= llr_threshold) | (llr >= 1.5 * llr_threshold)
        is_needed = (residual >= 0.5) | (llr >= 3 * llr_threshold)
        if not (eligible := is_precise & is_significant & is_needed).any():
            return strengths
        best = int(np.argmax(np.where(eligible, residual_llr, -1)))
        strengths[candidates["term"][best]] = float(
            toxic[best] / (toxic[best] + clean[best] + 1)
        )
        best_term = bare_terms[best]
        nested = np.char.startswith(bare_terms, best_term) | np.char.startswith(
            best_term, bare_terms
        )
        picks.append(_SelectedTerm(best, np.flatnonzero(nested)))


def _learn_exceptions(
    model: ToxicityModel, examples: DataFrame, max_look_alikes: int
) -> ToxicityModel:
    """Fit the context weights and allowlist the ``max_look_alikes`` most frequent look-alikes."""
    schema = (
        "doc_id long, label int, word string, edits long, term string, context string"
    )
    hits_df = materialize(examples.mapInArrow(partial(_extract_hits, model), schema))
    allowlist_df = (
        hits_df.where(F.col("word") != F.col("term"))
        .groupBy("term", "word")
        .agg(F.avg("label").alias("precision"), F.count("*").alias("count"))
        .where(F.col("precision") < 1 - MIN_PRECISION)
        .orderBy(F.desc("count"), "word")
        .limit(max_look_alikes)
    )
    look_alikes = (
        allowlist_df.groupBy("term").agg(F.sort_array(F.collect_list("word"))).collect()
    )

    severity_rank = F.array_position(F.lit(list(CONTEXT_WEIGHTS)), F.col("context"))
    context_counts_df = (
        hits_df.where(F.col("word") == F.col("term"))
        .groupBy("doc_id", "label")
        .agg(F.min_by("context", severity_rank).alias("worst"))
        .groupBy("worst")
        .agg(F.sum("label"), F.count("*"))
    )
    weights = CONTEXT_WEIGHTS | {
        context: (toxic + CONTEXT_PRIOR * CONTEXT_WEIGHTS[context])
        / (total + CONTEXT_PRIOR)
        for context, toxic, total in context_counts_df.collect()
    }
    return replace(
        model, look_alikes=dict(sorted(look_alikes)), context_weights=weights
    )


def _learn_discount(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the base score and discount, a logistic regression regularised to ``NO_DISCOUNT``."""
    schema = "doc_id long, label int, chance double, words int"
    scanned = (
        examples.mapInArrow(partial(_compute_hit_probabilities, model), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    labels, hit_probs, word_counts = (
        scanned[name].to_numpy() for name in ("label", "chance", "words")
    )
    has_hit = hit_probs > 0
    features = build_discount_features(hit_probs[has_hit], word_counts[has_hit])
    weights = np.zeros(len(NO_DISCOUNT))
    for _ in range(_NEWTON_STEPS):
        fitted = sigmoid(features @ weights)
        gradient = features.T @ (fitted - labels[has_hit]) + weights - NO_DISCOUNT
        hessian = (features.T * fitted * (1 - fitted)) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient)
    # Cap the base score so texts without hits are never rejected, even if lexicon recall is low.
    base_score = min(
        labels[~has_hit].sum() / (np.sum(~has_hit) + 1), TOXICITY_THRESHOLD / 3
    )
    return replace(model, discount=weights.tolist(), base_score=float(base_score))


def _extract_document_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's words and stems, and its distinct (row, term code) pairs sorted by row."""
    token_lists = split_tokens(texts)
    tokens = token_lists.flatten().dictionary_encode()
    expansions = [
        _extract_token_terms(token) for token in tokens.dictionary.to_pylist()
    ]
    codes, terms = pd.factorize(
        np.array([term for expansion in expansions for term in expansion], object)
    )
    sizes = np.array([len(expansion) for expansion in expansions])
    token_codes = tokens.indices.to_numpy()
    rows = np.repeat(token_lists.value_parent_indices().to_numpy(), sizes[token_codes])
    pairs = np.sort(
        rows << 32
        | codes[concat_ranges(sizes_to_offsets(sizes)[token_codes], sizes[token_codes])]
    )
    pairs = pairs[find_run_starts(pairs)]
    return terms, pairs >> 32, pairs & 0xFFFFFFFF


def _extract_token_terms(token: str) -> list[str]:
    words = [word for word in extract_words(token) if len(word) in WORD_CHARS]
    stems = (word[:size] for word in words for size in STEM_CHARS if size < len(word))
    return words + [stem + STEM_WILDCARD for stem in stems if stem.isalnum()]


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    """Round weights up to a multiple of ``_WEIGHT_STEP`` so their sums are order-independent."""
    return np.ceil(weights / _WEIGHT_STEP) * _WEIGHT_STEP


def _assign_minhash_clusters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Assign each example a near-duplicate cluster ID: the MinHash of its word bigrams."""
    for block in iter_document_blocks(batches, _BLOCK_BYTES):
        windows = hash_windows(block["text"], 2, short_texts=True)
        cluster_ids = np.full(len(block), np.iinfo(np.int64).max)
        np.minimum.at(cluster_ids, windows.row, windows.fingerprint.view(np.int64))
        yield pa.record_batch([block["doc_id"], cluster_ids], ["doc_id", "family"])


def _count_terms(
    shares: pd.Series, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_document_blocks(batches, _BLOCK_BYTES):
        terms, rows, codes = _extract_document_terms(block["text"])
        is_toxic = block["label"].to_numpy()[rows] == 1
        weights = _quantize_weights(
            shares.reindex(block["doc_id"].to_numpy(), fill_value=0).to_numpy()
        )
        yield pa.record_batch(
            {
                "term": pa.array(terms, pa.string()),
                "toxic": np.bincount(codes, weights[rows], len(terms)).astype(float),
                "clean": np.bincount(codes[~is_toxic], minlength=len(terms)),
            }
        )


def _match_candidates(
    candidates: pd.Index, shares: pd.Series, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each toxic example's weight (1 / cluster size) and the indices of its candidates."""
    for block in iter_document_blocks(batches, _BLOCK_BYTES):
        terms, rows, codes = _extract_document_terms(block["text"])
        candidate_indices = candidates.get_indexer(terms)[codes]
        pairs = np.sort((rows << 32 | candidate_indices)[candidate_indices >= 0])
        sizes = np.bincount(pairs >> 32, minlength=len(block))
        candidate_lists = list_array(pairs & 0xFFFFFFFF, sizes_to_offsets(sizes))
        weights = shares.loc[block["doc_id"].to_numpy()].to_numpy()
        yield pa.record_batch([weights, candidate_lists], ["share", "candidates"])


def _extract_hits(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = ToxicityScanner(model)
    for block in iter_document_blocks(batches):
        if hits := list(dict.fromkeys(scanner.hits(split_tokens(block["text"])))):
            rows, words, matches, contexts = map(list, zip(*hits))
            edits, terms = map(list, zip(*matches))
            hit_docs = block.select(["doc_id", "label"]).take(rows)
            yield pa.record_batch(
                [*hit_docs.columns, words, edits, terms, contexts],
                ["doc_id", "label", "word", "edits", "term", "context"],
            )


def _compute_hit_probabilities(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scanner = ToxicityScanner(model)
    for block in iter_document_blocks(batches):
        columns = [block["doc_id"], block["label"], *scanner.chances(block["text"])]
        yield pa.record_batch(columns, ["doc_id", "label", "chance", "words"])
