"""Score texts for toxicity using lexicon terms, their misspellings and their context."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.arrays import sigmoid, iter_text_blocks
from creditloom.llm.corpus import sanitize_text
from creditloom.llm.lexicon import LexiconAutomaton, Match
from creditloom.storage.folders import read_json, write_json

TOXICITY_THRESHOLD = 0.3

# Number of tokens on either side of a term to search for quotation marks and for cue words.
QUOTE_WINDOW, CUE_WINDOW = 12, 4

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says called calls wrote quoted word term sagte nannte schrieb wort dit écrit traité mot "
    "dijo llamó escribió palabra".split()
)

# Default multiplier for a term's strength in each context. Fitting on labels adjusts these priors.
CONTEXT_WEIGHTS = {
    "addressed": 1.0,
    "plain": 0.9,
    "reported": 0.6,
    "quoted": 0.25,
    "cited": 0.08,
}

NO_DISCOUNT = (0.0, 1.0, 0.0)

# Keep symbols between letters, since they are used to obfuscate terms.
_WORD_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:[*@$!][\p{L}\p{M}\p{N}]+)*")
_OPENING_QUOTE_PATTERN = regex.compile(r"""^\W*["'“„‘«»]\W*\w|^[“„«]$""")
_CLOSING_QUOTE_PATTERN = regex.compile(r"""\w\W*["'”“’»«]\W*$|^[”»]\W*$""")


class TermHit(NamedTuple):
    """A word that matches a lexicon term. ``row`` is the index of its text within the block."""

    row: int
    word: str
    match: Match
    context: str


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, hand-written or fit by :func:`~creditloom.llm.toxicity_fit.fit_toxicity_model`.

    ``strengths`` maps each lowercase term or stem (``idiot*``) to the probability that it makes a
    text toxic. ``look_alikes`` maps a term to an allowlist of similarly spelled harmless words.
    These never count as hits, and the more a term has, the less an unknown misspelling weighs.

    When terms also occur by chance, a single hit in a long text is weak evidence. ``discount``
    then lowers the log-odds of the hits to a weighted sum of :func:`build_discount_features`.
    """

    strengths: Mapping[str, float]
    look_alikes: Mapping[str, list[str]] = field(default_factory=dict)
    context_weights: Mapping[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    discount: Sequence[float] = NO_DISCOUNT
    base_score: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, or the base score if null or without hits.

        Distinct matching words are combined by noisy-OR, each in its highest-weighted context.
        """

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scanner = ToxicityScanner(self)
            for texts in batches:
                for block in iter_text_blocks(texts):
                    yield pa.array(scanner.scores(texts[block]))

        return F.arrow_udf(score_texts, "double")(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        return cls(**read_json(spark, path))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add a ``score`` column and a ``predicted`` column that is 1 at or above ``threshold``.

    The score depends only on the text, so duplicate rows and rows without an ID are scored like
    any other.
    """
    scored_df = docs.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


class ToxicityScanner:
    """Per-task lexicon matcher and scorer for a model."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._automaton = LexiconAutomaton(model.strengths)
        self._harmless = {
            word for words in model.look_alikes.values() for word in words
        }

    def hits(self, token_lists: pa.ListArray) -> Iterator[TermHit]:
        """Yield all hits in the output of :func:`split_tokens`, matching distinct tokens once."""
        tokens = token_lists.flatten().dictionary_encode()
        unique_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
        codes = tokens.indices.to_numpy()
        offsets = token_lists.offsets.to_numpy()
        matches = [self._matches(token) for token in unique_tokens]
        positions = np.flatnonzero(
            np.fromiter(map(bool, matches), bool, len(matches))[codes]
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        for position, row in zip(positions.tolist(), rows.tolist()):
            start = max(offsets[row], position - QUOTE_WINDOW)
            end = min(offsets[row + 1], position + QUOTE_WINDOW + 1)
            context = _classify_context(
                unique_tokens[codes[start:end]].tolist(), position - start
            )
            for word, match in matches[codes[position]]:
                yield TermHit(row, word, match, context)

    def chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's probability that at least one hit is toxic, and its word count."""
        model = self._model
        token_lists = split_tokens(texts)
        word_probs = {}
        for row, word, (edits, term), context in self.hits(token_lists):
            penalty = (
                (2 + len(model.look_alikes.get(term, ()))) * math.sqrt(edits)
                if edits
                else 1
            )
            prob = model.strengths[term] * model.context_weights[context] / penalty
            word_probs[row, word] = max(prob, word_probs.get((row, word), 0))
        clean_probs = np.ones(len(texts))
        for (row, _), prob in word_probs.items():
            clean_probs[row] *= 1 - prob
        return 1 - clean_probs, token_lists.value_lengths().to_numpy()

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in a block."""
        hit_probs, word_counts = self.chances(texts)
        discounted = sigmoid(
            build_discount_features(hit_probs, word_counts) @ self._model.discount
        )
        return 1 - (1 - self._model.base_score) * (
            1 - np.minimum(hit_probs, discounted)
        )

    def _matches(self, token: str) -> list[tuple[str, Match]]:
        return [
            (word, match)
            for word in extract_words(token)
            if (match := self._automaton.match(word)) and word not in self._harmless
        ]


def build_discount_features(
    hit_probs: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Build one row per text: intercept, log-odds of its hits, log length in hundreds of words."""
    hit_probs = hit_probs.clip(1e-9, 1 - 1e-9)
    log_odds = np.log(hit_probs / (1 - hit_probs))
    return np.column_stack(
        [np.ones(len(word_counts)), log_odds, np.log((word_counts + 1) / 100)]
    )


def split_tokens(texts: pa.Array) -> pa.ListArray:
    """Lowercase each text and split it on whitespace."""
    return pc.utf8_split_whitespace(pc.utf8_lower(texts))


def extract_words(token: str) -> list[str]:
    """Return the words in a token, plus the parts of any word with embedded symbols."""
    if token.isalnum():
        return [token]
    words = _WORD_PATTERN.findall(token)
    parts = [
        part
        for word in words
        if not word.isalnum()
        for part in regex.split("[*@$!]", word)
    ]
    return list(dict.fromkeys(words + parts)) if parts else words


def _classify_context(tokens: list[str], position: int) -> str:
    """Return the ``CONTEXT_WEIGHTS`` key for the context of the token at ``position``."""
    if _is_quoted(tokens, position):
        return "cited" if _has_cue(tokens, REPORTED_SPEECH_WORDS) else "quoted"
    preceding = tokens[max(0, position - CUE_WINDOW) : position]
    if _has_cue(
        preceding + tokens[position + 1 : position + 1 + CUE_WINDOW],
        SECOND_PERSON_WORDS,
    ):
        return "addressed"
    return "reported" if _has_cue(preceding, REPORTED_SPEECH_WORDS) else "plain"


def _is_quoted(tokens: list[str], position: int) -> bool:
    """Return whether a quotation is open at ``position`` and closes within the window."""
    for start in range(position, -1, -1):
        if tokens[start].isalnum():
            continue
        if start < position and _CLOSING_QUOTE_PATTERN.search(tokens[start]):
            return False
        if _OPENING_QUOTE_PATTERN.search(tokens[start]):
            return any(map(_CLOSING_QUOTE_PATTERN.search, tokens[position:]))
    return False


def _has_cue(tokens: list[str], cues: frozenset[str]) -> bool:
    return any(not cues.isdisjoint(extract_words(token)) for token in tokens)
