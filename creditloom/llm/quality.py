"""Score text quality with an interpretable additive model."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.additive_model import (
    AdditiveModel,
    AdditiveParams,
    Term,
    fit_additive_model,
)
from creditloom.llm.arrays import list_array, iter_text_blocks
from creditloom.llm.corpus import sample_labelled_examples, sanitize_text
from creditloom.llm.text_features import FEATURE_NAMES, extract_text_features
from creditloom.storage.folders import read_json, write_json
from creditloom.storage.scratch import scratch_scope

QUALITY_THRESHOLD = 0.3
MAX_EXAMPLES = 100_000


@dataclass(frozen=True)
class QualityModel:
    """Additive model of lookup tables over the features in :mod:`~creditloom.llm.text_features`."""

    tables: AdditiveModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality. Null text is scored as empty."""
        return _map_text_features(
            lambda features: pa.array(self.tables.probabilities(features)),
            "double",
            text,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin edges and lookup tables, by feature name, to a new JSON file."""
        terms = [
            {
                "features": [FEATURE_NAMES[feature] for feature in term.features],
                "log_odds": term.table.tolist(),
            }
            for term in self.tables.terms
        ]
        edges = {
            name: edges.tolist()
            for name, edges in zip(FEATURE_NAMES, self.tables.edges)
        }
        payload = {"intercept": self.tables.intercept, "edges": edges, "terms": terms}
        write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        payload = read_json(spark, path)
        terms = [
            Term(
                tuple(map(FEATURE_NAMES.index, term["features"])),
                np.array(term["log_odds"]),
            )
            for term in payload["terms"]
        ]
        edges = [np.array(payload["edges"][name]) for name in FEATURE_NAMES]
        return cls(AdditiveModel(edges, payload["intercept"], terms))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    params: AdditiveParams = AdditiveParams(),
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a quality model on at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Features are extracted from the full texts on the executors. Only the features and labels are
    collected to the driver, about 150 bytes per example.
    """
    n_features = len(FEATURE_NAMES)

    def to_list_array(features: np.ndarray) -> pa.Array:
        return list_array(
            features.T.ravel(), np.arange(0, features.size + 1, n_features)
        )

    with scratch_scope():
        examples = sample_labelled_examples(docs, labels, label_col, max_examples)
        features_col = _map_text_features(to_list_array, "array<double>", "text").alias(
            "measures"
        )
        table = (
            examples.select("doc_id", "label", features_col).toArrow().sort_by("doc_id")
        )
    features = (
        table["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
        .T
    )
    return QualityModel(fit_additive_model(features, table["label"].to_numpy(), params))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    Scores depend only on the text, so duplicate rows and rows with a null id are scored like any
    other. No shuffle is required.
    """
    scored = docs.withColumn("score", model.score())
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _map_text_features(
    func: Callable[[np.ndarray], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to each block's feature matrix and return a column of ``return_type``."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts):
                yield func(extract_text_features(texts[block]))

    return F.arrow_udf(compute, return_type)(sanitize_text(text))
