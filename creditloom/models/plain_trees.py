"""Standard class-weighted gradient-boosted trees, trained with MLlib."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.inputs import build_input_array
from creditloom.models.objective import BoostingParams
from creditloom.models.trees import TreeEnsemble, make_leaf_row, make_split_row
from creditloom.operators.frames import collect_bounded
from creditloom.operators.labels import with_class_weights
from creditloom.settings import MAX_NODES
from creditloom.storage.scratch import enable_checkpoints, create_scratch_folder

_VECTOR_COL = "_inputs"

# Upper bound on a row's Hessian, used to convert ``min_child_weight`` to a minimum of rows per leaf.
_MAX_HESSIAN = 0.25

# MLlib's tree outputs sum to half the log-odds.
_MARGIN_FACTOR = 2.0


@dataclass(frozen=True)
class MLlibTreeModel:
    """A fitted MLlib model together with its feature order."""

    features: list[str]
    fitted: GBTClassificationModel

    kind = "plain_trees"

    @classmethod
    def read(cls, spark: SparkSession, folder: str, metadata: dict[str, Any]) -> Self:
        """Load a model saved by :meth:`write`."""
        reader = GBTClassificationModel.read().session(spark)
        return cls(metadata["inputs"], reader.load(f"{folder}/mllib"))

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the trees in ``folder``, in MLlib's format."""
        self.fitted.write().session(spark).save(f"{folder}/mllib")

    def with_margin(self, df: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add a column with each row's log-odds."""
        scored_df = self.fitted.transform(_with_feature_vector(df, self.features))
        margin = _MARGIN_FACTOR * vector_to_array(F.col("_raw"))[1]
        return scored_df.withColumn(output_col, margin).drop(
            _VECTOR_COL, "_raw", "_probability", "_prediction"
        )

    def to_ensemble(self, spark: SparkSession) -> TreeEnsemble:
        """Convert the trees to a node table, so that they can be evaluated and explained."""
        # MLlib exposes its tree nodes to Python only through the saved model files.
        folder = create_scratch_folder(spark)
        self.write(spark, folder)
        nodes_df = spark.read.parquet(f"{folder}/mllib/data").select(
            "treeID", "nodeData.*"
        )
        nodes = collect_bounded(nodes_df, MAX_NODES, "tree nodes").sort_values(
            ["treeID", "id"]
        )

        weights = self.fitted.treeWeights
        node_numbers = {}
        rows = []
        for node in nodes.itertuples():
            tree_id = node.treeID
            node_no = node_numbers.get((node.treeID, node.id), 1)
            if node.leftChild < 0:
                leaf_value = _MARGIN_FACTOR * weights[tree_id] * node.prediction
                rows.append(make_leaf_row(tree_id + 1, node_no, leaf_value))
                continue
            node_numbers[tree_id, node.leftChild] = 2 * node_no
            node_numbers[tree_id, node.rightChild] = 2 * node_no + 1
            # MLlib sends values equal to its threshold left, and was trained with nulls filled as 0.
            (mllib_threshold,) = node.split["leftCategoriesOrThreshold"]
            threshold = math.nextafter(mllib_threshold, math.inf)
            missing_left = mllib_threshold >= 0
            feature = self.features[node.split["featureIndex"]]
            rows.append(
                make_split_row(tree_id + 1, node_no, feature, threshold, missing_left)
            )
        return TreeEnsemble.from_rows(rows)


def train_gbt(
    df: DataFrame, features: Sequence[str], params: BoostingParams
) -> MLlibTreeModel:
    """Train on the rows whose ``label`` is 0 or 1, for all rounds, without early stopping.

    Nulls are filled with 0, so ``features`` should include missing-value indicators. MLlib has no
    leaf or split penalty, and samples features per split instead of per tree. If there are no
    labelled rows, the model predicts a probability of 0.5 for every row.
    """
    if params.patience:
        raise ValueError("only the regularized trees can stop early")
    enable_checkpoints(df.sparkSession)
    weighted_df = with_class_weights(
        df.filter("label IN (0, 1)"), positive=params.positive_weight
    )
    train_df = _with_feature_vector(weighted_df, features).select(
        _VECTOR_COL, "label", "weight"
    )
    if train_df.isEmpty():
        # MLlib rejects empty input. One all-zero row per class yields a neutral model instead.
        zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), len(features))).alias(
            _VECTOR_COL
        )
        labels_df = df.sparkSession.range(2).withColumnRenamed("id", "label")
        train_df = labels_df.select(zero_vector, "label", F.lit(1.0).alias("weight"))
        params = replace(params, rounds=1, subsample=1.0)
    estimator = GBTClassifier(
        featuresCol=_VECTOR_COL,
        weightCol="weight",
        predictionCol="_prediction",
        lossType="logistic",
        maxIter=params.rounds,
        stepSize=params.learning_rate,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInstancesPerNode=max(1, math.ceil(params.min_child_weight / _MAX_HESSIAN)),
        featureSubsetStrategy=str(float(params.feature_fraction)),
        subsamplingRate=params.subsample,
        seed=params.seed,
    )
    gbt_model = estimator.fit(train_df)
    gbt_model.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    return MLlibTreeModel(list(features), gbt_model)


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        _VECTOR_COL, array_to_vector(build_input_array(features, df.columns, "fill"))
    )
