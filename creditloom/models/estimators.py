"""``pyspark.ml`` wrappers for the one-hot encoder and the trainers, for use in a ``Pipeline``."""

from dataclasses import asdict
from typing import Self

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from creditloom.models import prediction
from creditloom.models.objective import BoostingParams
from creditloom.models.trainers import ModelKind, train
from creditloom.operators.encoding import Levels, fit_category_levels, one_hot_encode


class _PersistableStage(DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage whose params are persisted as JSON."""


class LevelEncoderModel(Model, _PersistableStage):
    """Replaces categorical columns with one-hot indicators for a fixed set of levels."""

    levels = Param(
        Params._dummy(), "levels", "the ascending levels of each category column"
    )

    def __init__(self, levels: Levels | None = None) -> None:
        super().__init__()
        self._set(levels=levels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        levels = self.getOrDefault(self.levels)
        return one_hot_encode(dataset, list(levels), levels)


class LevelEncoder(Estimator, HasInputCols, _PersistableStage):
    """Learns the levels of the categorical columns in ``inputCols``; no level is dropped."""

    def __init__(self, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._set(inputCols=inputCols)

    def _fit(self, dataset: DataFrame) -> LevelEncoderModel:
        return LevelEncoderModel(fit_category_levels(dataset, self.getInputCols()))


class OverdueModel(Model, _PersistableStage):
    """Adds the ``margin``, ``probability`` and ``prediction`` columns."""

    def __init__(self, fitted: prediction.Model | None = None) -> None:
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return prediction.with_prediction(prediction.with_scores(self.fitted, dataset))

    def write(self) -> DefaultParamsWriter:
        return _OverdueModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _OverdueModelReader(cls)


class OverdueClassifier(Estimator, HasInputCols, _PersistableStage):
    """Trains a model of the given ``kind`` to predict ``label`` from ``inputCols``."""

    kind = Param(
        Params._dummy(),
        "kind",
        "trees, plain_trees or logistic",
        TypeConverters.toString,
    )
    boosting = Param(Params._dummy(), "boosting", "fields of BoostingParams, for trees")
    logisticC = Param(
        Params._dummy(), "logisticC", "inverse L2 strength", TypeConverters.toFloat
    )

    def __init__(
        self,
        inputCols: list[str] | None = None,
        kind: ModelKind = "trees",
        boosting: BoostingParams | None = None,
        logisticC: float = 1.0,
    ) -> None:
        super().__init__()
        boosting_config = asdict(boosting or BoostingParams())
        self._set(
            inputCols=inputCols,
            kind=kind,
            boosting=boosting_config,
            logisticC=logisticC,
        )

    def _fit(self, dataset: DataFrame) -> OverdueModel:
        kind, boosting, logistic_c = map(
            self.getOrDefault, (self.kind, self.boosting, self.logisticC)
        )
        fitted = train(
            kind, dataset, self.getInputCols(), BoostingParams(**boosting), logistic_c
        )
        return OverdueModel(fitted)


class _OverdueModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        prediction.save_model(self.sparkSession, self.instance.fitted, f"{path}/model")


class _OverdueModelReader(DefaultParamsReader):
    def load(self, path: str) -> OverdueModel:
        stage = super().load(path)
        stage.fitted, _ = prediction.load_model(self.sparkSession, f"{path}/model")
        return stage
