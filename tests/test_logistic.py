"""Tests for logistic regression and calibration, checked against a dense single-node solver."""

import json
import math

import numpy as np
import pytest

from creditloom.models.calibration import fit_calibration
from creditloom.models.logistic import train_logistic
from creditloom.models.prediction import load_model, predict_class, save_model
from creditloom.plans.features import build_applicant_features
from creditloom.plans.scoring import score_with_saved_model
from creditloom.queries.stored_model import score_recalibration, load_stored_model
from creditloom.sources.split_files import read_split_files
from tests import brute_force
from tests.samples import (
    TRAINING_FEATURES,
    make_df,
    read_lines,
    pandas_to_spark,
    training_rows,
)


@pytest.mark.parametrize("c", [1.0, 0.01])
def test_fit_converges_on_collinear_and_poorly_scaled_features(spark, tmp_path, c):
    sample = training_rows().assign(
        almost_huge=lambda pdf: pdf.huge + 3 * pdf.signal, zero=0.0
    )
    features = [*TRAINING_FEATURES, "gappy_missing", "almost_huge", "zero"]
    x = brute_force.design_matrix(sample, features)
    y = sample.label.to_numpy()
    expected = brute_force.fit_logistic(x, y, c)

    model = train_logistic(pandas_to_spark(spark, sample), features, c)
    assert model.objective == pytest.approx(
        brute_force.logistic_objective(x, y, expected, c)
    )
    assert model.weights[-1] == 0

    save_model(spark, model, str(tmp_path / "model"))
    reloaded, _ = load_model(spark, str(tmp_path / "model"))
    scores = predict_class(reloaded, pandas_to_spark(spark, sample)).toPandas()
    np.testing.assert_allclose(
        scores.probability, brute_force.sigmoid(x @ expected), atol=1e-4
    )
    assert (scores.prediction == (scores.probability > 0.5)).all()


def test_calibration_matches_the_observed_rate_and_is_saved(
    spark, dirty_dir, split_dir, tmp_path
):
    scores = score_recalibration(spark, dirty_dir, str(tmp_path)).toPandas()
    scores["margin"] = np.log(scores.probability / (1 - scores.probability))
    labelled = scores.dropna(subset="label")
    x = brute_force.design_matrix(labelled, ["margin"])
    slope, offset = brute_force.fit_logistic(x, labelled.label.to_numpy(), math.inf)

    saved_calibration = json.loads((tmp_path / "model" / "model.json").read_text())[
        "calibration"
    ]
    assert saved_calibration == pytest.approx({"slope": slope, "offset": offset})
    expected = brute_force.sigmoid(slope * scores.margin + offset)
    np.testing.assert_allclose(scores.calibrated, expected)
    assert labelled.calibrated.mean() == pytest.approx(labelled.label.mean(), abs=1e-10)

    score_with_saved_model(
        spark, str(tmp_path / "model"), str(split_dir), str(tmp_path), True
    )
    output_scores = [
        float(line.split(",")[1]) for line in read_lines(tmp_path / "result")[1:]
    ]
    features_pdf = (
        build_applicant_features(read_split_files(spark, str(split_dir)))
        .orderBy("userid")
        .toPandas()
    )
    margins = brute_force.margins(
        load_stored_model(spark, dirty_dir).nodes, features_pdf
    )
    np.testing.assert_allclose(
        output_scores, brute_force.sigmoid(slope * margins + offset)
    )


@pytest.mark.parametrize(
    "scores",
    [
        [],
        [(0, 0.1), (0, 0.5), (None, 0.3)],
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)],
        [(1, 0.1), (0, 0.5)],
    ],
)
def test_calibration_is_none_without_class_overlap(spark, scores):
    assert fit_calibration(make_df(spark, scores, "label INT, margin DOUBLE")) is None
