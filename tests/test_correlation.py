"""Tests for the correlation matrix, checked against pandas."""

import numpy as np
import pandas as pd

from creditloom.models.correlation import correlation_matrix


def test_merged_batches_match_pairwise_complete_correlations(spark, configure):
    rng = np.random.default_rng(0)
    amount = rng.normal(size=400)
    pdf = pd.DataFrame(
        {
            "amount": amount,
            "time": 5.2e9 + np.round(10 * amount + rng.normal(size=400)),
            "constant": 0.1,
            "constant_beside_rare": np.where(amount > 1, 0.3, amount),
            "rare": np.where(amount > 1, amount**2, np.nan),
            "absent": np.nan,
        }
    ).mask(rng.random((400, 6)) < 0.2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = spark.createDataFrame(pdf).repartition(5)
    pair_counts, correlations = correlation_matrix(df, list(pdf))

    not_null = pdf.notna().astype(int)
    np.testing.assert_array_equal(pair_counts, not_null.T @ not_null)
    np.testing.assert_allclose(
        correlations, pdf.assign(time=pdf.time - 5.2e9).corr(), atol=1e-7
    )

    pair_counts, correlations = correlation_matrix(df.limit(0), list(pdf))
    assert not pair_counts.any() and np.isnan(correlations).all()
