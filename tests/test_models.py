import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from lapse.operators import models


def _newton(x, y, w, c, l2=True, steps=50):
    """Minimise sum_i w_i logloss_i + ||beta||^2 / (2C) (intercept free)
    by Newton's method."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1) / c
    reg[d, d] = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-xa @ theta))
        grad = xa.T @ (w * (p - y)) + reg @ theta
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + reg
        theta -= np.linalg.solve(hess, grad)
    return theta[:d], theta[d]


@pytest.mark.parametrize("c", [1.0, 0.05])
def test_balanced_logistic_matches_newton(spark, c):
    # Made-up, imbalanced data: about one row in five is positive.
    rng = np.random.default_rng(7)
    n, d = 400, 4
    x = rng.normal(size=(n, d)) * np.array([1.0, 3.0, 0.5, 2.0])
    logit = -1.5 + x @ np.array([0.8, -0.3, 1.2, 0.0])
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    pos, neg = y.sum(), n - y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * neg))
    frame = spark.createDataFrame([(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)], ["features_vec", "label"])
    model, params = models.fit(frame, "logistic", {"C": c})
    beta, b0 = _newton(x, y, w, c)
    assert params["class_weight"] == "balanced"
    np.testing.assert_allclose(model.coefficients.toArray(), beta, atol=1e-4)
    assert model.intercept == pytest.approx(b0, abs=1e-4)


def test_unknown_and_unsupported_settings_fail():
    with pytest.raises(ValueError):
        models.settings("logistic", {"alpha": 1})
    with pytest.raises(models.UnsupportedSetting):
        models.settings("boosted", {"reg_lambda": 1.0})
