import numpy as np
import pandas as pd
import pytest

from scorewatch.operators import training
from scorewatch.operators.network import loss_and_gradient

INPUTS = ["a", "b", "c"]


def test_network_scores_have_the_loss_that_was_minimised(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame(rng.normal(size=(3_000, 3)), columns=INPUTS)
    rows["is_fraud"] = (rows.a * rows.b + rng.normal(0, 0.5, len(rows)) > 0.5).astype(int)
    frame = spark.createDataFrame(rows)
    model = training.fit_candidate("neural_net", frame, INPUTS)
    p = training.predict_proba(model, frame, INPUTS).select("fraud_probability").toPandas().fraud_probability.to_numpy()
    scored = -np.log(np.where(rows.is_fraud == 1, p, 1 - p)).sum()
    block, weights, layers = rows.to_numpy(np.float32).T, model.weights.toArray(), [3, 64, 32, 2]
    found = loss_and_gradient([block], weights, layers)
    assert found[0] == pytest.approx(scored, rel=1e-4)
    assert scored / len(rows) < 0.3
    for i in (0, 200, 2_000, len(weights) - 1):
        step = np.zeros(len(weights))
        step[i] = 0.01
        slope = (loss_and_gradient([block], weights + step, layers)[0] - loss_and_gradient([block], weights - step, layers)[0]) / 0.02
        assert found[1 + i] == pytest.approx(slope, rel=0.02, abs=0.05)
