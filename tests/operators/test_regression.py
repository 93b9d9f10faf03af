import numpy as np
import pytest

from tallyhouse.operators import regression

CELLS_SCHEMA = "kind string, size int, label double, weight bigint"
FEATURES = ["kind", "size"]


@pytest.fixture
def cells(frame):
    """Build data with skewed weights and hundreds of categories, including null and the string "null"."""
    rng = np.random.default_rng(1)
    kinds = [None, "null", *map(str, range(400))]
    rows = [
        (kind, size, rng.random(), int(10 ** rng.uniform(0, 5)))
        for kind in kinds
        for size in (1, 2)
    ]
    return frame(CELLS_SCHEMA, rows)


@pytest.mark.parametrize("logistic", [False, True])
def test_fit_converges_to_optimum_for_every_category(cells, logistic):
    model = regression.fit_linear_model(cells, FEATURES, shrinkage=3, logistic=logistic)

    gradient = -3 * model.effects
    for row in model.with_score(cells).collect():
        prediction = 1 / (1 + np.exp(-row.score)) if logistic else row.score
        effect_indices = [
            model.places["kind"][row.kind],
            model.places["size"][str(row.size)],
        ]
        gradient[effect_indices] += row.weight * (row.label - prediction)
    assert len(gradient) == 1 + 402 + 2
    assert np.abs(gradient[1:]).max() < 1e-3


def test_fit_raises_when_not_converged(cells, monkeypatch):
    monkeypatch.setattr(regression, "_GIVE_UP_AFTER", 1)
    with pytest.raises(regression.NotConvergedError):
        regression.fit_linear_model(cells, FEATURES, shrinkage=3, logistic=True)


def test_constant_labels_give_finite_scores_for_unseen_categories(frame):
    training_df = frame(CELLS_SCHEMA, [("a", 1, 0.0, 10)])
    model = regression.fit_linear_model(
        training_df, FEATURES, shrinkage=3, logistic=True
    )
    assert (
        -20 < model.with_score(frame(CELLS_SCHEMA, [("new", None)])).first().score < -5
    )
