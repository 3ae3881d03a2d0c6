import numpy as np
import pytest
from numpy.testing import assert_array_equal

from pricewarden.kernels.forest import LEAF, Forest, fit, score
from tests import brute_force


def make_point_cloud(shape: str, count: int) -> np.ndarray:
    rng = np.random.default_rng(count)
    points = rng.standard_t(3, size=(count, 4))
    if shape == "grid":
        return points.round()
    if shape == "heap":
        points[::3] = 0.25
    if shape == "near_copies":
        points[::2] = 0.25 + rng.normal(scale=1e-12, size=points[::2].shape)
    if shape == "far_outlier":
        points[0] = 1e9
    if shape == "flat":
        points[:, 1:] = 7.0
    return points


POINT_CLOUD_SHAPES = [
    "heavy_tails",
    "grid",
    "heap",
    "near_copies",
    "far_outlier",
    "flat",
]


@pytest.mark.parametrize(
    "shape", ["heavy_tails", "grid", "heap", "far_outlier", "flat"]
)
@pytest.mark.parametrize("count", [30, 600])
def test_forest_scores_match_reference_implementation(shape, count):
    points = make_point_cloud(shape, count)
    _, scores = fit(points, "fund", trees=2000, sample=256, seed=42)
    expected = brute_force.compute_isolation_scores(points, points, trees=800)
    assert np.abs(scores - expected).mean() < 0.005


@pytest.mark.parametrize("points", [np.ones((1, 4)), np.eye(2), np.ones((300, 4))])
def test_degenerate_inputs_score_one_half(points):
    forest, scores = fit(points, 1, 100, 256, 42)
    assert_array_equal([scores, score(forest, points)], 0.5)


@pytest.mark.parametrize("values", [[1.0, np.nextafter(1.0, 2)], [-1e308, 1e308]])
def test_extreme_ranges_are_still_split(values):
    forest, _ = fit(np.array(values)[:, None], 1, 100, 256, 42)
    assert (forest.feature[:100] != LEAF).all()
    assert ((values[0] <= forest.value[:100]) & (forest.value[:100] < values[1])).all()


@pytest.mark.parametrize("shape", POINT_CLOUD_SHAPES)
@pytest.mark.parametrize("count", [3, 90, 300])
def test_deserialized_forest_reproduces_training_scores(shape, count):
    points = make_point_cloud(shape, count)
    forest, scores = fit(points, -7, 100, 256, 42)
    assert_array_equal(score(Forest.from_bytes(forest.to_bytes()), points), scores)
