"""Isolation forest (Liu, Ting and Zhou, ICDM 2008), growing all trees together level by level."""

from typing import NamedTuple

import numpy as np

from pricewarden.kernels.arrays import mix64

LEAF = -1
# Point-tree pairs scored per block, sized to fit in the CPU cache.
_SCORING_BLOCK_SIZE = 20_000
# Sampling priorities computed per block.
_SAMPLING_BLOCK_SIZE = 1_000_000


class Forest(NamedTuple):
    """The nodes of all trees in level order: the roots, then two children for each split in turn.

    ``value`` is a split's threshold, or a leaf's path length normalized by the expected length.
    """

    feature: np.ndarray
    value: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the values as little-endian doubles, followed by one feature byte per node."""
        return self.value.astype("<f8").tobytes() + self.feature.astype("i1").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        num_nodes = len(data) // 9
        return cls(
            np.frombuffer(data, "i1", offset=8 * num_nodes),
            np.frombuffer(data, "<f8", num_nodes),
        )


def average_path_length(size: np.ndarray) -> np.ndarray:
    """Return the mean depth at which a random tree isolates one of ``size`` points."""
    clipped_size = np.maximum(size, 3)
    depth = (
        2 * (np.log(clipped_size - 1) + np.euler_gamma)
        - 2 * (clipped_size - 1) / clipped_size
    )
    return np.where(size > 2, depth, size == 2)


def sample_per_tree(
    ids: np.ndarray, group_key: object, trees: int, sample: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and priorities of the ``sample`` lowest-priority ids for each tree.

    This is bottom-k sampling: a priority is a hash of the seed, group key, tree and id, and
    distinct ids never tie. Resampling the union of a group's per-partition samples therefore gives
    the same result as sampling the whole group.
    """
    rng = np.random.default_rng([seed, trees, *str(group_key).encode()])
    salts = rng.integers(2**64, size=(trees, 1), dtype=np.uint64)
    id_hashes = mix64(ids.astype(np.uint64))
    sample_size = min(sample, len(ids))
    step = max(1, _SAMPLING_BLOCK_SIZE // len(ids))
    indices = np.empty((trees, sample_size), np.intp)
    for start in range(0, trees, step):
        priorities = mix64(id_hashes ^ salts[start : start + step]).view(np.int64)
        indices[start : start + step] = np.argpartition(priorities, sample_size - 1)[
            :, :sample_size
        ]
    return indices, mix64(id_hashes[indices] ^ salts).view(np.int64)


def fit(
    points: np.ndarray,
    group_key: object,
    trees: int,
    sample: int,
    seed: int,
    ids: np.ndarray | None = None,
) -> tuple[Forest, np.ndarray]:
    """Fit a forest and score the points. Sampling is keyed on ``ids`` (default: row numbers)."""
    rng = np.random.default_rng([seed, *str(group_key).encode()])
    num_points = len(points)
    if num_points == 1:
        return Forest(np.full(trees, LEAF), np.ones(trees)), np.array([0.5])
    if num_points <= sample:
        # Every tree contains every point, so reuse the path lengths computed during fitting.
        forest, path_lengths = _grow(
            points, np.tile(np.arange(num_points), (trees, 1)), rng
        )
        return forest, 2.0 ** -path_lengths.mean(axis=1)
    samples, _ = sample_per_tree(
        np.arange(num_points) if ids is None else ids, group_key, trees, sample, seed
    )
    forest, _ = _grow(points, samples, rng)
    return forest, score(forest, points)


def score(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Return anomaly scores from 0 to 1; a shorter mean path length gives a higher score."""
    is_split = forest.feature != LEAF
    num_trees = len(is_split) - 2 * np.count_nonzero(is_split)
    cumulative_splits = np.cumsum(is_split)
    # A leaf points to itself, so that every point can take the same number of traversal steps.
    left_child = np.where(
        is_split, num_trees + 2 * cumulative_splits - 2, np.arange(len(is_split))
    )
    threshold = np.where(is_split, forest.value, np.inf)
    feature = np.maximum(forest.feature, 0).astype(np.intp)
    depth, level_end = 0, num_trees
    while level_end < len(is_split):
        depth = depth + 1
        level_end = num_trees + 2 * cumulative_splits[level_end - 1]

    num_points, num_features = points.shape
    flat_points = points.ravel()
    mean_path_length = np.empty(num_points)
    step = max(1, _SCORING_BLOCK_SIZE // num_trees)
    for start in range(0, num_points, step):
        rows = np.arange(start, min(start + step, num_points))
        offset = np.repeat(rows * num_features, num_trees)
        node = np.tile(np.arange(num_trees), len(rows))
        for _ in range(depth):
            goes_right = flat_points[offset + feature[node]] > threshold[node]
            node = left_child[node] + goes_right
        mean_path_length[rows] = forest.value[node].reshape(-1, num_trees).mean(axis=1)
    return 2.0**-mean_path_length


def _grow(
    points: np.ndarray, samples: np.ndarray, rng: np.random.Generator
) -> tuple[Forest, np.ndarray]:
    """Grow one tree per row of ``samples``; also return the sampled points' path lengths by tree."""
    num_trees, sample_size = samples.shape
    rows = samples.T.ravel()
    node = np.tile(np.arange(num_trees), sample_size)
    expected_length = average_path_length(np.arange(sample_size + 1))
    # A leaf carries over to the next level as its own child, which is cheaper than removing its points.
    depth = np.zeros(num_trees)
    is_new = np.ones(num_trees, dtype=bool)
    features, values = [], []
    for levels_left in reversed(range((sample_size - 1).bit_length() + 1)):
        node_sizes = np.bincount(node)
        path_length = (depth + expected_length[node_sizes]) / expected_length[
            sample_size
        ]
        if levels_left == 0:
            break
        feature, feature_values, low, high = _choose_split_features(
            points, rows, node, node_sizes, rng
        )
        fraction = rng.random(len(node_sizes))
        threshold = np.maximum(low, (1 - fraction) * low + fraction * high)
        # Rounding may push a threshold up to the node's maximum, leaving the right child empty.
        threshold = np.where(threshold < high, threshold, low)
        is_split = low < high
        features.append(np.where(is_split, feature, LEAF)[is_new])
        values.append(np.where(is_split, threshold, path_length)[is_new])

        num_children = 1 + is_split
        node = (np.cumsum(num_children) - num_children)[node] + (
            feature_values > threshold[node]
        )
        depth = np.repeat(depth + is_split, num_children)
        is_new = np.repeat(is_split, num_children)
    features.append(np.full(np.count_nonzero(is_new), LEAF))
    values.append(path_length[is_new])
    forest = Forest(np.concatenate(features), np.concatenate(values))
    return forest, path_length[node].reshape(sample_size, num_trees)


def _choose_split_features(
    points: np.ndarray,
    rows: np.ndarray,
    node: np.ndarray,
    node_sizes: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sample a split feature for each node, uniformly among its non-constant features.

    Returns the features, each row's value for its node's feature, and each node's min and max. The
    first choice is rarely constant, so the other features are scanned only for nodes where it is.
    """
    num_nodes = len(node_sizes)
    num_features = points.shape[1]
    feature = rng.integers(num_features, size=num_nodes)
    feature_values = points.ravel()[rows * num_features + feature[node]]
    low, high = _min_max_by_group(feature_values, node, num_nodes)

    is_constant = (low == high) & (node_sizes > 1)
    retry_nodes = np.flatnonzero(is_constant)
    if len(retry_nodes):
        members = np.flatnonzero(is_constant[node])
        retry_index = np.searchsorted(retry_nodes, node[members])
        group_ids = retry_index[:, None] * num_features + np.arange(num_features)
        lows, highs = _min_max_by_group(
            points[rows[members]].ravel(),
            group_ids.ravel(),
            len(retry_nodes) * num_features,
        )
        feature[retry_nodes] = (
            ((lows < highs) + rng.random(len(lows))).reshape(-1, num_features).argmax(1)
        )
        selected = np.arange(len(retry_nodes)) * num_features + feature[retry_nodes]
        low[retry_nodes], high[retry_nodes] = lows[selected], highs[selected]
        feature_values[members] = points[rows[members], feature[node[members]]]
    return feature, feature_values, low, high


def _min_max_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    low = np.full(num_groups, np.inf)
    high = np.full(num_groups, -np.inf)
    np.minimum.at(low, group_ids, values)
    np.maximum.at(high, group_ids, values)
    return low, high
