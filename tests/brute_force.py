"""Brute-force reference implementations used to verify the production algorithms."""

import math
from bisect import bisect_left

import numpy as np
import pandas as pd

SCALED_COLUMNS = [
    "return_scaled",
    "volatility_scaled",
    "tracking_scaled",
    "drawdown_scaled",
]


def to_matrix(rows: list[dict], columns: list[str] = SCALED_COLUMNS) -> np.ndarray:
    return np.array([[row[name] for name in columns] for row in rows])


def pairwise_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum((q[:, None] - p) ** 2 for q, p in zip(queries.T, points.T, strict=True))
    )


def find_nearest_neighbors(
    points: np.ndarray, k: int, queries: np.ndarray | None = None
):
    """Return exact k-NN indices and distances. Without queries, compare each point to all others."""
    distances = pairwise_distances(points if queries is None else queries, points)
    if queries is None:
        np.fill_diagonal(distances, np.inf)
        k = min(k, len(points) - 1)
    indices = distances.round(9).argsort(axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def compute_lof_scores(
    points: np.ndarray, queries: np.ndarray | None = None, k: int = 20
) -> np.ndarray:
    if len(points) == 1:
        return np.ones(1)
    indices, distances = find_nearest_neighbors(points, k)

    def local_density(neighbors, dists):
        reach_dists = [
            max(dist, distances[neighbor].max())
            for neighbor, dist in zip(neighbors, dists)
        ]
        return 1 / (np.mean(reach_dists) + 1e-10)

    densities = np.array([local_density(*pair) for pair in zip(indices, distances)])
    query_knn = zip(*find_nearest_neighbors(points, k, queries))
    return np.array(
        [
            densities[neighbors].mean() / local_density(neighbors, dists)
            for neighbors, dists in query_knn
        ]
    )


def compute_isolation_scores(
    points: np.ndarray, queries: np.ndarray, trees: int = 400
) -> np.ndarray:
    """Score the queries with a standard isolation forest, building each tree recursively."""
    if len(points) == 1:
        return np.full(len(queries), 0.5)
    rng = np.random.default_rng(1)
    sample_size = min(256, len(points))
    path_length_sums = np.zeros(len(queries))

    def average_path_length(n):
        return (
            n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        )

    def grow_tree(sample, query_idx, depth):
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if len(splittable_axes) == 0 or depth == math.ceil(math.log2(sample_size)):
            path_length_sums[query_idx] += depth + average_path_length(len(sample))
            return
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        low = sample[:, axis].min()
        high = sample[:, axis].max()
        split = min(rng.uniform(low, high), np.nextafter(high, low))
        grow_tree(
            sample[sample[:, axis] <= split],
            query_idx[queries[query_idx, axis] <= split],
            depth + 1,
        )
        grow_tree(
            sample[sample[:, axis] > split],
            query_idx[queries[query_idx, axis] > split],
            depth + 1,
        )

    for _ in range(trees):
        grow_tree(rng.permutation(points)[:sample_size], np.arange(len(queries)), 0)
    return 2 ** (-path_length_sums / trees / average_path_length(sample_size))


def compute_model_features(history: list[dict]) -> pd.DataFrame:
    """Compute the four unscaled detector features from one fund's prices, indexed by date."""
    prices_df = pd.DataFrame(history).set_index("price_date").sort_index()
    nav, returns, benchmark = (
        prices_df[name].astype(float).replace([np.inf, -np.inf], np.nan)
        for name in ("nav_value", "daily_return", "benchmark_return")
    )
    peak = nav.rolling(60, min_periods=1).max().replace(0, np.nan)
    rolling_std = (
        pd.DataFrame({"volatility": returns, "tracking": returns - benchmark})
        .rolling(20)
        .std()
    )
    features = rolling_std.assign(own=returns, drawdown=nav / peak - 1)
    return features[features.volatility.notna()].fillna(0)


def scaled_like(stored: np.ndarray, points: np.ndarray) -> np.ndarray:
    std = stored.std(axis=0)
    return (points - stored.mean(axis=0)) / np.where(std < 1e-12, np.inf, std)


def apply_error_plan(prices: list[dict], plan: list[dict]) -> list[dict]:
    """Apply the plan in order, tagging each modified price with the last ``plan_idx`` applied."""
    prices_by_key = {(row["fund_id"], row["price_date"]): dict(row) for row in prices}
    dates = sorted({day for _, day in prices_by_key})
    for entry in sorted(plan, key=lambda entry: entry["plan_idx"]):
        fund_id = entry["fund_id"]
        start_date = entry["price_date"]
        plan_idx = entry["plan_idx"]
        if (fund_id, start_date) not in prices_by_key:
            continue
        nav = prices_by_key[fund_id, start_date]["nav_value"]
        daily_return = 0.0
        n_days = (5, 7)[plan_idx % 2]
        if entry["kind"] != "stale_price":
            daily_return, n_days = entry["magnitude"], 1
            nav = round(nav * (1 + daily_return), 6)
        start_idx = bisect_left(dates, start_date)
        for day in dates[start_idx : start_idx + n_days]:
            prices_by_key.get((fund_id, day), {}).update(
                nav_value=nav,
                daily_return=daily_return,
                is_injected_anomaly=True,
                anomaly_type=entry["kind"],
                plan_idx=plan_idx,
            )
    return list(prices_by_key.values())
