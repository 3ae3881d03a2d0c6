from datetime import datetime

import numpy as np
from numpy.testing import assert_allclose

from pricewarden import jobs
from pricewarden.operators.sizing import TASK_ROWS_SETTING
from tests import brute_force
from tests.support import (
    index_by_key,
    group_by_key,
    collect_rows,
    run_sql,
    settings,
    write_tables,
)

MESSAGE_POINTS_SQL = """
SELECT DISTINCT feed_id, fund_id, daily_return AS own,
    CASE WHEN isfinite(benchmark_return) THEN daily_return - benchmark_return ELSE 0 END AS active
FROM nav_feed WHERE fund_id IS NOT NULL AND isfinite(daily_return) ORDER BY feed_id
"""


def group_results_by_fund(folder, result):
    """Yield each fund's message features and result rows, asserting no result row is unmatched."""
    rows = index_by_key(result, "feed_id")
    for messages in group_by_key(
        run_sql(folder, MESSAGE_POINTS_SQL), "fund_id"
    ).values():
        points = brute_force.to_matrix(messages, ["own", "active"])
        yield points, [rows.pop(message["feed_id"]) for message in messages]
    assert not rows


def make_high_volume_feed(folder, num_messages):
    """Write a high-volume feed for one fund in which every third quote has a zero return."""
    returns = np.random.default_rng(3).standard_t(4, num_messages) / 100
    returns[::3] = 0
    quote = {"fund_id": 1, "received_at": datetime(2025, 9, 1)}
    feed = [
        quote | {"feed_id": n, "daily_return": value} for n, value in enumerate(returns)
    ]
    return write_tables(folder, nav_feed=feed)


def assert_isolation_scores(folder, result):
    errors = []
    for points, scored in group_results_by_fund(folder, result):
        raw = np.array([row["raw_score"] for row in scored])
        errors.extend(
            np.abs(raw - brute_force.compute_isolation_scores(points, points))
        )
        assert [row["iso_flag"] for row in scored] == (
            raw > np.quantile(raw, 0.97)
        ).tolist()
        with_scores = np.column_stack([points, raw])
        assert len(np.unique(with_scores, axis=0)) == len(np.unique(points, axis=0))
    assert np.mean(errors) < 0.02


def test_message_isolation_scores_match_reference_forest(spark, awkward, any_groups):
    assert_isolation_scores(awkward, jobs.feed_isolation_scores(spark, awkward))


def test_scores_all_messages_when_fund_exceeds_forest_sample_size(spark, tmp_path):
    folder = make_high_volume_feed(tmp_path, 40_000)
    with settings(spark, {TASK_ROWS_SETTING: "9000"}):
        assert_isolation_scores(folder, jobs.feed_isolation_scores(spark, folder))


def test_message_lof_matches_reference(spark, awkward, any_groups):
    for points, scored in group_results_by_fund(
        awkward, jobs.feed_lof_scores(spark, awkward)
    ):
        expected = brute_force.compute_lof_scores(
            brute_force.scaled_like(points, points)
        )
        assert_allclose([row["lof"] for row in scored], expected, rtol=1e-5)
        lof_scores = np.array([row["lof"] for row in scored])
        flags = lof_scores - np.quantile(lof_scores, 0.97) > 1e-9
        assert [row["lof_flag"] for row in scored] == flags.tolist()


def assert_close_in_rank(folder, result):
    estimates = index_by_key(result, "fund_id")
    for fund_id, messages in group_by_key(
        run_sql(folder, MESSAGE_POINTS_SQL), "fund_id"
    ).items():
        row = estimates.pop(fund_id)
        abs_returns = np.sort([abs(m["own"]) for m in messages])
        assert row["messages"] == len(abs_returns)
        assert row["median_move"] <= row["tail_cutoff"]
        for name, quantile in [("median_move", 0.5), ("tail_cutoff", 0.97)]:
            ranks = np.flatnonzero(abs_returns == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(abs_returns)).min()
                <= 0.001 * len(abs_returns) + 1
            )
    assert not estimates


def test_approx_cutoffs_are_within_rank_error(spark, awkward, any_groups):
    assert_close_in_rank(awkward, jobs.approx_tail_cutoffs(spark, awkward))


def test_approx_cutoffs_stay_accurate_beyond_sketch_capacity(spark, tmp_path):
    folder = make_high_volume_feed(tmp_path, 150_000)
    assert_close_in_rank(folder, collect_rows(jobs.approx_tail_cutoffs(spark, folder)))
