from collections import Counter
from functools import partial

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from pricewarden import Store, jobs
from pricewarden.plans.detection.duckdb_sql import BREACH_TESTS, LOCAL_OUTLIER_FACTORS
from pricewarden.plans.duckdb_sql import LATEST_MESSAGES_CTE
from pricewarden.plans.features.duckdb_sql import STANDARDIZED_FEATURES
from pricewarden.sources.schemas import (
    DETECTION_REPORT,
    DROPPED_FINDINGS,
    FINDINGS,
    FUND_FORESTS,
    FUNDS,
    INPUT_SCHEMAS,
    PRICES,
)
from pricewarden.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    group_by_key,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def column_to_array(rows, column):
    return np.array([row[column] for row in rows])


def test_isolation_scores_match_large_reference_forest(spark, awkward, any_groups):
    scores = index_by_key(jobs.isolation_scores(spark, awkward), "nav_id")
    errors = []
    for points in group_by_key(
        run_sql(awkward, STANDARDIZED_FEATURES), "fund_id"
    ).values():
        scored = [scores.pop(point["nav_id"]) for point in points]
        raw = column_to_array(scored, "raw_score")
        matrix = brute_force.to_matrix(points)
        errors.extend(
            np.abs(raw - brute_force.compute_isolation_scores(matrix, matrix))
        )
        scaled = 1 - (raw.max() - raw) / (np.ptp(raw) + 1e-9)
        assert_allclose(column_to_array(scored, "isolation_score"), scaled, atol=1e-12)
        assert (
            column_to_array(scored, "iso_flag") == (raw > np.quantile(raw, 0.97))
        ).all()
    assert not scores
    assert np.mean(errors) < 0.02


def test_isolation_scores_ignore_row_order_and_partitioning(spark, awkward):
    prices_df = (
        read_table(spark, awkward, PRICES)
        .repartition(5)
        .sortWithinPartitions("nav_value")
    )
    shuffled = {PRICES: prices_df, FUNDS: read_table(spark, awkward, FUNDS)}
    assert_same_rows(
        jobs.isolation_scores(spark, shuffled),
        jobs.isolation_scores(spark, awkward),
        tolerance=0,
    )


def compute_expected_scores(spark, folder):
    """Yield the expected row for each scored price by combining the individual detectors."""
    forest_scores = index_by_key(jobs.isolation_scores(spark, folder), "nav_id")
    breach_checks = index_by_key(run_sql(folder, BREACH_TESTS), "nav_id")
    prices = index_by_key(read_table_rows(folder, PRICES), "nav_id")
    for fund_rows in group_by_key(
        run_sql(folder, LOCAL_OUTLIER_FACTORS), "fund_id"
    ).values():
        returns = np.array([prices[row["nav_id"]]["daily_return"] for row in fund_rows])
        for row, daily_return in zip(fund_rows, returns.tolist(), strict=True):
            row |= (
                prices[row["nav_id"]]
                | forest_scores[row["nav_id"]]
                | breach_checks[row["nav_id"]]
            )
            z = (
                float((daily_return - returns.mean()) / returns.std(ddof=1))
                if np.ptp(returns)
                else 0.0
            )
            row |= {"z_score": z if len(fund_rows) > 1 else None, "z_flag": abs(z) > 3}
            row["is_statistical_flag"] = (
                row["z_flag"] or row["iso_flag"] or row["lof_flag"]
            )
            row["risk_score"] = None
            if len(fund_rows) > 1 and row["breach_threshold"]:
                model_score = 30 * row["isolation_score"] + 20 * row["lof_score"]
                magnitude = min(abs(z) / 3, 1) + min(
                    abs(daily_return) / (5 * row["breach_threshold"]), 1
                )
                row["risk_score"] = round(model_score + 25 * magnitude, 2)
            yield row


@pytest.mark.parametrize("tables", ["awkward", "sample_tables"])
def test_detection_combines_individual_detectors(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = jobs.detect_anomalies(spark, folder)
    expected = [
        {name: row[name] for name in result.columns}
        for row in compute_expected_scores(spark, folder)
        if row["is_statistical_flag"] or row["is_breach"]
    ]
    assert_same_rows(result, expected)


def test_detection_returns_same_findings_when_funds_are_hot_keys(
    spark, awkward, request
):
    expected = collect_rows(jobs.detect_anomalies(spark, awkward))
    request.getfixturevalue("hot_groups")
    assert_same_rows(jobs.detect_anomalies(spark, awkward), expected)


def test_detector_agreement_counts_every_scored_price(spark, awkward):
    expected = {}
    for row in compute_expected_scores(spark, awkward):
        flags = {name: row[name] for name in ("z_flag", "lof_flag", "is_breach")}
        counts = expected.setdefault(tuple(flags.items()), Counter())
        counts["prices"] += 1
        counts["labelled"] += row["is_injected_anomaly"] is True
        counts["forest_flagged"] += row["iso_flag"]
    rows = [dict(flags) | dict(counts) for flags, counts in expected.items()]
    assert_same_rows(jobs.detector_agreement(spark, awkward), rows)


def test_detection_inserts_one_finding_per_newly_flagged_price(spark, awkward, store):
    existing = read_table_rows(awkward, FINDINGS)
    flagged = collect_rows(jobs.detect_anomalies(spark, store))
    jobs.detect_anomalies(spark, store)

    findings = index_by_key(store[FINDINGS], "anomaly_id")
    assert store[FINDINGS].schema == INPUT_SCHEMAS[FINDINGS]
    assert_same_rows([findings.pop(row["anomaly_id"]) for row in existing], existing)
    new_nav_ids = {row["nav_id"] for row in flagged} - {
        row["nav_id"] for row in existing
    }
    assert set(index_by_key(findings.values(), "nav_id")) == new_nav_ids
    assert all(
        row["reviewed"] is False and row["created_at"] for row in findings.values()
    )

    counts_by_fund = Counter(row["fund_id"] for row in flagged)
    assert dict(store[DETECTION_REPORT].collect()) == {
        **counts_by_fund,
        None: len(flagged),
    }


def test_append_new_breaches_is_idempotent(spark, awkward, store):
    appended_count = jobs.append_new_breaches(spark, store).count()
    assert jobs.append_new_breaches(spark, store).isEmpty()
    existing = read_table_rows(awkward, FINDINGS)
    assert store[FINDINGS].count() == len(existing) + appended_count
    assert_same_rows(
        store[FINDINGS].where(col("anomaly_id") <= len(existing)), existing
    )


def test_deduplication_accounts_for_every_finding(spark, awkward, store):
    retained = index_by_key(jobs.collapse_repeated_findings(spark, store), "anomaly_id")
    jobs.collapse_repeated_findings(spark, store)
    original = index_by_key(read_table_rows(awkward, FINDINGS), "anomaly_id")
    assert_same_rows(store[FINDINGS], [original[anomaly_id] for anomaly_id in retained])

    dropped = index_by_key(store[DROPPED_FINDINGS], "anomaly_id")
    assert set(dropped) == set(original) - set(retained)
    assert all(
        retained[row["kept_id"]]["nav_id"] == original[n]["nav_id"]
        for n, row in dropped.items()
    )


def test_dropped_finding_id_is_not_reused(spark, tmp_path):
    inputs = write_tables(
        tmp_path,
        dim_fund=[{"fund_id": 1, "breach_threshold": 0.01}],
        fact_nav_pricing=[{"nav_id": 8, "fund_id": 1, "daily_return": 0.5}],
        fact_anomalies=[{"anomaly_id": 1, "nav_id": 7}, {"anomaly_id": 2, "nav_id": 7}],
    )
    store = Store(spark, tmp_path / "store", inputs)
    jobs.collapse_repeated_findings(spark, store)
    assert jobs.append_new_breaches(spark, store).first().anomaly_id == 3


def test_similar_days_match_exact_knn_within_asset_class(spark, awkward, any_groups):
    actual = index_by_key(
        jobs.similar_days_in_asset_class(spark, awkward, reach=1.0), "nav_id"
    )
    query = (
        f"FROM ({STANDARDIZED_FEATURES}) JOIN dim_fund USING (fund_id) ORDER BY nav_id"
    )
    for asset_class, points in group_by_key(
        run_sql(awkward, query), "asset_class"
    ).items():
        ids = column_to_array(points, "nav_id")
        for nav_id, indices, distances in zip(
            ids,
            *brute_force.find_nearest_neighbors(brute_force.to_matrix(points), 20),
            strict=True,
        ):
            row = actual.pop(nav_id)
            assert (row["asset_class"], row["neighbour_ids"]) == (
                asset_class,
                ids[indices].tolist(),
            )
            assert row["k_distance"] == (
                pytest.approx(distances[-1]) if len(indices) else None
            )
    assert not actual


def test_default_knn_search_has_high_recall_even_with_small_cells(
    spark, small_tables, hot_groups
):
    actual = index_by_key(
        jobs.similar_days_in_asset_class(spark, small_tables), "nav_id"
    )
    query = (
        f"FROM ({STANDARDIZED_FEATURES}) JOIN dim_fund USING (fund_id) ORDER BY nav_id"
    )
    for points in group_by_key(run_sql(small_tables, query), "asset_class").values():
        ids, matrix = column_to_array(points, "nav_id"), brute_force.to_matrix(points)
        neighbor_indices = np.searchsorted(
            ids, [actual[nav_id]["neighbour_ids"] for nav_id in ids]
        )
        distances = np.linalg.norm(matrix[neighbor_indices] - matrix[:, None], axis=2)
        true_distances = brute_force.find_nearest_neighbors(matrix, 20)[1]
        assert distances.shape == true_distances.shape
        assert (distances <= true_distances[:, -1:] + 1e-9).mean() > 0.95


def get_new_days_by_fund(folder, least_stored):
    """Yield (fund ID, scaled stored features, new dates, scaled new features) per eligible fund."""
    latest_messages = group_by_key(
        run_sql(folder, f"WITH {LATEST_MESSAGES_CTE} FROM winners"), "fund_id"
    )
    for fund_id, history in group_by_key(
        read_table_rows(folder, PRICES), "fund_id"
    ).items():
        last_date = max(row["price_date"] for row in history)
        new_rows = [
            row for row in latest_messages[fund_id] if row["price_date"] > last_date
        ]
        features = brute_force.compute_model_features(history + new_rows)
        stored = features[features.index <= last_date].to_numpy()
        new = features[features.index > last_date]
        if len(stored) >= least_stored and len(new):
            scale = partial(brute_force.scaled_like, stored)
            yield fund_id, scale(stored), new.index, scale(new.to_numpy())


def test_new_price_lof_uses_only_stored_prices_as_neighbors(spark, awkward, any_groups):
    expected = []
    for fund_id, stored, dates, new in get_new_days_by_fund(awkward, least_stored=21):
        cutoff = float(np.quantile(brute_force.compute_lof_scores(stored), 0.97))
        expected += [
            {
                "fund_id": fund_id,
                "price_date": day,
                "lof": lof,
                "lof_flag": lof - cutoff > 1e-9,
            }
            for day, lof in zip(
                dates, brute_force.compute_lof_scores(stored, new).tolist(), strict=True
            )
        ]
    assert any(row["lof_flag"] for row in expected)
    assert_same_rows(jobs.score_new_prices_lof(spark, awkward), expected)


def test_new_prices_are_scored_by_forest_fitted_on_stored_prices(
    spark, awkward, any_groups
):
    scores = index_by_key(
        jobs.score_new_prices_forest(spark, awkward), "fund_id", "price_date"
    )
    stored_scores = group_by_key(jobs.isolation_scores(spark, awkward), "fund_id")
    errors = []
    for fund_id, stored, dates, new in get_new_days_by_fund(awkward, least_stored=2):
        scored = [scores.pop((fund_id, day)) for day in dates]
        raw = column_to_array(scored, "raw_score")
        errors.extend(np.abs(raw - brute_force.compute_isolation_scores(stored, new)))
        cutoff = np.quantile(column_to_array(stored_scores[fund_id], "raw_score"), 0.97)
        assert_allclose(column_to_array(scored, "cutoff"), cutoff)
        assert (column_to_array(scored, "iso_flag") == (raw > cutoff)).all()
    assert not scores
    assert np.mean(errors) < 0.02


def test_saved_forests_are_used_without_refitting(spark, awkward, store):
    forests = index_by_key(jobs.fit_fund_forests(spark, store), "fund_id")
    row_counts = Counter(
        row["fund_id"] for row in run_sql(awkward, STANDARDIZED_FEATURES)
    )
    assert {fund_id: row["days"] for fund_id, row in forests.items()} == {
        fund_id: count for fund_id, count in row_counts.items() if count >= 2
    }

    store.replace(FUND_FORESTS, store[FUND_FORESTS].withColumn("cutoff", lit(0.125)))
    scored_df = jobs.score_new_prices_forest(spark, Store(spark, store.root, awkward))
    assert {row.cutoff for row in scored_df.collect()} == {0.125}
