from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricewarden import Store, jobs
from pricewarden.plans.detection.duckdb_sql import LOCAL_OUTLIER_FACTORS
from pricewarden.plans.duckdb_sql import IS_BREACH, finite, z_score
from pricewarden.plans.evaluation.error_kinds import FIRST_PREDICTED_DATE
from pricewarden.sources.schemas import ERROR_PLAN, PRICES
from pricewarden.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    group_by_key,
    run_sql,
    read_table_rows,
    write_tables,
)

SCORED_PRICES_SQL = f"""
SELECT *, {z_score("daily_return", "(PARTITION BY fund_id)")} AS z, {IS_BREACH} AS is_breach
FROM ({LOCAL_OUTLIER_FACTORS}) JOIN fact_nav_pricing USING (nav_id, fund_id)
    JOIN (SELECT fund_id, breach_threshold FROM dim_fund) USING (fund_id)
"""

DETECTION_COUNTS_SQL = f"""
SELECT coalesce(price.anomaly_type, 'none') AS error_kind, count(*) AS prices, count(lof) AS scored,
    count(*) FILTER (abs(z) > 3) AS z_hits, count(*) FILTER (lof_flag) AS lof_hits,
    count(*) FILTER (is_breach) AS breach_hits,
    count(*) FILTER (abs(z) > 3 OR lof_flag OR is_breach) AS other_hits
FROM fact_nav_pricing price LEFT JOIN ({SCORED_PRICES_SQL}) USING (nav_id) GROUP BY error_kind
"""

TRAINING_EXAMPLES_SQL = f"""
SELECT 1.0::DOUBLE AS intercept, lof_score AS lof, least(coalesce(abs(z) / 3, 0), 1) AS z,
    least(coalesce(abs(daily_return) / nullif(5 * {finite("breach_threshold")}, 0), 0), 1)
        AS breach,
    (is_injected_anomaly IS TRUE)::DOUBLE AS is_error
FROM ({SCORED_PRICES_SQL})
"""


def test_backtest_counts_hits_after_error_injection(spark, awkward, tmp_path):
    prices, plan = read_table_rows(awkward, PRICES), read_table_rows(
        awkward, ERROR_PLAN
    )
    plan = [entry for entry in plan if entry["plan_idx"] % 5 == 0]
    funds = read_table_rows(awkward, "dim_fund")
    input_dir = write_tables(
        tmp_path, dim_fund=funds, fact_nav_pricing=prices, error_plan=plan
    )
    injected_prices = brute_force.apply_error_plan(prices, plan)
    injected_dir = write_tables(
        tmp_path / "drilled", dim_fund=funds, fact_nav_pricing=injected_prices
    )

    hits = index_by_key(jobs.injection_backtest(spark, input_dir), "error_kind")
    error_types = {
        row["nav_id"]: row["anomaly_type"] or "none" for row in injected_prices
    }
    flagged = jobs.isolation_scores(spark, injected_dir).where("iso_flag").collect()
    expected_forest_hits = Counter(error_types[row.nav_id] for row in flagged)
    for error_type, row in hits.items():
        forest_hits = row.pop("forest_hits")
        all_hits = row.pop("all_hits")
        assert forest_hits == expected_forest_hits[error_type]
        assert (
            max(forest_hits, row["other_hits"])
            <= all_hits
            <= forest_hits + row["other_hits"]
        )
    assert_same_rows(hits.values(), run_sql(injected_dir, DETECTION_COUNTS_SQL))


@pytest.mark.parametrize("tables", ["awkward", "sample_tables"])
def test_risk_weights_match_newton_method_optimum(spark, request, tables):
    folder = request.getfixturevalue(tables)
    terms = ["intercept", "lof", "z", "breach"]
    examples = run_sql(folder, TRAINING_EXAMPLES_SQL)
    features = brute_force.to_matrix(examples, terms)
    labels = np.array([row["is_error"] for row in examples])
    weights, penalty = np.zeros(4), np.diag([0.0, 1, 1, 1])
    for _ in range(50):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * probs * (1 - probs)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + penalty @ weights
        )

    expected = [
        {"term": term, "weight": weight, "training_rows": len(examples)}
        for term, weight in zip(terms, weights.tolist(), strict=True)
    ]
    assert_same_rows(jobs.fit_risk_weights(spark, folder), expected, tolerance=1e-3)


def test_no_weights_are_fitted_without_both_classes(spark, awkward, tmp_path):
    prices = [
        row | {"is_injected_anomaly": None} for row in read_table_rows(awkward, PRICES)
    ]
    funds = read_table_rows(awkward, "dim_fund")
    folder = write_tables(tmp_path, dim_fund=funds, fact_nav_pricing=prices)
    assert jobs.fit_risk_weights(spark, folder).isEmpty()


@pytest.mark.parametrize(
    ("tables", "least_recall"), [("sample_tables", 0.4), ("large_tables", 0.7)]
)
def test_classifier_meets_min_recall_on_held_out_errors(
    spark, request, tables, least_recall
):
    folder = request.getfixturevalue(tables)
    predictions = index_by_key(jobs.error_kind_classifier(spark, folder), "nav_id")
    held_out = [
        row
        for row in read_table_rows(folder, PRICES)
        if row["price_date"] >= FIRST_PREDICTED_DATE
    ]
    assert len(predictions) == len(held_out)
    recall = {
        label: np.mean(
            [
                predictions[r["nav_id"]]["predicted_kind"] == (label or "none")
                for r in rows
            ]
        )
        for label, rows in group_by_key(held_out, "anomaly_type").items()
    }
    assert recall.pop(None) >= 0.97
    assert np.mean(list(recall.values())) >= least_recall


def test_predictions_have_no_lookahead_or_label_leakage(spark, awkward, store):
    all_predictions_df = jobs.error_kind_classifier(spark, store)
    assert list(Path(store.root).glob("error_kind_models/*/metadata"))

    up_to_cutoff = col("price_date") <= date(2025, 6, 2)
    in_training = col("price_date") < FIRST_PREDICTED_DATE
    masked_labels = {
        n: when(in_training, col(n)) for n in ("anomaly_type", "is_injected_anomaly")
    }
    prices_df = (
        read_table(spark, awkward, PRICES)
        .where(up_to_cutoff)
        .withColumns(masked_labels)
        .repartition(3)
    )
    assert_same_rows(
        jobs.error_kind_classifier(spark, {PRICES: prices_df}),
        all_predictions_df.where(up_to_cutoff),
    )


@pytest.mark.parametrize("first_date", [date(2020, 1, 1), FIRST_PREDICTED_DATE])
def test_classifier_predicts_no_errors_without_labelled_errors(
    spark, awkward, tmp_path, first_date
):
    prices_df = read_table(spark, awkward, PRICES).drop("anomaly_type")
    store = Store(spark, str(tmp_path), {PRICES: prices_df})
    predictions_df = jobs.error_kind_classifier(spark, store, first_date)
    assert {row.predicted_kind for row in predictions_df.collect()} == {"none"}
