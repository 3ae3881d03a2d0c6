"""Tests for key lookups and upserts that avoid shuffling the stored table."""

import pytest
from pyspark.sql.functions import col, lit

from pricewarden import Store, jobs
from pricewarden.operators import sizing
from pricewarden.sources import store as store_module
from pricewarden.sources.lookups import matching, without
from pricewarden.sources.schemas import PRICES
from pricewarden.sources.tables import create_literal_df
from tests.one_fund import day, make_multi_fund_tables
from tests.support import assert_same_rows, settings, write_tables


class UpsertExplainingStore(Store):
    def write_files(self, df, path: str) -> None:
        if f"/{PRICES}/" in path and "-upsert" in path:
            df.explain()
        super().write_files(df, path)


@pytest.fixture
def few_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 20)
    monkeypatch.setattr(store_module, "SMALL_UPDATES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def make_prices_df(spark, nav_value: float, *range_args: int):
    return spark.range(*range_args).select(
        col("id").alias("nav_id"), lit(nav_value).alias("nav_value")
    )


def has_shuffle(df, capsys) -> bool:
    df.explain()
    return "Exchange hashpartitioning" in capsys.readouterr().out


@pytest.mark.parametrize("key", [["id"], ["part", "id"], ["part"]])
def test_lookups_match_joins_on_extreme_null_and_duplicate_keys(spark, key):
    ids = [None, -(2**63), -1025, -1024, -1, 0, 1, 63, 64, 1023, 1024, 2**40, 2**63 - 1]
    rows = [(row_id, part) for row_id in ids for part in ("a", "b", None)]
    stored_df = create_literal_df(spark, rows * 2, "id bigint, part string")
    keys_df = create_literal_df(spark, rows[::4] * 2, "id bigint, part string")
    for lookup, join_type in ((matching, "left_semi"), (without, "left_anti")):
        expected_df = stored_df.join(keys_df, key, join_type).select("id", "part")
        assert_same_rows(
            lookup(stored_df, keys_df, key).select("id", "part"), expected_df
        )


def test_lookup_above_broadcast_row_limit_avoids_shuffle(spark, few_broadcasts, capsys):
    matched_df = matching(spark.range(5000), spark.range(0, 5000, 2), ["id"])
    assert not has_shuffle(matched_df, capsys)
    assert sorted(row.id for row in matched_df.collect()) == list(range(0, 5000, 2))


def test_read_after_large_upserts_avoids_shuffle(
    spark, tmp_path, few_broadcasts, capsys
):
    store = Store(spark, tmp_path, {})
    store.replace(PRICES, make_prices_df(spark, 0.0, 3000))
    store.upsert(PRICES, make_prices_df(spark, 2.0, 0, 4000, 2))
    store.upsert(PRICES, make_prices_df(spark, 3.0, 0, 4000, 3))
    expected = dict.fromkeys(range(3000), 0.0)
    for step in (2, 3):
        expected |= dict.fromkeys(range(0, 4000, step), float(step))
    assert not has_shuffle(store[PRICES], capsys)
    assert sorted(store[PRICES].select("nav_id", "nav_value").collect()) == sorted(
        expected.items()
    )

    store.upsert(
        PRICES, make_prices_df(spark, 4.0, 1).union(make_prices_df(spark, 4.0, 1))
    )
    assert store[PRICES].where("nav_id = 0").select("nav_value").collect() == [(4.0,)]


def test_inject_errors_shuffles_only_affected_prices(
    spark, tmp_path, few_broadcasts, capsys
):
    entry = {
        "plan_idx": 0,
        "fund_id": 1,
        "price_date": day(5),
        "kind": "jump",
        "magnitude": 0.1,
    }
    inputs = write_tables(
        tmp_path, error_plan=[entry], **make_multi_fund_tables(2, days=30)
    )
    updated_df = jobs.inject_errors(
        spark, UpsertExplainingStore(spark, tmp_path / "store", inputs)
    )
    assert updated_df.select("nav_id", "daily_return").collect() == [(1005, 0.1)]
    assert "LeftSemi, BuildRight" in capsys.readouterr().out


def test_audit_prompts_filters_funds_before_shuffle(
    spark, awkward, few_broadcasts, capsys
):
    class WriteExplainingStore(Store):
        def write_files(self, df, path: str) -> None:
            df.explain()
            super().write_files(df, path)

    assert not jobs.audit_prompts(
        spark, WriteExplainingStore.scratch(spark, awkward)
    ).isEmpty()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
