import logging
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from pricewarden import Store, jobs
from pricewarden.sources.lookups import read_neighboring_prices
from pricewarden.sources.schemas import (
    PRICES,
)
from tests.one_fund import (
    day,
    make_message,
    make_single_fund_tables,
    make_multi_fund_tables,
)
from tests.support import index_by_key, write_tables
from tests.test_store import pairs


def test_read_neighboring_prices_prunes_month_partitions(spark, tmp_path):
    tables = make_multi_fund_tables(2, days=700)
    for row in tables[PRICES][700:]:
        row["price_date"] += timedelta(6 * (row["nav_id"] % 1000))
    store = Store(spark, tmp_path / "store", write_tables(tmp_path, **tables))
    store.compact(PRICES)

    def read_neighbors(*nav_ids: int):
        changed_df = store[PRICES].where(col("nav_id").isin(*nav_ids))
        df = read_neighboring_prices(store, PRICES, changed_df, 59)
        months = {
            path.split("period=")[1][:7]
            for path in df.inputFiles()
            if "period=" in path
        }
        return {row.nav_id for row in df.collect()}, months

    read_ids, months = read_neighbors(1699)
    assert set(range(1640, 1700)) <= read_ids and months == {
        "2025-09",
        "2025-10",
        "2025-11",
    }
    read_ids, _ = read_neighbors(1100, 1600, 2300)
    required_ids = {
        nav_id + offset for nav_id in (1100, 1600, 2300) for offset in range(-59, 60)
    }
    assert required_ids <= read_ids and len(read_ids) < 1.6 * len(required_ids)


def test_simulate_catch_up_reports_which_run_flagged_each_price(spark, tmp_path):
    plan = {"plan_idx": 1, "fund_id": 1, "price_date": day(90), "kind": "fx_shock"}
    tables = make_single_fund_tables() | {"error_plan": [plan | {"magnitude": 0.05}]}
    folder = write_tables(
        tmp_path,
        nav_feed=[make_message(1, 200, 0.4), make_message(2, 60, 0.1)],
        **tables
    )
    prices = index_by_key(jobs.simulate_catch_up(spark, folder), "nav_id")
    assert [prices[n]["found_in"] for n in (19, 150, 60, 90, 200, 5)] == [
        1,
        1,
        2,
        2,
        2,
        None,
    ]
