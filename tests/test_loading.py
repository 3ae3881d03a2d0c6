import math
from datetime import datetime

from pricewarden import Store, jobs
from pricewarden.plans.duckdb_sql import LATEST_MESSAGES_CTE
from pricewarden.sources.schemas import (
    FUNDS,
    REJECTED_FUNDS,
)
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_load_funds_is_idempotent_and_preserves_existing_funds(spark, awkward, store):
    appended = index_by_key(jobs.load_funds(spark, store), "fund_id")
    rejected = collect_rows(store[REJECTED_FUNDS])
    assert jobs.load_funds(spark, store).isEmpty()
    assert_same_rows(store[REJECTED_FUNDS], rejected)

    funds = index_by_key(store[FUNDS], "fund_id")
    input_rows = read_table_rows(awkward, FUNDS)
    assert_same_rows([funds.pop(row["fund_id"]) for row in input_rows], input_rows)
    assert set(funds) == set(appended)


def test_rejected_fund_record_lists_all_rejection_reasons(spark, tmp_path):
    record = {
        "record_id": 1,
        "fund_name": "é" * 101,
        "asset_class": "Bond",
        "breach_threshold": math.inf,
        "initial_nav": 1.0,
        "received_at": datetime(2025, 1, 1),
    }
    store = Store(
        spark, str(tmp_path / "store"), write_tables(tmp_path, fund_feed=[record] * 2)
    )
    assert jobs.load_funds(spark, store).isEmpty()
    assert store[REJECTED_FUNDS].select("reasons", "copies").collect() == [
        (["fund_name_too_long", "no_fund_type", "no_breach_threshold"], 2)
    ]
