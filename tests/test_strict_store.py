import math
from pathlib import Path

import pytest

from pricewarden import Store, jobs
from pricewarden.sources.constraints import ConstraintViolation
from pricewarden.sources.schemas import CORE_TABLES, FINDINGS, FUNDS, PRICES
from tests.one_fund import day
from tests.support import index_by_key, collect_rows, read_table_rows

PRICE_SCHEMA = "nav_id bigint, fund_id bigint, price_date date, nav_value double"
FINDING_SCHEMA = "anomaly_id bigint, nav_id bigint, fund_id bigint, price_date date"


def capture_violations(store: Store, write_fn, *args) -> dict[str, int]:
    files_before = set(Path(store.root).rglob("*"))
    with pytest.raises(ConstraintViolation) as exc_info:
        write_fn(*args)
    assert set(Path(store.root).rglob("*")) == files_before
    assert all(
        constraint in str(exc_info.value) for constraint in exc_info.value.broken
    )
    return exc_info.value.broken


def test_create_strict_store_excludes_orphan_rows(spark, awkward, store):
    attempts = index_by_key(
        jobs.create_strict_store(spark, store), "table_name", "attempt"
    )
    valid_fund_ids = {row["fund_id"] for row in read_table_rows(awkward, FUNDS)} | {
        None
    }
    valid_nav_ids = {
        row["nav_id"]
        for row in read_table_rows(awkward, PRICES)
        if row["fund_id"] in valid_fund_ids
    }
    valid_findings = [
        row
        for row in read_table_rows(awkward, FINDINGS)
        if row["fund_id"] in valid_fund_ids and row["nav_id"] in valid_nav_ids | {None}
    ]
    assert (
        not attempts[PRICES, 1]["published"] and attempts[PRICES, 1]["stored_rows"] == 0
    )
    row_counts = [len(collect_rows(store[table])) for table in CORE_TABLES]
    assert row_counts == [
        len(valid_fund_ids) - 1,
        len(valid_nav_ids),
        len(valid_findings),
    ]
