"""Loading fund feed records into the fund master."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, size

from pricewarden.functions.constraints import constraint_violations
from pricewarden.functions.text import true_condition_names
from pricewarden.operators.defaults import with_defaults
from pricewarden.operators.keyed import last_per_key
from pricewarden.operators.ordering import with_global_row_number
from pricewarden.session import run_concurrently
from pricewarden.sources.schemas import (
    FUND_ATTRIBUTES,
    FUND_FEED,
    FUNDS,
    REJECTED_FUNDS,
)
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source


def load_funds(spark: SparkSession, source: Source) -> DataFrame:
    """Append the latest valid record for each fund name not already in the fund master.

    Records that violate a constraint are written to ``rejected_funds`` with their reasons. Returns
    the appended funds with their source ``record_id``. The load is idempotent.
    """
    store = Store.of(spark, source)
    records = store[FUND_FEED].withColumn(
        "reasons", true_condition_names(constraint_violations(FUND_FEED))
    )
    is_valid = size("reasons") == 0

    rejected = (
        records.where(~is_valid)
        .groupBy(records.columns)
        .agg(count("*").alias("copies"))
    )
    _, appended = run_concurrently(
        spark,
        lambda: store.append_new(REJECTED_FUNDS, rejected),
        lambda: _append_funds(store, records.where(is_valid)),
    )
    return appended


def _append_funds(store: Store, records: DataFrame) -> DataFrame:
    latest_records = last_per_key(records, ["fund_name"], ["received_at", "record_id"])
    new_funds = latest_records.select("record_id", *FUND_ATTRIBUTES).join(
        store[FUNDS], "fund_name", "left_anti"
    )
    funds_with_ids = with_global_row_number(
        new_funds, ["record_id"], "fund_id", store.next_id(FUNDS)
    )
    appended = store.append(FUNDS, with_defaults(funds_with_ids, FUNDS))
    id_mapping = funds_with_ids.select("fund_id", "record_id")
    return id_mapping.join(appended, "fund_id").select(
        "fund_id", "record_id", *FUND_ATTRIBUTES
    )
