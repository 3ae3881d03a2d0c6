"""Loading unvalidated rows into a strict store, dropping and counting constraint violations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewarden.operators.keyed import union_all
from pricewarden.sources.constraints import RULE_NAMES, ConstraintViolation
from pricewarden.sources.schemas import CORE_TABLES, TABLE_SPECS, conform_to_schema
from pricewarden.sources.store import Store
from pricewarden.sources.tables import Source, create_literal_df, read_table

log = logging.getLogger(__name__)

_COUNT_FIELDS_DDL = ", ".join(
    f"{name} bigint" for name in ("offered_rows", *RULE_NAMES)
)
_ATTEMPTS_SCHEMA = (
    f"attempt int, {_COUNT_FIELDS_DDL}, published boolean, stored_rows bigint"
)


def create_strict_store(spark: SparkSession, source: Source) -> DataFrame:
    """Enable constraint enforcement and append the valid input funds, prices and anomalies.

    Returns the write attempts from ``append_valid_rows`` for each ``table_name``.
    """
    store = Store.of(spark, source)
    store.set_strict()
    for table in CORE_TABLES:
        store.create(table)

    def load_table(table: str) -> DataFrame:
        input_df = read_table(spark, store.inputs, table)
        return append_valid_rows(store, table, input_df).select(
            lit(table).alias("table_name"), "*"
        )

    return union_all(map(load_table, CORE_TABLES))


def append_valid_rows(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Append rows, retrying with only the valid ones on a constraint violation.

    Returns one row per ``attempt`` with its input row count, the violation count for each rule,
    whether it was ``published``, and the table's ``stored_rows`` afterwards.
    """
    attempts = []

    def record_attempt(row_count: int, violations: dict[str, int]) -> None:
        violation_counts = (violations.get(rule, 0) for rule in RULE_NAMES)
        attempts.append(
            (
                len(attempts) + 1,
                row_count,
                *violation_counts,
                not violations,
                store[table].count(),
            )
        )

    try:
        appended = store.append(table, df)
    except ConstraintViolation as exc:
        log.warning("%s", exc)
        record_attempt(exc.offered_rows, exc.broken)
        valid_df = store.offer(
            table, conform_to_schema(df, TABLE_SPECS[table].schema)
        ).valid_rows()
        appended = store.append(table, valid_df)
    record_attempt(appended.count(), {})
    return create_literal_df(store.spark, attempts, _ATTEMPTS_SCHEMA)
