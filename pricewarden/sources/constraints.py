"""Unique, not-null and foreign key constraints that a strict store enforces on every write.

Incoming rows are aggregated by key before any join, so a heavily skewed fund becomes a single row.
Stored rows are filtered to the incoming key range, so the scan can skip files outside that range.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnull, lit

from pricewarden.operators.keyed import detached, union_all
from pricewarden.sources.schemas import (
    FINDINGS,
    FUND_DAY_KEY,
    FUNDS,
    PRICES,
    TABLE_SPECS,
)
from pricewarden.sources.tables import TableProvider

RULE_NAMES = (
    NULL := "null_rows",
    REPEATED_ID := "repeated_id_rows",
    REPEATED_DAY := "repeated_day_rows",
    ORPHAN_FUND := "orphan_fund_rows",
    ORPHAN_PRICE := "orphan_price_rows",
)
# Only an overwrite can violate this rule: it counts child table rows that would lose their parent.
ORPHANED_ROWS = "stranded_rows"


class TableConstraints(NamedTuple):
    """A table's not-null columns, unique keys and foreign keys, in addition to its primary key."""

    required: list[str]
    unique: Mapping[str, list[str]] = {}
    references: Mapping[str, str] = {}


TABLE_CONSTRAINTS = {
    FUNDS: TableConstraints(
        ["fund_name", "fund_type", "asset_class", "breach_threshold", "initial_nav"]
    ),
    PRICES: TableConstraints(
        ["price_date", "nav_value"], {REPEATED_DAY: FUND_DAY_KEY}, {ORPHAN_FUND: FUNDS}
    ),
    FINDINGS: TableConstraints(
        ["price_date"], references={ORPHAN_FUND: FUNDS, ORPHAN_PRICE: PRICES}
    ),
}


class ConstraintViolation(ValueError):
    """Raised when a write is rejected. ``broken`` maps each violated rule to its row count."""

    def __init__(
        self, table: str, incoming_count: int, violation_counts: Mapping[str, int]
    ):
        summary = ", ".join(
            f"{rule}: {count}" for rule, count in violation_counts.items()
        )
        super().__init__(f"refused {incoming_count} rows for {table} ({summary})")
        self.table = table
        self.offered_rows = incoming_count
        self.broken = dict(violation_counts)


class PendingWrite:
    """Incoming rows to validate before they are written to one of ``tables``.

    ``kept`` holds the existing rows that the write retains, or None for a full overwrite.
    """

    def __init__(
        self,
        tables: TableProvider,
        table_name: str,
        rows: DataFrame,
        kept: DataFrame | None,
    ):
        self._tables = tables
        self._name = table_name
        self._rows = rows
        self._kept = kept
        self._rules = TABLE_CONSTRAINTS[table_name]
        self._unique = {REPEATED_ID: TABLE_SPECS[table_name].key, **self._rules.unique}
        keys = [
            *self._unique.values(),
            *(TABLE_SPECS[t].key for t in self._rules.references.values()),
        ]
        range_exprs = (
            array(F.min(column), F.max(column)).cast("array<string>").alias(column)
            for column in {column for key in keys for column in key}
        )
        count_exprs = F.count("*").alias("rows"), count_if(self._lacks_value()).alias(
            NULL
        )
        self._profile = rows.agg(*count_exprs, *range_exprs).first()

    def check(self) -> None:
        """Raise ``ConstraintViolation`` if any rule is violated. A row may violate several."""
        violations = [
            *self._offenders(),
            *(self._stranded() if self._kept is None else ()),
        ]
        labelled_dfs = (
            keys_df.select(lit(rule).alias("rule"), "count")
            for rule, keys_df in violations
        )
        counts = dict(union_all(labelled_dfs).groupBy("rule").sum().collect())
        counts[NULL] = self._profile[NULL]
        if violation_counts := {
            rule: counts[rule]
            for rule in (*RULE_NAMES, ORPHANED_ROWS)
            if counts.get(rule)
        }:
            raise ConstraintViolation(
                self._name, self._profile["rows"], violation_counts
            )

    def valid_rows(self) -> DataFrame:
        """Return the rows that pass every rule. All rows with a duplicate key are excluded."""
        valid_df = self._rows.where(~self._lacks_value())
        for _, keys_df in self._offenders():
            valid_df = valid_df.join(
                detached(keys_df), keys_df.columns[:-1], "left_anti"
            )
        return valid_df.select(self._rows.columns)

    def _lacks_value(self) -> Column:
        return reduce(
            or_, map(isnull, TABLE_SPECS[self._name].key + self._rules.required)
        )

    def _offenders(self) -> Iterator[tuple[str, DataFrame]]:
        """Yield each rule with its violating keys and the ``count`` of incoming rows per key."""
        for rule, key in self._unique.items():
            keys_df = self._rows.select(*key, lit(1).alias("offered"))
            if self._kept is not None:
                keys_df = union_all([keys_df, self._in_range(self._kept, key)])
            count_exprs = F.sum("offered").alias("count"), F.count("*").alias("holders")
            key_counts = keys_df.dropna(subset=key).groupBy(key).agg(*count_exprs)
            yield rule, key_counts.where("count > 0 AND holders > 1").drop("holders")
        for rule, parent_table in self._rules.references.items():
            key = TABLE_SPECS[parent_table].key
            parent_keys = self._in_range(self._tables[parent_table], key)
            yield rule, _count_by_key(self._rows, key).join(
                parent_keys, key, "left_anti"
            )

    def _stranded(self) -> Iterator[tuple[str, DataFrame]]:
        key = TABLE_SPECS[self._name].key
        for child_table, constraints in TABLE_CONSTRAINTS.items():
            if self._name in constraints.references.values():
                deleted_df = self._tables[self._name].join(self._rows, key, "left_anti")
                yield ORPHANED_ROWS, _count_by_key(self._tables[child_table], key).join(
                    deleted_df, key, "left_semi"
                )

    def _in_range(self, stored_df: DataFrame, key: list[str]) -> DataFrame:
        for column in key:
            data_type = stored_df.schema[column].dataType
            bounds = (lit(bound).cast(data_type) for bound in self._profile[column])
            stored_df = stored_df.where(col(column).between(*bounds))
        return stored_df.select(key)


def _count_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.dropna(subset=key).groupBy(key).count()
