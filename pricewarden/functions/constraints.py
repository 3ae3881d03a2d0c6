"""Checks of input columns against the constraints of their target tables."""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, length, lit

from pricewarden.functions.numeric import finite_or_null
from pricewarden.sources.schemas import COLUMN_CONSTRAINTS, DOUBLE, INPUT_SCHEMAS


def is_missing(table: str, column: str) -> Column:
    """Return true for null, NaN and infinite values. An empty string is not missing."""
    is_double = INPUT_SCHEMAS[table][column].dataType == DOUBLE
    return isnull(finite_or_null(column) if is_double else column)


def is_too_long(table: str, column: str) -> Column:
    max_length = COLUMN_CONSTRAINTS[table][column].max_length
    return lit(False) if max_length is None else length(column) > max_length


def constraint_violations(table: str) -> dict[str, Column]:
    """Return a predicate for each column constraint violation, keyed by violation name."""
    violations = {}
    for column, constraint in COLUMN_CONSTRAINTS[table].items():
        if constraint.required:
            violations[f"no_{column}"] = is_missing(table, column)
        if constraint.max_length is not None:
            violations[f"{column}_too_long"] = is_too_long(table, column)
    return violations
