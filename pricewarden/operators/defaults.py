"""Column defaults applied when rows are inserted into the core tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, localtimestamp

from pricewarden import policy
from pricewarden.sources.schemas import BOOLEAN, TABLE_SPECS, conform_to_schema


def get_column_defaults(table: str) -> dict[str, Column]:
    """Return the table's defaults: the default currency, false for booleans, and the load time."""
    named_defaults = {
        "base_currency": lit(policy.DEFAULT_CURRENCY),
        "created_at": localtimestamp(),
    }
    return {
        field.name: named_defaults.get(field.name, lit(False))
        for field in TABLE_SPECS[table].schema
        if field.name in named_defaults or field.dataType == BOOLEAN
    }


def coalesce_with_defaults(table: str) -> dict[str, Column]:
    """Map each column that has a default to an expression that fills its nulls with that default."""
    return {
        name: coalesce(name, default)
        for name, default in get_column_defaults(table).items()
    }


def with_defaults(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the table's schema, filling missing or null columns with their defaults."""
    return conform_to_schema(df, TABLE_SPECS[table].schema).withColumns(
        coalesce_with_defaults(table)
    )
