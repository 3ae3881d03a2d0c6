"""Annual market assumptions by ``asset_class`` and ``market_regime``; null if either is unknown."""

from collections.abc import Mapping

from pyspark.sql import Column

from pricewarden.functions.text import map_lookup
from pricewarden.policy import ASSET_ASSUMPTIONS, REGIME_FACTORS


def assumed_drift() -> Column:
    return _regime_adjusted("drift")


def assumed_volatility() -> Column:
    return _regime_adjusted("volatility")


def _regime_adjusted(parameter: str) -> Column:
    base_value = _lookup_parameter("asset_class", ASSET_ASSUMPTIONS, parameter)
    return base_value * _lookup_parameter("market_regime", REGIME_FACTORS, parameter)


def _lookup_parameter(
    key_column: str, table: Mapping[str, tuple], parameter: str
) -> Column:
    return map_lookup(
        key_column, {key: getattr(row, parameter) for key, row in table.items()}
    )
