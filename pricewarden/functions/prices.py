"""Expressions on price rows: consistency checks and the injected error type."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql.functions import coalesce, lag, lit, try_divide

from pricewarden import policy
from pricewarden.functions.numeric import finite_or_null


def nav_deviation() -> Column:
    """Return the relative difference between the NAV and the row's net assets per share."""
    implied_nav = try_divide(
        finite_or_null("total_net_assets"), finite_or_null("shares_outstanding")
    )
    return try_divide(finite_or_null("nav_value"), implied_nav) - 1


def return_deviation(window: WindowSpec) -> Column:
    """Compute the return since the previous NAV in the window, minus the reported return."""
    nav = finite_or_null("nav_value")
    return try_divide(nav, lag(nav).over(window)) - 1 - finite_or_null("daily_return")


def error_kind() -> Column:
    """Return the type of error injected into the price, or 'none' if there is none."""
    return coalesce("anomaly_type", lit(policy.NO_ERROR_KIND))
