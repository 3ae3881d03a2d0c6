"""The materiality rule, the risk score and the escalation rule.

The expressions read the columns that prices and findings share, such as ``daily_return`` and
``breach_threshold``.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from pricewarden import policy
from pricewarden.functions.numeric import (
    ColumnOrName,
    clip_lower,
    clip_upper,
    finite_or_null,
    null_to_false,
    round_like_numpy,
)


def abs_daily_return() -> Column:
    """Return the absolute daily return, or null if it is not finite."""
    return F.abs(finite_or_null("daily_return"))


def is_breach(threshold: ColumnOrName = "breach_threshold") -> Column:
    """Return true if the absolute return exceeds the threshold; false if either is missing."""
    return null_to_false(abs_daily_return() > finite_or_null(threshold))


def breach_magnitude() -> Column:
    """Return the amount by which the absolute return exceeds the threshold, floored at 0."""
    return clip_lower(abs_daily_return() - finite_or_null("breach_threshold"), 0.0)


def exceeds_z_limit(z_score: ColumnOrName = "z_score") -> Column:
    return null_to_false(F.abs(z_score) > policy.Z_THRESHOLD)


def risk_score_components() -> dict[str, Column]:
    """Return the four components of the risk score, where 1 is the highest risk."""
    full_breach = policy.FULL_BREACH_MULTIPLE * finite_or_null("breach_threshold")
    return {
        "isolation": finite_or_null("isolation_score"),
        "lof": finite_or_null("lof_score"),
        "z": clip_upper(F.abs(finite_or_null("z_score")) / policy.Z_THRESHOLD, 1.0),
        "breach": clip_upper(try_divide(abs_daily_return(), full_breach), 1.0),
    }


def risk_score() -> Column:
    """Return the weighted sum of the components, from 0 to 100; null if any component is null."""
    weighted_terms = (
        policy.RISK_WEIGHTS[name] * term
        for name, term in risk_score_components().items()
    )
    return round_like_numpy(reduce(add, weighted_terms), 2)


def is_escalated(score: ColumnOrName = "risk_score") -> Column:
    """Return true for a breach with a high risk score. Nullable, to allow predicate pushdown."""
    return col("is_breach") & (finite_or_null(score) >= policy.ESCALATION_THRESHOLD)


def needs_rationale() -> Column:
    """Return true for an escalated finding with no rationale. An empty string counts as present."""
    return is_escalated() & col("llm_rationale").isNull()
