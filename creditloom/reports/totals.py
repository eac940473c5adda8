"""Base aggregates for all portfolio metrics, and checks against the three policy limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    struct,
)

from creditloom.functions.measures import safe_ratio, total
from creditloom.functions.pricing import (
    PolicyLike,
    adjusted_pd,
    is_msme,
    expected_interest,
)

RUN_KEYS = ("run_id",)

# Tolerance in rupees, so a portfolio exactly at a limit passes despite rounding error.
LIMIT_TOLERANCE = 1e-6


def is_approved() -> Column:
    """Return a boolean column that is true for approved loans."""
    return col("approved") == 1


def compute_portfolio_totals(
    decisions: DataFrame, policy: PolicyLike, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Count evaluated loans and aggregate approved loans per group, or overall if ``by`` is empty.

    Uses a single aggregation, so it supports both batch and streaming DataFrames.
    """
    approved = is_approved()
    risk = adjusted_pd(policy)
    amount = col("loan_amnt")
    totals = decisions.groupBy(*by).agg(
        count("*").alias("evaluated"),
        count_if(approved).alias("approved_loans"),
        total(amount, where=approved).alias("deployed"),
        total(expected_interest(risk), where=approved).alias("profit"),
        total(risk * amount, where=approved).alias("capital_at_risk"),
        total(amount, where=approved & is_msme(policy)).alias("msme_capital"),
    )
    return totals.withColumns(
        {
            "weighted_risk": safe_ratio("capital_at_risk", "deployed"),
            "msme_share": safe_ratio("msme_capital", "deployed"),
        }
    )


def within_limits(
    policy: PolicyLike, tolerance: Column | float = LIMIT_TOLERANCE
) -> Column:
    """Check whether a row from ``compute_portfolio_totals`` satisfies all three limits."""
    return (
        least(*(slack for _, _, slack in _build_limit_expressions(policy).values()))
        >= -tolerance
    )


def audit_limits(
    decisions: DataFrame, policy: PolicyLike, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Return ``actual``, ``bound``, ``slack`` and ``satisfied`` for each group and limit."""
    limit_checks = [
        struct(
            lit(name).alias("limit_name"),
            actual.alias("actual"),
            bound.alias("bound"),
            slack.alias("slack"),
            (slack >= -LIMIT_TOLERANCE).alias("satisfied"),
        )
        for name, (actual, bound, slack) in _build_limit_expressions(policy).items()
    ]
    return compute_portfolio_totals(decisions, policy, by).select(
        *by, inline(array(limit_checks))
    )


def _build_limit_expressions(
    policy: PolicyLike,
) -> dict[str, tuple[Column, Column, Column]]:
    """Map each limit to (actual, bound, slack). Risk and MSME bounds scale with ``deployed``."""
    deployed = col("deployed")
    at_risk = col("capital_at_risk")
    msme = col("msme_capital")
    budget = lit(policy.budget)
    ceiling = deployed * policy.risk_ceiling
    floor = deployed * policy.msme_floor
    return {
        "budget": (deployed, budget, budget - deployed),
        "risk": (at_risk, ceiling, ceiling - at_risk),
        "msme": (msme, floor, msme - floor),
    }
