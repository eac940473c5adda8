"""Column expressions for valuing a candidate loan from the lender's perspective.

The expressions read a candidate's ``loan_amnt``, ``purpose``, ``expected_interest`` and
``prob_default``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    expm1,
    log1p,
    try_divide,
    when,
)

from creditloom.functions.measures import finite_or_null
from creditloom.policy import Policy

# A single policy for all rows, or a per-row struct column with the same fields as ``Policy``.
PolicyLike = Policy | Column


def is_msme(policy: PolicyLike) -> Column:
    """Return whether the loan is a small-business (MSME) loan. Never null."""
    purposes = policy.msme_purposes
    if isinstance(purposes, Column):
        return array_contains(purposes, col("purpose")).eqNullSafe(True)
    return col("purpose").isin(*purposes).eqNullSafe(True)


def is_eligible() -> Column:
    """Return whether the loan can be approved: its amount is positive and its interest finite."""
    return (col("loan_amnt") > 0) & finite_or_null("expected_interest").isNotNull()


def retained_exposure(exposure: Column, policy: PolicyLike) -> Column:
    """Return the ``exposure`` the lender retains after the small-business guarantee."""
    return exposure * when(is_msme(policy), policy.retained_risk).otherwise(1.0)


def adjusted_pd(policy: PolicyLike) -> Column:
    """Return the probability of default (PD) adjusted for the guarantee."""
    return retained_exposure(col("prob_default"), policy)


def expected_interest(prob_default: Column) -> Column:
    """Return the expected interest at this default probability. Lost principal is not deducted."""
    return col("expected_interest") * (1 - prob_default)


def level_installment(
    principal: Column, annual_rate_pct: Column, term_months: Column
) -> Column:
    """Return the fixed monthly payment that amortizes ``principal`` over ``term_months``."""
    monthly_rate = annual_rate_pct / 1200
    denominator = -expm1(-term_months * log1p(monthly_rate))
    return coalesce(
        try_divide(principal * monthly_rate, denominator),
        try_divide(principal, term_months),
    )
