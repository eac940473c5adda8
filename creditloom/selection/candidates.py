"""Build and analyze candidates: loans that have both an amount and a score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, try_divide, when

from creditloom.functions.formatting import format_inr
from creditloom.functions.measures import total
from creditloom.functions.pricing import adjusted_pd, is_msme, expected_interest
from creditloom.model.evaluation import join_scores
from creditloom.operators.ordered import order_rows
from creditloom.policy import Policy
from creditloom.schemas import CANDIDATE_COLUMNS
from creditloom.sources.scratch import cached


def build_candidates(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Return ``CANDIDATE_COLUMNS`` for the feature rows that have an amount and a score."""
    return (
        join_scores(features, scores)
        .filter("loan_amnt IS NOT NULL")
        .select(*CANDIDATE_COLUMNS)
    )


def with_pricing_columns(candidates: DataFrame, policy: Policy) -> DataFrame:
    """Add ``is_msme``, the ``adjusted_pd`` after the guarantee and the risk-adjusted ``profit``."""
    risk = adjusted_pd(policy)
    return candidates.withColumns(
        {
            "is_msme": is_msme(policy),
            "adjusted_pd": risk,
            "profit": expected_interest(risk),
        }
    )


def with_approval_flag(candidates: DataFrame, selected_loans: DataFrame) -> DataFrame:
    """Add ``approved``: 1 if ``loan_id`` is in ``selected_loans`` (ignoring duplicates), else 0."""
    approvals = (
        selected_loans.select("loan_id").distinct().withColumn("approved", lit(1))
    )
    return candidates.join(approvals, "loan_id", "left").fillna({"approved": 0})


def assess_msme_feasibility(candidates: DataFrame, policy: Policy) -> DataFrame:
    """Check whether small-business demand can meet the MSME floor with the full budget deployed.

    On a shortfall, ``suggested_floor`` is the highest feasible floor. It is advisory only.
    """
    required = lit(policy.msme_floor * policy.budget)
    available = col("msme_capital")
    feasible_floor = try_divide(available, lit(policy.budget))
    return candidates.agg(
        count("*").alias("candidates"),
        total("loan_amnt").alias("total_capital"),
        total("loan_amnt", where=is_msme(policy)).alias("msme_capital"),
    ).withColumns(
        {
            "required_capital": required,
            "shortfall": available < required,
            "suggested_floor": when(available < required, feasible_floor).otherwise(
                policy.msme_floor
            ),
            "available_text": format_inr(available),
            "required_text": format_inr(required),
        }
    )


def select_greedy_by_yield(candidates: DataFrame, policy: Policy) -> DataFrame:
    """Select loans by descending profit per rupee until the next would exceed the budget.

    Other limits are ignored. A yield histogram prunes loans beyond the budget before sorting. It
    has 16 bins per power of two, so the range of a double limits it to about 34,000 bins.
    """
    profitable = (
        with_pricing_columns(candidates, policy)
        .filter("loan_amnt > 0 AND profit > 0")
        .selectExpr(
            "loan_id",
            "-(profit / loan_amnt) AS rank_key",
            "1 AS loans",
            "loan_amnt AS capital",
            "profit",
            "adjusted_pd * loan_amnt AS at_risk",
            "IF(is_msme, loan_amnt, 0) AS msme",
        )
    )
    yield_bin = expr("floor(16 * log2(greatest(-rank_key, 1e-300)))")
    with cached(profitable) as loans:
        histogram = loans.groupBy(yield_bin).agg(F.sum("capital")).collect()
        running_capital = 0.0
        for lowest_bin, capital in sorted(histogram, reverse=True):
            running_capital += capital
            if running_capital > policy.budget:
                loans = loans.filter(yield_bin >= lowest_bin)
                break
        ranked = order_rows(loans, ["rank_key", "loan_id"])
    return (
        ranked.with_running_totals("loans", "capital", "profit", "at_risk", "msme")
        .rows()
        .filter(col("running_capital") <= policy.budget)
        .selectExpr(
            "running_loans AS place",
            "loan_id",
            "running_capital",
            "running_profit",
            "running_at_risk / running_capital AS running_risk",
            "running_msme / running_capital AS running_msme_share",
        )
    )
