"""Analysis of saved runs: portfolio composition, sensitivity and backtesting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, explode, expr

from creditloom.functions.literals import typed_literal
from creditloom.functions.measures import safe_ratio, total
from creditloom.functions.pricing import (
    adjusted_pd,
    is_eligible,
    is_msme,
    expected_interest,
    retained_exposure,
)
from creditloom.operators.dedupe import top_n_per_key
from creditloom.operators.lookup import lookup_join
from creditloom.operators.ordered import order_rows
from creditloom.policy import Policy
from creditloom.reports.totals import is_approved, compute_portfolio_totals


def get_top_rejected_loans(
    decisions: DataFrame, policy: Policy, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` most profitable eligible loans rejected in each run."""
    risk = adjusted_pd(policy)
    rejected = decisions.filter(~is_approved() & is_eligible()).withColumns(
        {"adjusted_pd": risk, "profit": expected_interest(risk)}
    )
    top_rejected = top_n_per_key(
        rejected, ["run_id"], [desc("profit"), "loan_id"], top_n, "place"
    )
    return top_rejected.select(
        "run_id", "place", "loan_id", "loan_amnt", "adjusted_pd", "profit"
    )


def compute_guarantee_effect(decisions: DataFrame, policy: Policy) -> DataFrame:
    """Compute each run's guaranteed loss and its risk and profit with and without the guarantee."""
    approved = is_approved()
    amount = col("loan_amnt")
    is_guaranteed = approved & is_msme(policy)
    raw_pd = col("prob_default")
    net_pd = adjusted_pd(policy)
    deployed = total(amount, where=approved)
    return decisions.groupBy("run_id").agg(
        count_if(is_guaranteed).alias("msme_loans"),
        total(amount, where=is_guaranteed).alias("msme_capital"),
        total((1 - policy.retained_risk) * raw_pd * amount, where=is_guaranteed).alias(
            "guaranteed_loss"
        ),
        safe_ratio(total(net_pd * amount, where=approved), deployed).alias("risk_with"),
        safe_ratio(total(raw_pd * amount, where=approved), deployed).alias(
            "risk_without"
        ),
        total(expected_interest(net_pd), where=approved).alias("profit_with"),
        total(expected_interest(raw_pd), where=approved).alias("profit_without"),
    )


def compute_purpose_mix(decisions: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate approvals, capital, risk and profit by run and loan purpose."""
    run_capital = F.sum("deployed").over(Window.partitionBy("run_id"))
    return compute_portfolio_totals(decisions, policy, ["run_id", "purpose"]).select(
        "run_id",
        "purpose",
        "evaluated",
        "approved_loans",
        "deployed",
        safe_ratio("deployed", run_capital).alias("capital_share"),
        "weighted_risk",
        "profit",
    )


def backtest(decisions: DataFrame, features: DataFrame, policy: Policy) -> DataFrame:
    """Compare expected and actual defaults and profit for each run's approved and rejected loans.

    The sums include only loans with an outcome in ``features``.
    """
    outcomes = features.select("loan_id", "is_default")
    with_outcomes = lookup_join(
        decisions,
        outcomes,
        ["loan_id"],
        table_rows=outcomes.count(),
        spread_by="run_id",
    )
    is_default = col("is_default")
    has_outcome = is_default.isNotNull()
    return with_outcomes.groupBy("run_id", "approved").agg(
        count("*").alias("loans"),
        count(is_default).alias("matched_loans"),
        total("prob_default", where=has_outcome).alias("expected_defaults"),
        total(is_default).alias("actual_defaults"),
        total(col("loan_amnt") * is_default).alias("defaulted_capital"),
        total(expected_interest(adjusted_pd(policy)), where=has_outcome).alias(
            "expected_profit"
        ),
        total(expected_interest(retained_exposure(is_default, policy))).alias(
            "actual_profit"
        ),
    )


def find_flipped_decisions(decisions: DataFrame) -> DataFrame:
    """Return decisions that differ from the previous decision on the same loan, in run order."""
    history = decisions.select("loan_id", "run_id", "approved", "prob_default")
    return (
        order_rows(history, ["run_id"], ["loan_id"])
        .with_previous("run_id", "approved", "prob_default")
        .rows()
        .filter("approved != previous.approved")
        .selectExpr(
            "loan_id",
            "run_id",
            "previous.run_id AS previous_run_id",
            "approved",
            "prob_default",
            "previous.prob_default AS previous_prob_default",
        )
    )


def run_stress_test(
    decisions: DataFrame,
    policy: Policy,
    stress_pcts: Sequence[int] = (100, 125, 150, 200, 300),
) -> DataFrame:
    """Compute risk and profit per run with default probabilities scaled to each percentage."""
    scenarios = decisions.withColumn(
        "stress_pct", explode(typed_literal(stress_pcts, "array<int>"))
    )
    stressed_pd = expr("least(1, prob_default * stress_pct / 100)")
    stressed = scenarios.withColumn("prob_default", stressed_pd)
    return compute_portfolio_totals(stressed, policy, ["run_id", "stress_pct"]).select(
        "run_id",
        "stress_pct",
        "capital_at_risk",
        "weighted_risk",
        "profit",
        (col("weighted_risk") - policy.risk_ceiling > 1e-12).alias("over_ceiling"),
    )
