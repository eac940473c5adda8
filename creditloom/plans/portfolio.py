"""Jobs for candidate loan preparation and portfolio selection."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from creditloom.functions.literals import create_literal_df
from creditloom.functions.measures import total
from creditloom.functions.pricing import is_eligible
from creditloom.operators.bounded import collect_at_most
from creditloom.operators.sampling import any_sample, hash_sample
from creditloom.plans import stages
from creditloom.plans.common import read_candidates
from creditloom.policy import DEFAULT_POLICY, Policy
from creditloom.reports.totals import (
    is_approved,
    compute_portfolio_totals,
    within_limits,
)
from creditloom.selection.candidates import (
    select_greedy_by_yield,
    with_approval_flag,
    assess_msme_feasibility,
    with_pricing_columns,
)
from creditloom.selection.outcomes import recheck
from creditloom.selection.problems import pose, pose_each
from creditloom.selection.relaxation import solve_lp_relaxation, compute_surplus
from creditloom.selection.whole_loans import select_loans
from creditloom.sources.inputs import read_input
from creditloom.sources.scratch import cached
from creditloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

APPLICANT_BATCH_SIZE = 15_000
PREVIEW_SAMPLE_SIZE = 5_000
MAX_SCENARIOS = 1_000


def priced_candidates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Add the MSME flag, adjusted default probability and profit to each candidate."""
    return with_pricing_columns(read_candidates(spark, data_dir), policy)


def candidate_hash_sample(
    spark: SparkSession, data_dir: str, size: int = APPLICANT_BATCH_SIZE
) -> DataFrame:
    """Return one applicant batch as a deterministic hash sample of the candidates."""
    loan_count = read_input(spark, data_dir, "loan_scores").count()
    return hash_sample(read_candidates(spark, data_dir), "loan_id", size, loan_count)


def candidate_batch(
    spark: SparkSession, data_dir: str, size: int = PREVIEW_SAMPLE_SIZE
) -> DataFrame:
    """Return an arbitrary sample of candidates as an inexpensive preview."""
    loan_count = read_input(spark, data_dir, "loan_scores").count()
    return any_sample(read_candidates(spark, data_dir), "loan_id", size, loan_count)


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidates that were approved in any previous run."""
    approved = read_input(spark, data_dir, "past_decisions").filter(is_approved())
    return with_approval_flag(read_candidates(spark, data_dir), approved)


def check_msme_feasibility(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Check whether the candidates include enough MSME capital, and suggest a floor."""
    return assess_msme_feasibility(read_candidates(spark, data_dir), policy)


def yield_ranked_baseline(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Select a greedy baseline by profit per rupee, ignoring all constraints except the budget."""
    return select_greedy_by_yield(read_candidates(spark, data_dir), policy)


def select_portfolio(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Select the most profitable portfolio from all candidates, and store every decision."""
    candidates = read_candidates(spark, data_dir)
    return stages.store_selection(Warehouse(spark, output), candidates, policy)


def select_whole_book(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Select a portfolio with a budget of 20% of eligible demand, and store every decision."""
    with cached(read_candidates(spark, data_dir)) as candidates:
        (demand,) = candidates.agg(total("loan_amnt", where=is_eligible())).first()
        policy = replace(policy, budget=demand / 5)
        decisions = stages.store_selection(Warehouse(spark, output), candidates, policy)
    return decisions.select("loan_id", lit(policy.budget).alias("budget"), "approved")


def policy_scenario_sweep(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select and compare portfolios for all policy scenarios, sharing passes over the data."""
    scenarios = read_input(spark, data_dir, "policy_scenarios")
    policies = {
        s.scenario_id: Policy(
            s.capital_limit, s.max_avg_pd, s.min_msme_frac, s.retained_risk
        )
        for s in collect_at_most(scenarios, MAX_SCENARIOS, "policy scenarios")
    }
    table = Warehouse(spark, output).table("scenario_approvals")
    with cached(read_candidates(spark, data_dir)) as candidates:
        candidate_count = candidates.count()
        selection = select_loans(pose_each(candidates, policies))
        approvals = selection.decisions.filter(is_approved())
        draft = table.draft(approvals.withColumnRenamed("problem", "scenario_id"))
    staged_approvals = table.read(draft).withColumnRenamed("scenario_id", "problem")
    outcomes = recheck(staged_approvals, selection.bounds)
    table.publish(draft)
    metric_columns = (
        "approved_loans",
        "deployed",
        "profit",
        "weighted_risk",
        "msme_share",
    )
    return scenarios.join(
        outcomes, col("scenario_id") == col("problem"), "left"
    ).select(
        "scenario_id",
        "scenario_name",
        lit(candidate_count).cast("bigint").alias("evaluated"),
        *(zeroifnull(name).alias(name) for name in metric_columns),
    )


def reselect_past_runs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rerun selection for each saved run, store its outcome and return old and new decisions."""
    warehouse = Warehouse(spark, output)
    table = warehouse.table("reselected_decisions")
    past_decisions = read_input(spark, data_dir, "past_decisions")
    past_decisions = past_decisions.withColumnRenamed("approved", "was_approved")
    selection = select_loans(pose(past_decisions, policy, per="run_id"))
    draft = table.draft(selection.decisions.drop("problem", "policy"))
    outcomes = recheck(pose(table.read(draft), policy, per="run_id"), selection.bounds)
    outcomes_table = warehouse.table("reselected_outcomes")
    outcomes_table.replace(outcomes.withColumnRenamed("problem", "run_id"))
    log.info("each run's status, profit and gap are in %s", outcomes_table.path)
    return table.read(table.publish(draft)).select(
        "run_id", "loan_id", "was_approved", "approved"
    )


def selection_gap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute each saved run's optimality gap against the LP relaxation's upper bound on profit."""
    past_decisions = read_input(spark, data_dir, "past_decisions")
    bounds = solve_lp_relaxation(
        pose(past_decisions, policy, per="run_id"), tolerance=5e-5
    )
    upper_bound = zeroifnull("upper_bound")
    return (
        compute_portfolio_totals(past_decisions, policy)
        .join(bounds, col("run_id") == col("problem"), "left")
        .select(
            "run_id",
            when(within_limits(policy), "Feasible")
            .otherwise("Infeasible")
            .alias("status"),
            "profit",
            upper_bound.alias("upper_bound"),
            (upper_bound - col("profit")).alias("gap"),
        )
    )


def constraint_prices(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute shadow prices: the marginal profit from relaxing each constraint by one rupee."""
    with cached(read_candidates(spark, data_dir)) as candidates:
        problem_df = pose(candidates, policy)
        lp_solution = solve_lp_relaxation(problem_df, tolerance=5e-6).first()
        shadow_prices = lp_solution.prices if lp_solution else [0.0] * 3
        upper_bound = shadow_prices[0] * policy.budget + compute_surplus(
            problem_df, shadow_prices
        )
    schema = (
        "budget_price double, risk_price double, msme_price double, upper_bound double"
    )
    return create_literal_df(spark, [(*shadow_prices, upper_bound)], schema)


def risk_return_frontier(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the LP relaxation's maximum profit at each risk ceiling from 1% to 20%."""
    policies = {pct: replace(policy, risk_ceiling=pct / 100) for pct in range(1, 21)}
    with cached(read_candidates(spark, data_dir)) as candidates:
        lp_solutions = solve_lp_relaxation(
            pose_each(candidates, policies), tolerance=5e-4
        )
        profits = dict(lp_solutions.select("problem", "value").collect())
    frontier = [(pct, profits.get(pct, 0.0)) for pct in policies]
    return create_literal_df(spark, frontier, "ceiling_pct int, max_profit double")
