"""Jobs that report on the saved selection runs."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.plans import stages
from creditloom.policy import DEFAULT_POLICY, Policy
from creditloom.reports import dashboard, review
from creditloom.reports.tail_loss import estimate_tail_losses
from creditloom.reports.totals import RUN_KEYS, audit_limits
from creditloom.sources.inputs import read_input
from creditloom.sources.warehouse import Warehouse


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh the executive dashboard's datasets and return each run's headline metrics."""
    decisions = _read_decisions(spark, data_dir)
    return stages.store_dashboard(Warehouse(spark, output), decisions, policy, RUN_KEYS)


def portfolio_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each run's loan counts, capital, profit, adjusted risk and MSME share."""
    return dashboard.summary(_read_decisions(spark, data_dir), policy)


def capital_allocation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Split each run's budget into deployed capital and unused buffer."""
    return dashboard.allocation(_read_decisions(spark, data_dir), policy)


def risk_profit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk vs. profit scatter plot points for approved and rejected loans."""
    return dashboard.scatter_points(_read_decisions(spark, data_dir))


def risk_profit_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the risk vs. profit points into a 2D histogram that can be plotted at any data volume."""
    return dashboard.scatter_density(_read_decisions(spark, data_dir))


def approved_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the approved loans for display, using Indian digit grouping for rupee amounts."""
    return dashboard.ledger(_read_decisions(spark, data_dir))


def constraint_audit(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Audit each run against the budget, the risk ceiling and the MSME floor."""
    return audit_limits(_read_decisions(spark, data_dir), policy)


def best_rejected_loans(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each run's 20 most profitable rejected loans for review."""
    return review.get_top_rejected_loans(_read_decisions(spark, data_dir), policy)


def guarantee_impact(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the effect of the MSME guarantee on each run's risk and profit."""
    return review.compute_guarantee_effect(_read_decisions(spark, data_dir), policy)


def portfolio_mix(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate capital, risk and profit by run and loan purpose to show concentration."""
    return review.compute_purpose_mix(_read_decisions(spark, data_dir), policy)


def decision_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each run's expected defaults and profit with actual outcomes."""
    booked_loans = read_input(spark, data_dir, "booked_loans")
    return review.backtest(_read_decisions(spark, data_dir), booked_loans, policy)


def decision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans whose decision changed since the previous run that evaluated them."""
    return review.find_flipped_decisions(_read_decisions(spark, data_dir))


def pd_stress_test(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Stress test each run with higher default probabilities and flag risk ceiling breaches."""
    return review.run_stress_test(_read_decisions(spark, data_dir), policy)


def tail_loss_estimates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate each run's portfolio tail losses under correlated defaults."""
    return estimate_tail_losses(_read_decisions(spark, data_dir), policy)


def _read_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "past_decisions")
