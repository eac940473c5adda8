"""Make final approval decisions on candidates in daily batches as they arrive."""

import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from creditloom.policy import Policy
from creditloom.reports.totals import compute_portfolio_totals
from creditloom.schemas import CANDIDATE_COLUMNS, CANDIDATE_SCHEMA
from creditloom.selection.outcomes import LimitsBrokenError, keeps_limits
from creditloom.selection.problems import pose
from creditloom.selection.whole_loans import select_loans
from creditloom.sources.scratch import new_scratch_path
from creditloom.sources.warehouse import Table, Warehouse
from creditloom.streaming.running import run_until_caught_up

log = logging.getLogger(__name__)

APPROVALS_TABLE = "streamed_decisions"

_STREAMED_DECISION_SCHEMA = (
    f"{CANDIDATE_SCHEMA}, approved int, arrived_on date, batch_no bigint"
)


@dataclass(frozen=True)
class RunningTotals:
    """Cumulative totals over all decisions, committed together with each batch's rows."""

    evaluated: int = 0
    deployed: float = 0.0
    capital_at_risk: float = 0.0
    msme_capital: float = 0.0
    profit: float = 0.0


def approve_on_arrival(
    arrivals: DataFrame,
    candidates: DataFrame,
    expected_candidates: int,
    policy: Policy,
    warehouse: Warehouse,
) -> DataFrame:
    """Approve or reject the candidates referenced by a stream of (``loan_id``, ``arrived_at``).

    Each loan is evaluated once, on its first arrival date. Each day's loans are optimized as one
    batch with no lookahead, so decisions depend on the data and not on its physical layout.

    First-come, first-served approval would spend the budget on average loans. Instead, the budget
    is released in proportion to the share of ``expected_candidates`` seen, and each batch gets the
    best selection that fits the released, unspent budget. Headroom under the risk ceiling and above
    the MSME floor carries over, so the portfolio satisfies all three limits after every batch,
    regardless of future arrivals.
    """
    table = warehouse.table(APPROVALS_TABLE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        first_arrivals = batch_df.groupBy("loan_id").agg(
            F.min(to_date("arrived_at")).alias("arrived_on")
        )
        # Excluding loans that already have a decision also makes micro-batch retries idempotent.
        pending_df = first_arrivals.join(
            table.read_or_empty(_STREAMED_DECISION_SCHEMA), "loan_id", "left_anti"
        )
        pending_df = pending_df.join(candidates, "loan_id")
        scratch_path = new_scratch_path(warehouse.spark, "arrivals")
        pending_df.write.partitionBy("arrived_on").parquet(scratch_path)
        partitioned_df = warehouse.spark.read.schema(pending_df.schema).parquet(
            scratch_path
        )
        for (day,) in sorted(partitioned_df.select("arrived_on").distinct().collect()):
            daily_df = partitioned_df.filter(col("arrived_on") == day)
            _decide_batch(table, daily_df, expected_candidates, policy)

    run_until_caught_up(
        arrivals.writeStream.foreachBatch(process_batch), warehouse, APPROVALS_TABLE
    )
    return table.read_or_empty(_STREAMED_DECISION_SCHEMA)


def _decide_batch(
    table: Table, batch_df: DataFrame, expected_candidates: int, policy: Policy
) -> None:
    """Stage the batch's decisions and commit them if the staged rows satisfy the policy limits."""
    version = table.current()
    previous_totals = (
        RunningTotals(**version.notes["position"]) if version else RunningTotals()
    )
    batch_no = version.notes["batch_no"] + 1 if version else 0
    num_seen = previous_totals.evaluated + batch_df.count()
    released_budget = policy.budget * min(1.0, num_seen / max(expected_candidates, 1))
    selection = select_loans(
        pose(
            batch_df,
            replace(
                policy, budget=max(released_budget - previous_totals.deployed, 0.0)
            ),
        ),
        risk_room=max(
            policy.risk_ceiling * previous_totals.deployed
            - previous_totals.capital_at_risk,
            0.0,
        ),
        msme_room=max(
            previous_totals.msme_capital - policy.msme_floor * previous_totals.deployed,
            0.0,
        ),
    )
    decisions = selection.decisions.select(*CANDIDATE_COLUMNS, "approved", "arrived_on")
    draft = table.draft_patch(
        decisions.withColumn("batch_no", lit(batch_no).cast("bigint"))
    )
    *totals, is_within_limits = (
        compute_portfolio_totals(table.newest_rows(draft), policy, by=())
        .select(
            [
                (col(name) + previous).alias(name)
                for name, previous in asdict(previous_totals).items()
            ]
        )
        .select("*", keeps_limits(policy))
        .first()
    )
    updated_totals = RunningTotals(*totals)
    if not is_within_limits:
        raise LimitsBrokenError(
            f"batch {batch_no} would break a limit: {updated_totals}"
        )
    table.publish(draft, batch_no=batch_no, position=asdict(updated_totals))
    log.info("after batch %d: %s", batch_no, updated_totals)
