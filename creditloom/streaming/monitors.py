"""Streaming queries that monitor the update feed and in-progress decisions.

None of them uses a watermark: updates are processed however late they arrive, so state is retained
indefinitely.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from creditloom.features.build import to_features
from creditloom.functions.encoding import default_label
from creditloom.functions.pricing import retained_exposure
from creditloom.model.scorecard import Scorecard, with_scores
from creditloom.operators.lookup import lookup_join
from creditloom.policy import Policy
from creditloom.reports.totals import (
    is_approved,
    compute_portfolio_totals,
    within_limits,
)
from creditloom.selection.candidates import with_pricing_columns
from creditloom.sources.scratch import cached
from creditloom.sources.warehouse import Warehouse
from creditloom.streaming.running import run_until_caught_up

ALERTS_TABLE = "default_alerts"
_ALERT_SCHEMA = "run_id bigint, loan_id string, update_id bigint, default_date date, retained_amount double"


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by ``update_id``, keeping the first delivery.

    Spark's streaming deduplication shuffles all duplicates of a key to one task. Deduplicating
    within each Arrow batch first prevents skew when an update is redelivered many times.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch["update_id"].to_numpy(), return_index=True)[1]
            )

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def score_updates(
    updates: DataFrame, scorecard: Scorecard, policy: Policy
) -> DataFrame:
    """Score, price and deduplicate the updates that have a loan ID."""
    features = to_features(updates.filter("id IS NOT NULL"), keep=["update_id"])
    priced_df = with_pricing_columns(with_scores(features, scorecard), policy)
    return deduplicate_updates(
        priced_df.select(
            "update_id", "loan_id", "prob_default", "adjusted_pd", "profit"
        )
    )


def count_daily_defaults(updates: DataFrame) -> DataFrame:
    """Count updates, reported defaults and updates over 24 hours late for each change date."""
    events = updates.filter("id IS NOT NULL AND changed_at IS NOT NULL").select(
        "update_id",
        col("changed_at").cast("date").alias("change_date"),
        default_label(col("loan_status")).alias("is_default"),
        expr("received_at > changed_at + INTERVAL 24 HOURS").alias("is_late"),
    )
    return (
        deduplicate_updates(events)
        .groupBy("change_date")
        .agg(
            count("*").alias("updates"),
            F.sum("is_default").alias("default_updates"),
            (F.sum("is_default") / count("*")).alias("default_share"),
            count_if("is_late").alias("late_updates"),
        )
    )


def compute_limit_usage(decisions: DataFrame, policy: Policy) -> DataFrame:
    """Return each run's cumulative totals and whether they satisfy the three policy limits."""
    return compute_portfolio_totals(decisions, policy).select(
        "run_id",
        "evaluated",
        "deployed",
        "capital_at_risk",
        "msme_capital",
        within_limits(policy).alias("within_limits"),
    )


def upsert_default_alerts(
    updates: DataFrame, decisions: DataFrame, policy: Policy, warehouse: Warehouse
) -> DataFrame:
    """Upsert one alert per run and approved loan that the feed has reported in default.

    Each alert references the earliest default event, and is updated if an earlier one arrives late.
    """
    table = warehouse.table(ALERTS_TABLE)
    default_events = updates.filter("id IS NOT NULL AND changed_at IS NOT NULL").filter(
        default_label(col("loan_status")) == 1
    )
    earliest_defaults = (
        default_events.groupBy(col("id").alias("loan_id"))
        .agg(F.min(struct("changed_at", "update_id")).alias("report"))
        .selectExpr(
            "loan_id", "report.update_id", "date(report.changed_at) AS default_date"
        )
    )
    exposures = decisions.filter(is_approved()).select(
        "run_id",
        "loan_id",
        retained_exposure(col("loan_amnt"), policy).alias("retained_amount"),
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            row_count = batch_df.count()
            matched_df = lookup_join(
                exposures,
                batch_df,
                ["loan_id"],
                table_rows=row_count,
                spread_by="run_id",
                how="inner",
            )
            alerts = matched_df.select(
                "run_id", "loan_id", "update_id", "default_date", "retained_amount"
            )
            table.upsert(alerts, ["run_id", "loan_id"], batch_no=batch_no)

    with cached(exposures):
        run_until_caught_up(
            earliest_defaults.writeStream.outputMode("update").foreachBatch(
                upsert_batch
            ),
            warehouse,
            ALERTS_TABLE,
        )
    return table.read_or_empty(_ALERT_SCHEMA)
