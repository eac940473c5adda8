"""Streaming backfill jobs that replay stored tables. Rerun with the same ``output`` to resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from creditloom.features.updates import get_latest_features
from creditloom.model.scorecard import load_latest_scorecard
from creditloom.plans.common import read_candidates
from creditloom.policy import DEFAULT_POLICY, Policy
from creditloom.schemas import DECISION_SCHEMA, EXPORT_COLUMNS, UPDATE_SCHEMA
from creditloom.sources.csv_files import restore_csv_files
from creditloom.sources.files import Folder
from creditloom.sources.inputs import read_input
from creditloom.sources.scratch import make_unique_name
from creditloom.sources.warehouse import Warehouse
from creditloom.streaming import monitors
from creditloom.streaming.approvals import approve_on_arrival
from creditloom.streaming.landing import ingest_landed_files
from creditloom.streaming.running import (
    replay_as_single_batch,
    append_stream_to_parquet,
    upsert_stream_to_table,
    replay_input,
)

DELIVERY_WAVES = 3
# Underestimate the candidate count, since budget left unallocated at the end earns nothing.
EXPECTED_TURNOUT = 0.9


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restore the archived CSV files to a landing directory and ingest each exactly once.

    Files arrive one ``wave`` partition directory at a time. A restart skips existing partitions.
    """
    warehouse = Warehouse(spark, output)
    records = read_input(spark, data_dir, "loan_csv_records")
    staging_dir, landing_dir = (
        Folder(spark, warehouse.path(name)) for name in ("_outbox", "landing")
    )
    landing_dir.create()
    for wave in range(DELIVERY_WAVES):
        if not landing_dir.names(f"wave={wave}"):
            wave_records = records.filter(
                pmod(xxhash64("file_name"), lit(DELIVERY_WAVES)) == wave
            )
            staging_name = make_unique_name("wave")
            restore_csv_files(wave_records, f"{staging_dir.path}/{staging_name}")
            staging_dir.move(staging_name, f"{landing_dir.path}/wave={wave}")
        ingested = ingest_landed_files(landing_dir.path, EXPORT_COLUMNS, warehouse)
    return ingested.select("file_name", *EXPORT_COLUMNS)


def stream_feature_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest features for each loan, handling late and duplicate updates."""
    warehouse = Warehouse(spark, output)
    latest_features = get_latest_features(_read_update_stream(data_dir, warehouse))
    return upsert_stream_to_table(
        latest_features, warehouse, "streamed_loan_features", ["loan_id"]
    )


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Score and price each incoming loan record with the latest saved scorecard."""
    warehouse = Warehouse(spark, output)
    _, scorecard = load_latest_scorecard(read_input(spark, data_dir, "saved_models"))
    scored = monitors.score_updates(
        _read_update_stream(data_dir, warehouse), scorecard, policy
    )
    return append_stream_to_parquet(scored, warehouse, "streamed_scores")


def stream_daily_defaults(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily share of updates that report a default, revising past days on late data."""
    warehouse = Warehouse(spark, output)
    daily_defaults = monitors.count_daily_defaults(
        _read_update_stream(data_dir, warehouse)
    )
    return upsert_stream_to_table(
        daily_defaults, warehouse, "daily_defaults", ["change_date"]
    )


def stream_default_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Emit one alert per run and approved loan when an update reports that loan in default."""
    warehouse = Warehouse(spark, output)
    updates = _read_update_stream(data_dir, warehouse)
    decisions = read_input(spark, data_dir, "past_decisions")
    return monitors.upsert_default_alerts(updates, decisions, policy, warehouse)


def stream_run_limits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Track each run's usage of the three policy limits as its decisions arrive."""
    warehouse = Warehouse(spark, output)
    decisions = replay_input(warehouse, data_dir, "past_decisions", DECISION_SCHEMA)
    usage = monitors.compute_limit_usage(decisions, policy)
    return upsert_stream_to_table(usage, warehouse, "run_limits", ["run_id"])


def stream_loan_approvals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    expected_candidates: int | None = None,
) -> DataFrame:
    """Make a final decision on each candidate as it arrives, never violating the policy limits.

    ``loan_arrivals`` defines the arrival order. The budget is paced for ``expected_candidates``, by
    default ``EXPECTED_TURNOUT`` of the scored loans. The stream itself is never counted in advance.
    """
    warehouse = Warehouse(spark, output)
    if expected_candidates is None:
        scored_count = read_input(spark, data_dir, "loan_scores").count()
        expected_candidates = round(EXPECTED_TURNOUT * scored_count)
    arrivals = replay_as_single_batch(
        read_input(spark, data_dir, "loan_arrivals"), warehouse, "loan_arrivals"
    )
    candidates = read_candidates(spark, data_dir)
    return approve_on_arrival(
        arrivals, candidates, expected_candidates, policy, warehouse
    )


def _read_update_stream(data_dir: str, warehouse: Warehouse) -> DataFrame:
    return replay_input(warehouse, data_dir, "loan_updates", UPDATE_SCHEMA)
