"""Test that streams produce the same tables regardless of batching and resume after a crash."""

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.model.scorecard import load_latest_scorecard
from creditloom.plans import loading_sql, streams, streams_sql
from creditloom.policy import DEFAULT_POLICY
from creditloom.schemas import UPDATE_SCHEMA
from creditloom.sources.inputs import read_input
from creditloom.sources.warehouse import Table
from creditloom.streaming.landing import LANDED_REJECTS_TABLE, ingest_landed_files
from creditloom.streaming.monitors import score_updates
from creditloom.streaming.running import append_stream_to_parquet, replay_input
from tests.support import assert_matches_sql, to_sorted_tuples

MERIT_SCORE_SQL = "try_divide(expected_interest, loan_amnt) - 2 * prob_default"


def crash_in_second_batch(
    job, spark, data_dir: str, output_dir: str, after_publishing: bool
) -> None:
    original_publish = Table.publish

    def publish_or_crash(table, draft, **metadata):
        if metadata.get("batch_no") != 1:
            return original_publish(table, draft, **metadata)
        if after_publishing:
            original_publish(table, draft, **metadata)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", publish_or_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, data_dir, output_dir)


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.stream_feature_upsert, streams_sql.LATEST_FEATURES),
        (streams.stream_daily_defaults, streams_sql.DAILY_DEFAULTS),
        (streams.stream_default_alerts, streams_sql.DEFAULT_ALERTS),
        (streams.stream_run_limits, streams_sql.LIMIT_USAGE),
        (streams.stream_csv_ingest, loading_sql.LOADED_RECORDS_BY_FILE),
    ],
    ids=["features", "days", "alerts", "limits", "files"],
)
def test_stream_resumes_after_crash(
    spark, awkward_dir, tmp_path, job, statement, after_publishing
):
    crash_in_second_batch(job, spark, awkward_dir, str(tmp_path), after_publishing)
    assert_matches_sql(job(spark, awkward_dir, str(tmp_path)), statement, awkward_dir)


def test_updates_redelivered_after_restart_are_scored_once(
    spark, awkward_dir, warehouse
):
    updates_df = read_input(spark, awkward_dir, "loan_updates")
    _, scorecard = load_latest_scorecard(read_input(spark, awkward_dir, "saved_models"))
    for batch_df in (updates_df.where("update_id > 150"), updates_df):
        batch_df.repartition(3).write.parquet(
            warehouse.path("feed.parquet"), mode="append"
        )
        stream_df = replay_input(warehouse, warehouse.root, "feed", UPDATE_SCHEMA)
        scores_df = append_stream_to_parquet(
            score_updates(stream_df, scorecard, DEFAULT_POLICY), warehouse, "scores"
        )
    assert_matches_sql(scores_df, streams_sql.SCORED_UPDATES, awkward_dir)


def test_ingests_landed_files_once_and_rejects_records_with_extra_fields(
    tmp_path, warehouse
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "b.csv").write_text("id,note\n1,x\n1,x\n2,y,surplus\n")
    ingest_landed_files(str(landing_dir), ["id", "note"], warehouse)
    (landing_dir / "a.csv").write_text("id,note\n1,x\n3\n")
    ingest_landed_files(str(landing_dir), ["id", "note"], warehouse)
    loaded_df = ingest_landed_files(str(landing_dir), ["id", "note"], warehouse)
    assert to_sorted_tuples(loaded_df) == [
        ("1", "x", "a.csv"),
        *[("1", "x", "b.csv")] * 2,
        ("3", None, "a.csv"),
    ]
    rejects_df = warehouse.read(LANDED_REJECTS_TABLE)
    assert to_sorted_tuples(rejects_df.select("overlong_record")) == [("2,y,surplus",)]


def test_csv_stream_restart_does_not_rewrite_files(spark, awkward_dir, tmp_path):
    def get_file_mtimes() -> dict:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("part-*")}

    initial_rows = to_sorted_tuples(
        streams.stream_csv_ingest(spark, awkward_dir, str(tmp_path))
    )
    initial_mtimes = get_file_mtimes()
    assert (
        to_sorted_tuples(streams.stream_csv_ingest(spark, awkward_dir, str(tmp_path)))
        == initial_rows
    )
    assert get_file_mtimes() == initial_mtimes


def test_empty_candidates_produce_no_decisions(spark, empty_dir):
    assert streams.stream_loan_approvals(spark, empty_dir).isEmpty()
