"""End-to-end tests for the CSV-to-dashboard pipeline, including restarts and the CLI."""

from dataclasses import replace
from itertools import groupby
from pathlib import Path

import pytest
from creditloom.plans import data_checks, reporting, reporting_sql
from creditloom.plans.end_to_end import STAGES, PortfolioPipeline
from creditloom.policy import Policy
from tests.support import assert_matches_sql, to_pandas, run_sql, to_sorted_tuples

LOOSE_POLICY = Policy(budget=300_000, risk_ceiling=0.4)


@pytest.fixture
def csv_folder(awkward_dir, tmp_path) -> Path:
    csv_dir = tmp_path / "deliveries"
    csv_dir.mkdir()
    records = to_sorted_tuples(run_sql("FROM loan_csv_records", awkward_dir))
    for file_name, rows in groupby(records, key=lambda record: record[0]):
        (csv_dir / file_name).write_bytes(
            "".join(f"{text}\n" for *_, text in rows).encode()
        )
    return csv_dir


def test_missing_settings_fail_fast(warehouse):
    with pytest.raises(ValueError, match="missing settings: csv_path, policy"):
        PortfolioPipeline("", warehouse, None)


def test_refresh_overwrites_all_dashboard_datasets(
    spark, small_dir, awkward_dir, warehouse
):
    for data_dir in (small_dir, awkward_dir):
        reporting.publish_dashboard(spark, data_dir, warehouse.root)
    for name, query in {
        "dashboard_headline": reporting_sql.HEADLINE,
        "dashboard_capital_allocation": reporting_sql.ALLOCATION,
        "dashboard_risk_profit_points": reporting_sql.SCATTER_POINTS,
        "dashboard_approved_ledger": reporting_sql.LEDGER,
    }.items():
        assert_matches_sql(warehouse.read(name), query, awkward_dir)


def test_valid_and_quarantined_rows_reconcile_with_raw_table(
    spark, awkward_dir, warehouse
):
    violations_df = data_checks.quarantine_raw_loans(spark, awkward_dir, warehouse.root)
    valid_df = warehouse.read("sound_raw_loans")
    quarantined_df = warehouse.read("quarantine")
    assert_matches_sql(
        valid_df.union(quarantined_df.drop("faults")), "FROM raw_loan_data", awkward_dir
    )
    assert set(to_pandas(violations_df).row_no) == set(to_pandas(quarantined_df).row_no)
