"""Test that diagnostics report on a run's stored tables without modifying them."""

import pytest

from creditloom import cli
from creditloom.plans.diagnostics import Diagnostics, diagnose_stored_stages
from creditloom.schemas import EXPORT_COLUMNS
from tests.awkward_tables import format_csv_record
from tests.support import to_sorted_tuples, write_tables

LOANS = [
    {
        "id": "1",
        "loan_amnt": "700000",
        "purpose": "small_business",
        "loan_status": "Default",
    },
    {"id": "2", "loan_amnt": "60000", "purpose": "small_business "},
    {"id": "2", "loan_amnt": "1", "purpose": "repeated"},
    {"id": "3", "loan_amnt": "5"},
    {"id": "4", "purpose": "small_business"},
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    rows = [
        list(EXPORT_COLUMNS),
        *([loan.get(c, "") for c in EXPORT_COLUMNS] for loan in LOANS),
    ]
    records = [
        ("a.csv", record_no, format_csv_record(row))
        for record_no, row in enumerate(rows)
    ]
    return write_tables(tmp_path / "tables", loan_csv_records=records)


def test_reports_expected_diagnostics(spark, data_dir):
    common_metrics = {
        "candidates": 3,
        "total_capital": 760_005,
        "required_capital": 750_000,
    }
    expected = {
        "defaults": {"0": 3, "1": 1},
        "purposes": {"small_business": 2, "small_business ": 1, None: 1},
        "feasibility": common_metrics
        | {"msme_capital": 7e5, "shortfall": 1, "suggested_floor": 0.014},
        "feasibility_wide": common_metrics
        | {"msme_capital": 76e4, "shortfall": 0, "suggested_floor": 0.015},
    }
    result_df = diagnose_stored_stages(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "string",
        "string",
        "double",
    ]
    assert set(to_sorted_tuples(result_df)) == {
        *(("schema", name, "string", None) for name in EXPORT_COLUMNS),
        *(
            (check, item, None, value)
            for check, items in expected.items()
            for item, value in items.items()
        ),
    }


def test_feasibility_is_reported_without_candidates(spark, empty_dir):
    result_df = diagnose_stored_stages(spark, empty_dir)
    assert (
        result_df.filter("check_name LIKE 'feasibility%' AND value IS NOT NULL").count()
        == 12
    )


def test_cli_checks_previous_run(spark, data_dir, tmp_path, capsys):
    output_dir = tmp_path / "warehouse"
    cli.main(
        ["job", "csv_to_portfolio", "--data", data_dir, "--output", str(output_dir)]
    )
    files_before = sorted(output_dir.rglob("*"))
    cli.main(
        [
            "check",
            "--output",
            str(output_dir),
            "--msme-purposes",
            "small_business ",
            "car",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|feasibility|msme_capital|NULL|60000.0|" in stdout
        and "|schema|dti|string|" in stdout
    )
    assert sorted(output_dir.rglob("*")) == files_before
