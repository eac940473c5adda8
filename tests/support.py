"""Test helpers for writing small input tables and comparing results."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from creditloom.schemas import EXPORT_COLUMNS, NUMERIC_FEATURES, REQUIRED_COLUMNS

TEXT = pa.string()
DOUBLE = pa.float64()
INT = pa.int32()
LONG = pa.int64()
TIME = pa.timestamp("us")

TABLE_COLUMNS = {
    "loan_csv_records": {"file_name": TEXT, "record_no": LONG, "record_text": TEXT},
    "raw_loan_data": {"row_no": LONG, **dict.fromkeys(EXPORT_COLUMNS, TEXT)},
    "booked_loans": {
        "loan_id": TEXT,
        **dict.fromkeys(NUMERIC_FEATURES[:9], DOUBLE),
        "is_default": INT,
        "expected_interest": DOUBLE,
        **dict.fromkeys(NUMERIC_FEATURES[10:], INT),
        "purpose": TEXT,
    },
    "loan_scores": {"loan_id": TEXT, "prob_default": DOUBLE},
    "past_decisions": {
        "run_id": LONG,
        "loan_id": TEXT,
        "loan_amnt": DOUBLE,
        "purpose": TEXT,
        "expected_interest": DOUBLE,
        "prob_default": DOUBLE,
        "approved": INT,
    },
    "loan_updates": {
        "update_id": LONG,
        "changed_at": TIME,
        "received_at": TIME,
        **dict.fromkeys(REQUIRED_COLUMNS, TEXT),
    },
    "loan_arrivals": {"arrival_id": LONG, "loan_id": TEXT, "arrived_at": TIME},
    "saved_models": {
        "model_id": LONG,
        "feature": TEXT,
        **dict.fromkeys(("fill_value", "center", "spread", "weight"), DOUBLE),
    },
    "policy_scenarios": {
        "scenario_id": LONG,
        "scenario_name": TEXT,
        **dict.fromkeys(
            ("capital_limit", "max_avg_pd", "min_msme_frac", "retained_risk"), DOUBLE
        ),
    },
}


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Rows are dicts or tuples; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def to_pandas(
    data: DataFrame | pa.Table, index: str | list[str] | None = None
) -> pd.DataFrame:
    """Convert to a pandas DataFrame, optionally setting and sorting by a unique index."""
    pdf = (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()
    return pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorting by double columns last so the order is robust to rounding."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_columns = sorted(table.schema, key=lambda column: column.type == DOUBLE)
    sorted_table = table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the query result (1e-9 tolerance for doubles)."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
