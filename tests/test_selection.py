"""Test that portfolio selections satisfy their constraints and optimality guarantees."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from creditloom.plans import portfolio, shared_sql
from creditloom.policy import Policy
from creditloom.schemas import CANDIDATE_COLUMNS
from tests.support import to_pandas, run_sql, to_sorted_tuples

EIGHT_LOANS = [
    ("1", 5000.0, "other", 1100.0, 0.04),
    ("2", 4000.0, "other", 200.0, 0.08),
    ("3", 5000.0, "other", 1600.0, 0.04),
    ("4", 5000.0, "other", 1900.0, 0.02),
    ("5", 4000.0, "other", 2000.0, 0.15),
    ("6", 4000.0, "other", 500.0, 0.20),
    ("7", 4000.0, "small_business", 400.0, 0.25),
    ("8", 2000.0, "small_business", 1000.0, 0.05),
]
INELIGIBLE_LOANS = [
    ("free", 0.0, "small_business", 900.0, 0.0),
    ("negative", -4000.0, "other", 900.0, 0.0),
    ("unknown interest", 10.0, "small_business", None, 0.0),
]
TIGHT_POLICY = Policy(budget=10_000, msme_floor=0.2)


def read_candidates(data_dir: str) -> pd.DataFrame:
    return to_pandas(run_sql(f"FROM {shared_sql.CANDIDATES}", data_dir), "loan_id")


def read_policy_scenarios(data_dir: str) -> dict[int, Policy]:
    return {
        row[0]: Policy(*row[2:])
        for row in to_sorted_tuples(run_sql("FROM policy_scenarios", data_dir))
    }


def test_candidate_batch_returns_distinct_candidates(spark, sample_dir):
    batch_pdf = to_pandas(portfolio.candidate_batch(spark, sample_dir), "loan_id")
    assert len(batch_pdf) == 5000 and batch_pdf.equals(
        read_candidates(sample_dir).loc[batch_pdf.index]
    )


def make_mixed_amount_candidates(
    size: int, num_small_msme: int = 5_000
) -> pd.DataFrame:
    """Generate ordinary loans mixed with low-yield MSME loans, both very large and small."""
    rng = np.random.default_rng(0)
    num_non_msme = size - 300 - num_small_msme
    amount = rng.integers(5_000, 35_001, num_non_msme).astype(float)
    interest = amount * rng.uniform(0.1, 0.4, num_non_msme)
    prob_default = rng.uniform(0.02, 0.09, num_non_msme)
    loans = [
        *[(5e6, "small_business", 10_000.0, 0.1)] * 300,
        *[(10_000.0, "small_business", 10.0, 0.1)] * num_small_msme,
        *zip(amount, ["car"] * num_non_msme, interest, prob_default, strict=True),
    ]
    rows = [(str(i), *loan) for i, loan in enumerate(loans)]
    return (
        pd.DataFrame(rows, columns=CANDIDATE_COLUMNS).set_index("loan_id").sort_index()
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"budget": -1},
        {"budget": float("nan")},
        {"risk_ceiling": 1.1},
        {"msme_floor": -0.1},
    ],
)
def test_rejects_invalid_policy_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Policy(**setting)
