"""Test physical plans for shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from creditloom.plans import (
    book_statistics,
    data_checks,
    modelling,
    portfolio,
    reporting,
    scoring,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (reporting.approved_ledger, 0),
        (data_checks.installment_check, 0),
        (scoring.score_with_saved_models, 0),
        (scoring.reason_codes, 0),
        (modelling.stratified_split, 0),
        (modelling.stratified_folds, 0),
        (modelling.design_matrix, 0),
        (reporting.portfolio_summary, 1),
        (reporting.constraint_audit, 1),
        (reporting.best_rejected_loans, 1),
        (reporting.pd_stress_test, 1),
        (data_checks.stage_reconciliation, 1),
        (data_checks.code_value_audit, 1),
        (portfolio.priced_candidates, 2),
        (book_statistics.vintage_default_rates, 2),
        (portfolio.label_candidates, 3),
    ],
)
def test_shuffle_count(spark, small_dir, no_automatic_broadcast, job, shuffles):
    plan = get_physical_plan(job(spark, small_dir))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "EqualTo(approved,1)" in get_physical_plan(
        reporting.approved_ledger(spark, small_dir)
    )
    distribution_plan = get_physical_plan(
        book_statistics.default_distribution(spark, small_dir)
    )
    assert "ReadSchema: struct<is_default:int>" in distribution_plan
    vintage_plan = get_physical_plan(
        book_statistics.vintage_default_rates(spark, small_dir)
    )
    assert "loan_desc" not in vintage_plan and "annual_inc" not in vintage_plan
