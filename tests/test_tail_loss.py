"""Test tail loss estimates against exact quantiles computed by integrating over the common factor."""

import random
from statistics import NormalDist

import numpy as np
import pytest

from creditloom.plans import reporting
from creditloom.policy import DEFAULT_POLICY
from creditloom.reports.tail_loss import estimate_tail_losses
from creditloom.sources.inputs import read_input
from tests.support import to_sorted_tuples, write_tables


def exact_quantiles(loans: list[tuple[int, float]], levels: list[float]) -> np.ndarray:
    normal = NormalDist()
    factors = np.linspace(-6, 6, 241)
    loss_pmfs = np.zeros((len(factors), sum(loss for loss, _ in loans) + 1))
    loss_pmfs[:, 0] = 1
    for loss, default_prob in loans:
        threshold = normal.inv_cdf(min(max(default_prob, 1e-16), 1 - 1e-16))
        cond_pd = np.array(
            [[normal.cdf((threshold - 0.1**0.5 * z) / 0.9**0.5)] for z in factors]
        )
        loss_pmfs = (1 - cond_pd) * loss_pmfs + cond_pd * np.roll(
            loss_pmfs, loss, axis=1
        )
    marginal_pmf = np.average(loss_pmfs, axis=0, weights=np.exp(-(factors**2) / 2))
    return np.searchsorted(np.cumsum(marginal_pmf), levels)


def test_estimates_lie_between_exact_quantiles(spark, tmp_path):
    rng = random.Random(0)
    rows = [(0, "rejected", 50.0, "car", 1.0, 0.5, 0)]
    for run_id, loan_count in enumerate([0, 1, 2, 5, 30, 400]):
        rows.append((run_id, "nothing lent", -5.0, "car", 1.0, 0.5, 1))
        for i in range(loan_count):
            purpose = rng.choice(["car", None, "small_business"])
            default_prob = rng.choice([0.0, 1.0, *(rng.random() / 5 for _ in range(8))])
            rows.append(
                (
                    run_id,
                    str(i),
                    5.0 * rng.randint(1, 6),
                    purpose,
                    None,
                    default_prob,
                    1,
                )
            )
    data_dir = write_tables(tmp_path, past_decisions=rows)
    estimates = to_sorted_tuples(reporting.tail_loss_estimates(spark, data_dir))
    assert [row[:2] for row in estimates] == list(enumerate([0, 1, 2, 5, 30, 400]))
    for run_id, _, expected_loss, loss_95, loss_99 in estimates:
        loans = [
            (round(amount / (5 if purpose == "small_business" else 1)), default_prob)
            for row_run_id, _, amount, purpose, _, default_prob, approved in rows
            if row_run_id == run_id and approved and amount > 0
        ]
        assert expected_loss == pytest.approx(sum(loss * prob for loss, prob in loans))
        bounds = exact_quantiles(loans, [0.94, 0.96, 0.985, 0.995])
        assert bounds[0] <= loss_95 <= bounds[1] and bounds[2] <= loss_99 <= bounds[3]

    repartitioned_df = read_input(spark, data_dir, "past_decisions").repartition(5)
    recomputed_estimates = to_sorted_tuples(
        estimate_tail_losses(repartitioned_df, DEFAULT_POLICY)
    )
    assert [row[3:] for row in recomputed_estimates] == [row[3:] for row in estimates]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert reporting.tail_loss_estimates(spark, empty_dir).isEmpty()
