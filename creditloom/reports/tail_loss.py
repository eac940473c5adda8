"""Monte Carlo estimation of portfolio tail losses under correlated defaults.

A loan defaults when a weighted sum of a systematic factor and an idiosyncratic factor, both
standard normal, falls below the quantile of its default probability (Vasicek, "The Distribution of
Loan Portfolio Value", 2002). Each loan adds its loss to the scenarios in which it defaults, so
portfolio losses can be computed as partial sums across any number of tasks.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, rint, shiftrightunsigned, xxhash64

from creditloom.functions.measures import total
from creditloom.functions.pricing import retained_exposure
from creditloom.policy import Policy
from creditloom.reports.totals import is_approved
from creditloom.session import get_shuffle_partitions

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORRELATION = 0.1
# Limits the standard errors of the 95% and 99% quantile levels to 0.24 and 0.11 percentage points.
NUM_SCENARIOS = 8_192
LOSS_PERCENTILES = (95, 99)

# Sums of multiples of this unit are exact up to 137 billion, so summation order does not matter.
_LOSS_UNIT = 2.0**-16


def estimate_tail_losses(
    decisions: DataFrame, policy: Policy, correlation: float = CORRELATION
) -> DataFrame:
    """Return each run's approved ``loans``, exact ``expected_loss``, ``loss_95`` and ``loss_99``.

    Loss on default is the loan amount net of the guarantee. Random draws are seeded from the run
    and loan IDs, so estimates are reproducible. All metrics are 0 for a run that lends nothing.
    """
    is_funded = is_approved() & (col("loan_amnt") > 0)
    loss = retained_exposure(col("loan_amnt"), policy)
    expected_losses = decisions.groupBy("run_id").agg(
        count_if(is_funded).alias("loans"),
        total(loss * col("prob_default"), where=is_funded).alias("expected_loss"),
    )
    quantile_columns = [f"loss_{percentile}" for percentile in LOSS_PERCENTILES]
    quantiles = (
        decisions.filter(is_funded)
        .select(
            "run_id",
            shiftrightunsigned(xxhash64("run_id", "loan_id"), 1).alias("seed"),
            (rint(loss / _LOSS_UNIT) * _LOSS_UNIT).alias("loss"),
            "prob_default",
        )
        .repartitionByRange(
            get_shuffle_partitions(decisions.sparkSession), "run_id", "seed"
        )
        .sortWithinPartitions("run_id")
        .mapInArrow(
            partial(_simulate_scenario_losses, correlation),
            "run_id bigint, losses binary",
        )
        .groupBy("run_id")
        .applyInArrow(
            _compute_loss_quantiles,
            ", ".join(["run_id bigint", *(f"{n} double" for n in quantile_columns)]),
        )
    )
    return expected_losses.join(quantiles, "run_id", "left").fillna(
        0.0, quantile_columns
    )


def _simulate_scenario_losses(
    correlation: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    inv_cdf = NormalDist().inv_cdf
    idiosyncratic_weight = math.sqrt(1 - correlation)
    # Use evenly spaced quantiles for the systematic factor instead of random draws.
    systematic = np.array(
        [inv_cdf((i + 0.5) / NUM_SCENARIOS) for i in range(NUM_SCENARIOS)]
    )
    systematic *= math.sqrt(correlation)
    loans = (loan for batch in batches for loan in zip(*batch.to_pydict().values()))
    for run_id, run_loans in groupby(loans, key=itemgetter(0)):
        losses = np.zeros(NUM_SCENARIOS)
        for _, seed, loss, prob_default in run_loans:
            threshold = (
                inv_cdf(prob_default)
                if 0 < prob_default < 1
                else math.copysign(math.inf, prob_default - 0.5)
            )
            idiosyncratic = np.random.default_rng(seed).standard_normal(NUM_SCENARIOS)
            losses += loss * (
                systematic + idiosyncratic_weight * idiosyncratic < threshold
            )
        yield pa.record_batch({"run_id": [run_id], "losses": [losses.tobytes()]})


def _compute_loss_quantiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    losses = np.zeros(NUM_SCENARIOS)
    for batch in batches:
        losses += sum(
            np.frombuffer(partial_sum) for partial_sum in batch["losses"].to_pylist()
        )
    quantiles = {
        f"loss_{p}": [np.percentile(losses, p, method="inverted_cdf")]
        for p in LOSS_PERCENTILES
    }
    yield pa.record_batch({"run_id": batch["run_id"][:1], **quantiles})
