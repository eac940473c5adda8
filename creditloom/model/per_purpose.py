"""Fit a separate default model on the numeric features for each loan purpose.

Preprocessing parameters and coefficients stay in DataFrames with one row per purpose, so any number
of purposes is supported. Loans are standardised and packed once, within each partition, into
single-purpose blocks. Each iteration joins the blocks to their model's weights, shuffles the
partial sums by purpose, and applies the Newton step on the executors.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    explode,
    expr,
    map_from_arrays,
    map_from_entries,
)

from creditloom.functions.literals import typed_literal
from creditloom.model.logistic import MAX_PASSES, TOLERANCE
from creditloom.model.preparation import finite_features
from creditloom.model.scorecard import INTERCEPT
from creditloom.operators.lookup import lookup_join
from creditloom.operators.medians import summarize_groups
from creditloom.schemas import NUMERIC_FEATURES
from creditloom.sources.scratch import cached, checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TERMS = (INTERCEPT, *NUMERIC_FEATURES)
_L2_PENALTY = np.array([0.0, *(1.0 for _ in NUMERIC_FEATURES)])
# When sizing a broadcast, a row with a few numbers per feature counts as this many narrow rows.
_ROW_WEIGHT = 8

# ``accepted`` holds the last weights that lowered the ``objective``.
_STATE_SCHEMA = """purpose string, loans bigint, weights array<double>, accepted array<double>,
    objective double, done boolean"""

_Batches = Iterator[pa.RecordBatch]


def fit_per_purpose(features: DataFrame) -> DataFrame:
    """Fit a logistic regression for each purpose that has both classes.

    Returns the columns ``purpose``, ``feature``, ``loans`` and ``weight``.
    """
    loans = finite_features(features).dropna(subset="purpose")
    purpose_stats = checkpoint(
        loans.groupBy("purpose").agg(
            count("*").alias("loans"), avg("is_default").alias("p")
        )
    )
    initial_weights = (
        f"array_prepend(array_repeat(0D, {len(NUMERIC_FEATURES)}), ln(p / (1 - p)))"
    )
    active = checkpoint(
        purpose_stats.filter("p > 0 AND p < 1").selectExpr(
            "purpose",
            "loans",
            f"{initial_weights} AS weights",
            f"{initial_weights} AS accepted",
            "double('inf') AS objective",
            "false AS done",
        )
    )
    converged = [active.filter("done")]
    num_active = active.count()
    with cached(_build_training_blocks(loans, purpose_stats)) as blocks:
        while num_active:
            if len(converged) > MAX_PASSES:
                raise RuntimeError(
                    f"{num_active} models did not converge in {MAX_PASSES} passes"
                )
            joined = _join_by_purpose(
                blocks, active.select("purpose", "weights"), num_active, "block"
            )
            state = checkpoint(
                joined.mapInArrow(
                    _sum_loss_and_derivatives, "purpose string, sums binary"
                )
                .unionByName(active, allowMissingColumns=True)
                .repartition("purpose")
                .mapInArrow(_update_solver_states, _STATE_SCHEMA)
            )
            converged.append(state.filter("done"))
            active = state.filter("NOT done")
            num_active = active.count()
    term_weights = explode(
        map_from_arrays(typed_literal(_TERMS, "array<string>"), "weights")
    )
    weights = reduce(DataFrame.union, converged).select(
        "*", term_weights.alias("feature", "weight")
    )
    return weights.select("purpose", "feature", "loans", "weight")


def _join_by_purpose(
    df: DataFrame, lookup_df: DataFrame, num_purposes: int, spread_by: str
) -> DataFrame:
    size = _ROW_WEIGHT * num_purposes
    return lookup_join(
        df, lookup_df, ["purpose"], table_rows=size, spread_by=spread_by, how="inner"
    )


def _build_training_blocks(loans: DataFrame, purpose_stats: DataFrame) -> DataFrame:
    """Impute and standardise features per purpose, then pack them with the labels into blocks."""
    summaries = summarize_groups(loans, NUMERIC_FEATURES, "purpose")
    # Adjust the mean and standard deviation for nulls imputed with the median.
    coverage = "(known / loans)"
    median_offset = "(median - mean)"
    center = f"mean + (1 - {coverage}) * {median_offset}"
    stddev = f"hypot(sqrt({coverage}) * deviation, sqrt({coverage} * (1 - {coverage})) * {median_offset})"
    entry = expr(f"(column_no, (median, {center} AS center, {stddev} AS spread))")
    params = summaries.join(purpose_stats, "purpose").groupBy("purpose")
    params = checkpoint(
        params.agg(map_from_entries(collect_list(entry)).alias("recipe"))
    )
    inputs = [
        f"zeroifnull(try_divide(coalesce({name}, recipe[{i}].median) - recipe[{i}].center,"
        f" recipe[{i}].spread)) AS {name}"
        for i, name in enumerate(NUMERIC_FEATURES)
    ]
    return (
        _join_by_purpose(loans, params, params.count(), "loan_id")
        .selectExpr("purpose", "is_default", f"1 AS {INTERCEPT}", *inputs)
        .sortWithinPartitions("purpose")
        .mapInArrow(_pack_blocks, "purpose string, block binary")
    )


def _pack_blocks(batches: _Batches) -> _Batches:
    for batch in batches:
        runs = pc.run_end_encode(batch["purpose"])
        matrix = np.array([column.to_numpy() for column in batch.columns[1:]], float)
        ranges = pairwise([0, *runs.run_ends.to_pylist()])
        blocks = [matrix[:, start:end].tobytes() for start, end in ranges]
        yield pa.record_batch({"purpose": runs.values, "block": blocks})


def _sum_loss_and_derivatives(batches: _Batches) -> _Batches:
    """Sum the log loss, gradient and Hessian per purpose in each batch, packed in that order."""
    for batch in batches:
        totals = defaultdict(float)
        models = batch["weights"].flatten().to_numpy().reshape(-1, len(_TERMS))
        for purpose, block, weights in zip(
            batch["purpose"].to_pylist(), batch["block"], models
        ):
            matrix = np.frombuffer(block.as_buffer()).reshape(1 + len(_TERMS), -1)
            label, inputs = matrix[0], matrix[1:]
            logit = weights @ inputs
            softplus = np.logaddexp(0, logit)
            prob = np.exp(logit - softplus)
            hessian = (inputs * (prob * (1 - prob))) @ inputs.T
            sums = [
                [softplus.sum() - label @ logit],
                inputs @ (prob - label),
                hessian.ravel(),
            ]
            totals[purpose] += np.concatenate(sums)
        packed = [sums.tobytes() for sums in totals.values()]
        yield pa.record_batch({"purpose": list(totals), "sums": packed})


def _update_solver_states(batches: _Batches) -> _Batches:
    totals, states = defaultdict(float), []
    for batch in batches:
        has_sums = batch["sums"].is_valid()
        for row in batch.filter(has_sums).select(["purpose", "sums"]).to_pylist():
            totals[row["purpose"]] += np.frombuffer(row["sums"])
        states += batch.filter(pc.invert(has_sums)).drop_columns("sums").to_pylist()
    if states:
        yield pa.RecordBatch.from_pylist(
            [s | _step(s, totals[s["purpose"]]) for s in states]
        )


def _step(state: dict, sums: np.ndarray) -> dict:
    """Return the state updates for one Newton step, given the sums at the current weights.

    If the previous step increased the objective, backtrack by halving it instead.
    """
    weights = np.array(state["weights"])
    objective = sums[0] + _L2_PENALTY @ weights**2 / 2
    if objective > state["objective"]:
        return {"weights": (weights + state["accepted"]) / 2}
    derivatives = sums[1:].reshape(-1, len(weights))
    gradient = derivatives[0] + _L2_PENALTY * weights
    step = np.linalg.solve(derivatives[1:] + np.diag(_L2_PENALTY), -gradient)
    done = -gradient @ step / 2 <= TOLERANCE * objective
    return {
        "weights": weights + step,
        "accepted": weights,
        "objective": objective,
        "done": done,
    }
