"""Pearson correlations between all pairs of a few columns, using pairwise-complete rows.

One ``corr`` aggregate per pair exceeds Spark's codegen limits, and MLlib's matrix cannot skip
nulls pairwise. As matrix products over Arrow batches, all pairs cost about as much as the scan.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from creditloom.functions.literals import create_literal_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMN_MOMENTS = ("mean", "squares", "low", "high")
_MOMENTS_SCHEMA = "pair bigint, rows double, products double, " + ", ".join(
    f"{moment}_{side} double" for moment in _COLUMN_MOMENTS for side in "ab"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each pair's column names, count of complete ``rows`` and ``correlation``.

    The correlation is null if either column is constant.
    """
    moments = df.select(
        array(*columns).cast("array<double>").alias("values")
    ).mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
    # Moments are centered on each partition's own means, so add the between-partition variation.
    mean_offsets = (
        f"mean_{side} - sum(rows * mean_{side}) OVER (PARTITION BY pair)"
        f" / sum(rows) OVER (PARTITION BY pair) AS off_{side}"
        for side in "ab"
    )
    norm_a, norm_b = (
        f"sqrt(sum(squares_{side} + rows * pow(off_{side}, 2)))" for side in "ab"
    )
    coefficient = (
        f"try_divide(sum(products + rows * off_a * off_b), {norm_a} * {norm_b})"
    )
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    merged = (
        moments.selectExpr("*", *mean_offsets)
        .groupBy("pair")
        .agg(
            expr("bigint(sum(rows)) AS rows"),
            expr(f"IF({both_vary}, {coefficient}, NULL) AS r"),
        )
    )
    pairs = [(i, *pair) for i, pair in enumerate(combinations(columns, 2))]
    pairs_df = create_literal_df(
        df.sparkSession, pairs, "pair bigint, column_a string, column_b string"
    )
    return pairs_df.join(merged, "pair", "left").selectExpr(
        "column_a", "column_b", "coalesce(rows, 0) AS rows", "r AS correlation"
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the moments of each column pair within a partition.

    Entry [a, b] of each matrix describes column a over the rows where column b is also non-null.
    """
    origin = np.nan
    totals = 0.0
    mins = np.nan
    maxs = np.nan
    for batch in batches:
        flat = batch["values"].flatten().to_numpy(zero_copy_only=False)
        values = np.ascontiguousarray(flat.reshape(len(batch), -1).T)
        not_null = ~np.isnan(values)
        # For numerical stability, shift each column by the median of its first batch with values.
        medians = np.sort(values)[np.arange(len(values)), not_null.sum(axis=1) // 2]
        origin = np.where(np.isnan(origin), medians[:, None], origin)
        shifted, mask = np.where(not_null, values - origin, 0.0), not_null.astype(float)
        batch_sums = [factor @ mask.T for factor in (mask, shifted, shifted**2)]
        totals += np.array([*batch_sums, shifted @ shifted.T])
        paired = [values.compress(has_other, axis=1) for has_other in not_null]
        mins = np.fmin(
            mins, np.transpose([np.fmin.reduce(v, 1, initial=np.nan) for v in paired])
        )
        maxs = np.fmax(
            maxs, np.transpose([np.fmax.reduce(v, 1, initial=np.nan) for v in paired])
        )
    if not np.any(totals):
        return

    count, sums, squares, products = totals
    shift = sums / np.maximum(count, 1)
    a, b = np.triu_indices(len(count), 1)
    moments = {"pair": np.arange(len(a)), "rows": count[a, b]}
    moments["products"] = (products - shift * sums.T)[a, b]
    column_moments = (origin + shift, np.maximum(squares - shift * sums, 0), mins, maxs)
    for name, matrix in zip(_COLUMN_MOMENTS, column_moments, strict=True):
        moments.update({f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]})
    yield pa.record_batch(moments).filter(count[a, b] > 0)
