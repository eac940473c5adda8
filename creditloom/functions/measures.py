"""Aggregation helpers. Sums and ratios return 0 on empty input instead of null or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when, zeroifnull


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by ``where``. Return 0 if there are none."""
    value = _to_column(value)
    return zeroifnull(F.sum(value if where is None else when(where, value)))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise 0."""
    denominator = _to_column(denominator)
    return when(denominator > 0, _to_column(numerator) / denominator).otherwise(0.0)


def finite_or_null(value: Column | str) -> Column:
    """Replace infinite and NaN values with null."""
    value = _to_column(value)
    return when(F.abs(value.cast("double")) < float("inf"), value)


def sketch_merge_bucket() -> Column:
    """Return a grouping key that assigns each input partition to one of 256 buckets.

    A sketch can take 1 MB per partition. Merging by bucket first avoids sending all to one task.
    """
    return spark_partition_id() % 256


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
