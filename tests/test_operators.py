"""Test that the generic operators match reference implementations and handle skewed keys."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lag, lit, spark_partition_id

from creditloom.functions.searching import count_below, index_of
from creditloom.operators import ordered
from creditloom.operators.bounded import collect_at_most
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.dedupe import first_per_key
from creditloom.operators.lookup import MAX_BROADCAST_ROWS, lookup_join
from creditloom.operators.ordered import order_rows
from tests.support import to_pandas, get_physical_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END AS key"
    )
    return spark.range(24_000).selectExpr("id", key_expr, "id * 7 % 11 AS amount")


def largest_partition_share(df: DataFrame) -> float:
    partition_ids = to_pandas(
        df.withColumn("partition", spark_partition_id())
    ).partition
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("group", [["key"], []])
def test_ordered_rows_match_window_functions(skewed, group):
    ordered_rows = (
        order_rows(skewed, ["id"], group)
        .with_previous("amount")
        .with_running_totals("amount")
    )
    window = Window.partitionBy(*group)
    expected_df = skewed.select(
        "*",
        lag("amount").over(window.orderBy("id")).alias("previous"),
        F.sum("amount").over(window.orderBy("id")).alias("running_amount"),
        F.sum("amount").over(window).alias("total_amount"),
    )
    assert to_sorted_tuples(
        ordered_rows.rows().withColumn("previous", col("previous.amount"))
    ) == to_sorted_tuples(expected_df)
    assert largest_partition_share(ordered_rows.rows()) < 0.2


def test_ordered_rows_are_shuffled_once(skewed, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ordered, "checkpoint", lambda df: plans.append(get_physical_plan(df)) or df
    )
    plan = get_physical_plan(
        order_rows(skewed, ["id"], ["key"]).with_running_totals("amount").rows()
    )
    # Ignore the broadcast subplan, which only sums the groups at partition boundaries.
    assert (
        "".join([*plans, plan.partition("BroadcastExchange")[0]]).count("Exchange ")
        == 1
    )


@pytest.mark.parametrize("size", [0, 1, 7, 8, 300])
def test_search_and_hash_lookups_on_literals(spark, size):
    evens = [2 * i for i in range(size)]
    id_col = col("id")
    count_col = count_below(lit(evens).cast("array<bigint>"), id_col, size)
    index_col = index_of([f"é{even}" for even in evens], concat(lit("é"), id_col))
    assert to_sorted_tuples(
        spark.range(-1, 610).select(id_col, count_col.alias("a"), index_col.alias("b"))
    ) == [
        (n, sum(even < n for even in evens), n // 2 if n in evens else None)
        for n in range(-1, 610)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, skewed, how, no_automatic_broadcast
):
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS found")
    joined_df = lookup_join(
        skewed,
        lookup_df,
        ["key"],
        table_rows=MAX_BROADCAST_ROWS + 1,
        spread_by="id",
        how=how,
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert largest_partition_share(joined_df) < 0.2


def test_first_per_key_applies_partial_limit_before_shuffle(skewed):
    plan_lines = get_physical_plan(first_per_key(skewed, ["key"], ["id"])).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_correlations_are_numerically_stable_and_null_for_zero_pairwise_variance(spark):
    rng, size = np.random.default_rng(4), 45_000
    pdf = pd.DataFrame({"a": rng.normal(size=size), "b": np.arange(size, dtype=float)})
    pdf["far"] = 1e9 + pdf.a + rng.normal(size=size)
    pdf["late"] = pdf.a.where(pdf.b > 40_000) ** 2
    pdf["step"] = np.where(pdf.b > 40_000, 0.1, 7.0)
    df = spark.createDataFrame(pdf).replace(np.nan, None).coalesce(2)
    expected_matrix = pdf.assign(far=pdf.far - 1e9).corr()
    for a, b, count, correlation in to_sorted_tuples(
        pairwise_correlations(df, list(pdf))
    ):
        assert count == len(pdf[[a, b]].dropna())
        expected = (
            None
            if (a, b) == ("late", "step")
            else pytest.approx(expected_matrix[a][b], abs=1e-7)
        )
        assert correlation == expected


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
