"""Feature table statistics: class balance, default rates, drift and predictive power."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    grouping_id,
    inline,
    kll_merge_agg_double,
    lit,
    log,
    posexplode,
    when,
)

from creditloom.features.build import build_features
from creditloom.functions.literals import typed_literal, create_literal_df
from creditloom.functions.measures import sketch_merge_bucket, total
from creditloom.functions.parsing import parse_month
from creditloom.operators.correlation import pairwise_correlations
from creditloom.operators.distribution import column_name, long_form, with_decile_bins
from creditloom.schemas import NUMERIC_FEATURES

# Keeps the population stability index finite when a bin is empty in one of the datasets.
_MIN_BIN_FRACTION = 0.0001

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_KLL_SKETCH_SIZE = 16_384


def count_by_label(features: DataFrame) -> DataFrame:
    """Count loans per default label, in ascending label order."""
    return (
        features.groupBy("is_default")
        .agg(count("*").alias("loans"))
        .orderBy("is_default")
    )


def count_by_purpose(features: DataFrame) -> DataFrame:
    """Count loans per purpose, largest count first. Null purposes form their own group."""
    counts = features.groupBy("purpose").agg(count("*").alias("loans"))
    return counts.orderBy(desc("loans"), "purpose")


def build_default_rate_cube(features: DataFrame) -> DataFrame:
    """Compute default rates and capital by grade, term and purpose, with all subtotals.

    ``totalled`` is a bitmask of the rolled-up dimensions: grade (4), term (2) and purpose (1). The
    cube runs on pre-aggregated groups, so the loans are aggregated once rather than eight times.
    """
    dimensions = ["grade_num", "term_months", "purpose"]
    base_aggregates = features.groupBy(dimensions).agg(*_default_aggregates())
    return (
        base_aggregates.cube(dimensions)
        .agg(
            grouping_id().cast("int").alias("totalled"),
            *(F.sum(name).alias(name) for name in ("loans", "defaults", "capital")),
        )
        .select(
            "totalled", *dimensions, "loans", "defaults", _default_rate(), "capital"
        )
    )


def build_features_with_issue_month(raw_df: DataFrame) -> DataFrame:
    """Build features from raw records and add ``issue_month``, which is null if unparsable."""
    features = build_features(raw_df, keep=["issue_d"])
    return features.withColumn("issue_month", parse_month(col("issue_d"))).drop(
        "issue_d"
    )


def compute_vintage_default_rates(features: DataFrame) -> DataFrame:
    """Compute default rates by issue month and grade. Recent loans have had less time to default."""
    vintage_keys = ["issue_month", "grade_num"]
    return (
        features.groupBy(vintage_keys)
        .agg(*_default_aggregates(), avg("int_rate").alias("mean_int_rate"))
        .select(
            *vintage_keys,
            "loans",
            "defaults",
            _default_rate(),
            "capital",
            "mean_int_rate",
        )
    )


def estimate_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate numeric feature percentiles using KLL sketches, with rank error well below 0.1%."""
    sketches_sql = ", ".join(
        f"struct('{name}' AS feature, count({name}) AS loans,"
        f" kll_sketch_agg_double(double({name}), {_KLL_SKETCH_SIZE}) AS sketch)"
        for name in NUMERIC_FEATURES
    )
    # Add a placeholder row per feature so that all are reported even when the input is empty.
    placeholders = create_literal_df(
        features.sparkSession, zip(NUMERIC_FEATURES), "feature string"
    )
    ranks_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    estimates_sql = f"IF(loans > 0, kll_sketch_get_quantile_double(sketch, array({ranks_sql})), NULL)"
    return (
        features.withColumn("lane", sketch_merge_bucket())
        .groupBy("lane")
        .agg(expr(f"array({sketches_sql}) AS sketches"))
        .select(inline("sketches"))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            total("loans").alias("loans"),
            kll_merge_agg_double("sketch", _KLL_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr("feature", "loans", f"{estimates_sql} AS estimates")
        .select(
            "*",
            posexplode(typed_literal(percentiles, "array<int>")).alias("place", "pct"),
        )
        .selectExpr("feature", "pct", "loans", "estimates[place] AS estimate")
    )


def compute_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise-complete Pearson correlations among the numeric features and the label."""
    pairs = pairwise_correlations(features, sorted((*NUMERIC_FEATURES, "is_default")))
    return pairs.toDF("feature_a", "feature_b", "loans", "correlation")


def compute_information_value(features: DataFrame) -> DataFrame:
    """Compute the weight of evidence (WoE) per decile bin and the information value per feature.

    Both class counts in each bin are smoothed by adding 0.5, so single-class bins have finite WoE.
    """
    counts = (
        long_form(features, NUMERIC_FEATURES, keep=["is_default"])
        .groupBy("column_no", "value")
        .agg(count("*").alias("loans"), F.sum("is_default").alias("defaults"))
    )
    bins = (
        with_decile_bins(counts, ["column_no"], "loans")
        .groupBy(column_name(NUMERIC_FEATURES).alias("feature"), "bin_no")
        .agg(
            expr("sum(loans - defaults) AS good_loans"),
            F.sum("defaults").alias("defaults"),
        )
    )
    feature_window = Window.partitionBy("feature")
    good_fraction, bad_fraction = (
        (col(name) + 0.5) / F.sum(col(name) + 0.5).over(feature_window)
        for name in ("good_loans", "defaults")
    )
    woe_df = bins.withColumns(
        {
            "woe": log(good_fraction / bad_fraction),
            "surplus": good_fraction - bad_fraction,
        }
    )
    information_value = F.sum(col("surplus") * col("woe")).over(feature_window)
    return woe_df.withColumn("information_value", information_value).drop("surplus")


def compute_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index over baseline deciles, plus both means."""
    tagged_dfs = [
        df.select(*NUMERIC_FEATURES, lit(is_new).alias("is_new"))
        for is_new, df in enumerate((baseline_df, current_df))
    ]
    counts = (
        long_form(
            tagged_dfs[0].unionByName(tagged_dfs[1]), NUMERIC_FEATURES, keep=["is_new"]
        )
        .groupBy("column_no", "value")
        .agg(expr("sum(1 - is_new) AS old"), F.sum("is_new").alias("new"))
    )
    bins = (
        with_decile_bins(counts, ["column_no"], "old")
        .groupBy("column_no", "bin_no")
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            expr("sum(IF(old > 0, old * value, 0)) AS old_sum"),
            expr("sum(IF(new > 0, new * value, 0)) AS new_sum"),
        )
    )

    def bin_fraction(count_column: str) -> Column:
        total_loans = F.sum(count_column).over(Window.partitionBy("column_no"))
        return when(
            total_loans > 0,
            greatest(col(count_column) / total_loans, lit(_MIN_BIN_FRACTION)),
        )

    drift_metrics = (
        bins.withColumns({"a": bin_fraction("old"), "b": bin_fraction("new")})
        .groupBy("column_no")
        .agg(
            expr("sum((b - a) * ln(b / a)) AS psi"),
            expr("try_divide(sum(old_sum), sum(IF(bin_no >= 0, old, 0))) AS old_mean"),
            expr("try_divide(sum(new_sum), sum(IF(bin_no >= 0, new, 0))) AS new_mean"),
        )
    )
    feature_names = create_literal_df(
        baseline_df.sparkSession,
        enumerate(NUMERIC_FEATURES),
        "column_no int, feature string",
    )
    return feature_names.join(drift_metrics, "column_no", "left").drop("column_no")


def _default_aggregates() -> list[Column]:
    return [
        count("*").alias("loans"),
        F.sum("is_default").alias("defaults"),
        total("loan_amnt").alias("capital"),
    ]


def _default_rate() -> Column:
    return expr("defaults / loans").alias("default_rate")
