"""Model evaluation metrics for loans with ``is_default`` and ``prob_default`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from creditloom.functions.measures import total
from creditloom.operators.lookup import lookup_join
from creditloom.operators.ordered import order_rows
from creditloom.sources.scratch import checkpoint

# Clip probabilities so that one confidently wrong prediction cannot make the log loss infinite.
_MIN_PROBABILITY = 1e-9

_SCORE_BINS = 8_192

# Aggregate expressions over per-score counts of defaults and non-defaults.
_LOAN_COUNT_SQL = "sum(defaults + non_defaults)"
_PAIR_COUNT_SQL = "double(sum(defaults)) * sum(non_defaults)"
_AUC_SQL = f"try_divide(sum(defaults * (running_non_defaults - non_defaults / 2)), {_PAIR_COUNT_SQL})"


def join_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join features to their non-null ``prob_default`` on ``loan_id``.

    Both tables grow with the loan portfolio. Based on their compressed size, Spark would broadcast
    one of them even at millions of rows, so the hint forces a sort-merge join.
    """
    valid_scores = scores.select("loan_id", "prob_default").filter(
        "prob_default IS NOT NULL"
    )
    return features.join(valid_scores.hint("merge"), "loan_id")


def compute_score_metrics(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, calibration, Brier score, log loss and exact AUC, per group or overall.

    AUC is the fraction of (default, non-default) pairs in which the default scores higher, with
    ties counting as half. It uses cumulative counts over distinct scores to avoid forming pairs.
    """

    def weighted_mean(default_expr: str, non_default_expr: str) -> Column:
        weighted_sum = (
            f"sum(defaults * {default_expr} + non_defaults * {non_default_expr})"
        )
        return expr(f"{weighted_sum} / {_LOAN_COUNT_SQL}")

    def neg_log(probability: str) -> str:
        return f"-ln(greatest({probability}, {_MIN_PROBABILITY}))"

    return (
        _with_cumulative_counts(_class_counts(scored, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(
            total(expr("defaults + non_defaults")).alias("loans"),
            *_auc_aggregates(),
            weighted_mean("prob_default", "prob_default").alias("mean_score"),
            weighted_mean("1", "0").alias("default_rate"),
            weighted_mean("pow(1 - prob_default, 2)", "pow(prob_default, 2)").alias(
                "brier"
            ),
            weighted_mean(neg_log("prob_default"), neg_log("1 - prob_default")).alias(
                "log_loss"
            ),
        )
    )


def compute_auc(scored: DataFrame) -> float | None:
    """Return the exact AUC over all rows, or ``None`` if either class is missing."""
    return compute_score_metrics(scored).select("auc").first().auc


def estimate_score_metrics(
    scored: DataFrame, group_col: str, max_error: float = 0.005
) -> DataFrame:
    """Compute counts, mean score, Brier score and AUC (to within ``max_error``) per ``group_col``.

    Scores are binned to keep the shuffle and window partitions small. Pairs within a bin count as
    ties, which bounds the error. Groups whose bound exceeds ``max_error`` fall back to exact AUC.
    """
    # Wrap the key in a struct to make joins null-safe.
    segmented = scored.withColumn("segment", struct(group_col))
    score_bin = floor(sqrt("prob_default") * _SCORE_BINS).alias("score_bin")
    bins = segmented.groupBy(group_col, score_bin).agg(
        *_class_count_aggregates(),
        expr("sum(prob_default) AS scores"),
        expr("sum(pow(prob_default - is_default, 2)) AS squared_errors"),
        expr("min(prob_default) < max(prob_default) AS mixed"),
    )
    cumulative_window = Window.partitionBy(group_col).orderBy("score_bin")
    ambiguous_pairs = "sum(IF(mixed, double(defaults) * non_defaults, 0))"
    estimates = checkpoint(
        bins.withColumn(
            "running_non_defaults", F.sum("non_defaults").over(cumulative_window)
        )
        .groupBy(group_col)
        .agg(
            expr(f"{_LOAN_COUNT_SQL} AS loans"),
            *_auc_aggregates(),
            expr(f"sum(scores) / {_LOAN_COUNT_SQL} AS mean_score"),
            expr(f"sum(squared_errors) / {_LOAN_COUNT_SQL} AS brier"),
            expr(
                f"try_divide({ambiguous_pairs} / 2, {_PAIR_COUNT_SQL}) AS error_bound"
            ),
        )
        .withColumn("segment", struct(group_col))
    )
    fallback_df = estimates.filter(col("error_bound") > max_error).select("segment")
    if num_groups := fallback_df.count():
        counts = _class_counts(segmented, ["segment"])
        counts = lookup_join(
            counts,
            fallback_df,
            ["segment"],
            table_rows=num_groups,
            spread_by="prob_default",
            how="inner",
        )
        exact_auc = (
            _with_cumulative_counts(counts, ["segment"])
            .groupBy("segment")
            .agg(expr(_AUC_SQL).alias("exact"))
        )
        estimates = estimates.join(exact_auc, "segment", "left")
        estimates = estimates.withColumn("auc", coalesce("exact", "auc"))
    return estimates.drop("segment", "error_bound", "exact")


def compute_roc_points(scored: DataFrame) -> DataFrame:
    """Return one ROC point per distinct score, treating scores >= ``threshold`` as positive."""
    true_positives = expr("total_defaults - running_defaults + defaults")
    false_positives = expr("total_non_defaults - running_non_defaults + non_defaults")
    return _with_cumulative_counts(_class_counts(scored)).select(
        col("prob_default").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "total_defaults").alias("tpr"),
        try_divide(false_positives, "total_non_defaults").alias("fpr"),
    )


def compute_decile_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates per decile, breaking ties by ``loan_id``."""
    loans = scored.select(
        "prob_default", "loan_id", "is_default", lit(1).alias("loans")
    )
    ranked = order_rows(loans, ["prob_default", "loan_id"]).with_running_totals(
        "loans", "is_default"
    )
    return (
        ranked.rows()
        .groupBy(
            expr("int(10 * (running_loans - 1) DIV total_loans + 1)").alias("decile")
        )
        .agg(
            count("*").alias("loans"),
            F.sum("is_default").alias("defaults"),
            F.min("prob_default").alias("min_score"),
            F.max("prob_default").alias("max_score"),
            avg("prob_default").alias("mean_score"),
            avg("is_default").alias("default_rate"),
            expr(
                "try_divide(avg(is_default), max(total_is_default / total_loans)) AS lift"
            ),
        )
    )


def evaluate_cutoffs(scored: DataFrame) -> DataFrame:
    """Report the outcome of rejecting loans that score at or above each cutoff from 1% to 99%.

    Loans are pre-aggregated by the highest cutoff that rejects them, leaving about 100 rows.
    """
    # Floating-point error can push the product across an integer, so compare the score directly.
    nearest_pct = "rint(prob_default * 100)"
    max_cutoff = expr(f"int({nearest_pct}) - int(prob_default < {nearest_pct} / 100)")
    bands = scored.groupBy(max_cutoff.alias("reach")).agg(
        *_class_count_aggregates(), F.sum("loan_amnt").alias("capital")
    )
    # An empty band keeps every cutoff in the report when no loan has a score.
    empty_band = scored.sparkSession.range(1, numPartitions=1).selectExpr("0 AS reach")
    is_rejected = col("reach") >= col("cutoff_pct")
    outcomes = (
        bands.unionByName(empty_band, allowMissingColumns=True)
        .withColumn("cutoff_pct", explode(sequence(lit(1), lit(99))))
        .groupBy("cutoff_pct")
        .agg(
            total("defaults", where=is_rejected).alias("rejected_defaults"),
            total("non_defaults", where=is_rejected).alias("rejected_good"),
            total("defaults", where=~is_rejected).alias("accepted_defaults"),
            total("non_defaults", where=~is_rejected).alias("accepted_good"),
            total("capital", where=~is_rejected).alias("accepted_capital"),
        )
    )

    def compute_rate(count_col: str, complement_col: str) -> Column:
        return try_divide(count_col, col(count_col) + col(complement_col))

    return outcomes.select(
        "cutoff_pct",
        "rejected_defaults",
        "rejected_good",
        "accepted_defaults",
        "accepted_good",
        compute_rate("rejected_defaults", "rejected_good").alias("reject_precision"),
        compute_rate("rejected_defaults", "accepted_defaults").alias("reject_recall"),
        compute_rate("accepted_defaults", "accepted_good").alias(
            "accepted_default_rate"
        ),
        "accepted_capital",
    )


def _class_count_aggregates() -> list[Column]:
    return [
        F.sum("is_default").alias("defaults"),
        expr("sum(1 - is_default) AS non_defaults"),
    ]


def _class_counts(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    return scored.groupBy(*group_cols, "prob_default").agg(*_class_count_aggregates())


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    ordered = order_rows(counts, ["prob_default"], group_cols)
    return ordered.with_running_totals("defaults", "non_defaults").rows()


def _auc_aggregates() -> list[Column]:
    return [
        total("defaults").alias("defaults"),
        total("non_defaults").alias("non_defaults"),
        expr(_AUC_SQL).alias("auc"),
    ]
