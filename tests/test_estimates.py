"""Test estimates against their error bounds and calibration against a reference isotonic fit."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from creditloom.features.quality import estimate_distinct_loans
from creditloom.model.evaluation import compute_auc, estimate_score_metrics
from creditloom.plans import book_statistics, data_checks, scoring, shared_sql
from creditloom.schemas import NUMERIC_FEATURES
from tests.exact_model import pairwise_auc
from tests.support import to_pandas, run_sql, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_auc_gives_half_credit_for_ties(spark):
    rows = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]
    assert (
        compute_auc(spark.createDataFrame(rows, "is_default int, prob_default double"))
        == 0.875
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    loans_pdf = to_pandas(run_sql("FROM booked_loans", data_dir))
    result_pdf = to_pandas(
        book_statistics.approx_feature_quantiles(spark, data_dir), ["feature", "pct"]
    )
    assert set(result_pdf.index) == {
        (f, p) for f in NUMERIC_FEATURES for p in (1, 5, 25, 50, 75, 95, 99)
    }
    for (feature, pct), row in result_pdf.iterrows():
        values = loans_pdf[feature].dropna()
        assert row.loans == len(values)
        if values.empty:
            assert np.isnan(row.estimate)
            continue
        target_rank = len(values) * pct / 100
        tolerance = 0.001 * len(values) + 1
        assert row.estimate in values.to_numpy()
        assert (values < row.estimate).sum() <= target_rank + tolerance
        assert (values <= row.estimate).sum() >= target_rank - tolerance


def test_distinct_estimates_are_exact_for_small_counts(spark, data_dir):
    expected = run_sql(
        """SELECT grouping(purpose) = 1 AS is_total, purpose, count(*) AS records,
                  count(DISTINCT id) AS loans, count(DISTINCT member_id) AS borrowers
           FROM raw_loan_data GROUP BY ROLLUP (purpose)""",
        data_dir,
    )
    assert to_sorted_tuples(
        data_checks.approx_distinct_loans(spark, data_dir)
    ) == to_sorted_tuples(expected)


def test_large_distinct_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    raw_df = spark.range(300_000).selectExpr(
        "string(id) AS id", "string(id DIV 3) AS member_id", "'car' AS purpose"
    )
    estimates, estimates_with_duplicates = (
        to_sorted_tuples(estimate_distinct_loans(df).select("loans", "borrowers"))
        for df in (raw_df, raw_df.union(raw_df).union(raw_df).repartition(5))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[0] == pytest.approx((300_000, 100_000), rel=0.05)


def test_approx_auc_is_within_tolerance_for_each_purpose(spark, data_dir):
    scored_pdf = to_pandas(run_sql(f"FROM {shared_sql.SCORED_LOANS}", data_dir)).fillna(
        {"purpose": "null"}
    )
    result_pdf = to_pandas(
        scoring.approx_auc_by_purpose(spark, data_dir).fillna({"purpose": "null"}),
        "purpose",
    )
    assert set(result_pdf.index) == set(scored_pdf.purpose)
    for purpose, loans_pdf in scored_pdf.groupby("purpose"):
        row = result_pdf.loc[purpose]
        defaults = loans_pdf.is_default.sum()
        assert (row.defaults, row.non_defaults) == (defaults, len(loans_pdf) - defaults)
        if 0 < defaults < len(loans_pdf):
            assert row.auc == pytest.approx(
                pairwise_auc(loans_pdf.is_default, loans_pdf.prob_default), abs=0.005
            )
        else:
            assert np.isnan(row.auc)


def test_auc_is_exact_for_scores_in_single_bin(spark):
    scored_df = spark.range(200).select(
        lit(None).cast("string").alias("purpose"),
        (col("id") >= 150).cast("int").alias("is_default"),
        (0.3 + col("id") * 1e-12).alias("prob_default"),
    )
    metrics_df = estimate_score_metrics(scored_df, "purpose")
    assert to_sorted_tuples(metrics_df.select("purpose", "defaults", "auc")) == [
        (None, 50, 1.0)
    ]


def test_calibration_matches_isotonic_regression(spark, data_dir):
    scored_pdf = to_pandas(
        run_sql(f"FROM {shared_sql.SCORED_LOANS}", data_dir), "loan_id"
    )
    blocks = []
    for score, labels in scored_pdf.groupby("prob_default").is_default:
        scores, defaults, loans = [score], labels.sum(), len(labels)
        while blocks and blocks[-1][1] / blocks[-1][2] > defaults / loans:
            previous = blocks.pop()
            scores, defaults, loans = (
                previous[0] + scores,
                previous[1] + defaults,
                previous[2] + loans,
            )
        blocks.append((scores, defaults, loans))
    pd_by_score = {
        score: defaults / loans
        for scores, defaults, loans in blocks
        for score in scores
    }

    result_pdf = to_pandas(scoring.recalibrate_scores(spark, data_dir), "loan_id")
    assert result_pdf.prob_default.equals(scored_pdf.prob_default)
    np.testing.assert_allclose(
        result_pdf.calibrated_pd, scored_pdf.prob_default.map(pd_by_score), atol=1e-12
    )
