"""Jobs that apply the saved scorecards and evaluate the stored scores."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.model import evaluation
from creditloom.model.calibration import with_calibrated_pd
from creditloom.model.reasons import get_top_reasons
from creditloom.model.scorecard import (
    load_scorecards,
    load_latest_scorecard,
    score_with_all_cards,
)
from creditloom.sources.inputs import read_input


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every booked loan's default probability with each saved scorecard."""
    scorecards = load_scorecards(read_input(spark, data_dir, "saved_models"))
    scored = score_with_all_cards(
        read_input(spark, data_dir, "booked_loans"), scorecards
    )
    return scored.select("model_id", "loan_id", "prob_default")


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved scorecards on the booked loans by AUC, loss and calibration."""
    saved_models = read_input(spark, data_dir, "saved_models")
    scored = score_with_all_cards(
        read_input(spark, data_dir, "booked_loans"), load_scorecards(saved_models)
    )
    metrics = evaluation.compute_score_metrics(scored, ["model_id"])
    return (
        saved_models.select("model_id")
        .distinct()
        .join(metrics, "model_id", "left")
        .fillna({"loans": 0})
        .select(
            "model_id",
            "loans",
            "mean_score",
            "default_rate",
            "brier",
            "log_loss",
            "auc",
        )
    )


def reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booked loan's top three risk-increasing features under the latest scorecard."""
    _, scorecard = load_latest_scorecard(read_input(spark, data_dir, "saved_models"))
    return get_top_reasons(read_input(spark, data_dir, "booked_loans"), scorecard)


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the stored scores."""
    metrics = evaluation.compute_score_metrics(_read_scored_loans(spark, data_dir))
    return metrics.select("defaults", "non_defaults", "auc")


def approx_auc_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of the stored scores per loan purpose, to within 0.005."""
    metrics = evaluation.estimate_score_metrics(
        _read_scored_loans(spark, data_dir), "purpose"
    )
    return metrics.select("purpose", "defaults", "non_defaults", "auc")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC curve of the stored scores, with one point per distinct score."""
    return evaluation.compute_roc_points(_read_scored_loans(spark, data_dir))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by score decile."""
    return evaluation.compute_decile_calibration(_read_scored_loans(spark, data_dir))


def cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics and accepted capital at each default probability cutoff."""
    return evaluation.evaluate_cutoffs(_read_scored_loans(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the stored scores to observed default rates with a non-decreasing mapping."""
    calibrated = with_calibrated_pd(_read_scored_loans(spark, data_dir))
    return calibrated.select("loan_id", "prob_default", "calibrated_pd")


def _read_scored_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    booked_loans = read_input(spark, data_dir, "booked_loans")
    return evaluation.join_scores(
        booked_loans, read_input(spark, data_dir, "loan_scores")
    )
