"""Jobs that preprocess features and train and validate the loan default model."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom.features.build import build_features
from creditloom.features.statistics import build_features_with_issue_month
from creditloom.functions.literals import create_literal_df
from creditloom.model import preparation, splits, training
from creditloom.model.evaluation import compute_auc, estimate_score_metrics
from creditloom.model.per_purpose import fit_per_purpose
from creditloom.model.scorecard import (
    build_model_inputs,
    load_latest_scorecard,
    scorecard_to_df,
    with_scores,
)
from creditloom.plans import stages
from creditloom.sources.inputs import read_input
from creditloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def purpose_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each booked loan's purpose in sparse form, dropping the first category."""
    return preparation.sparse_purpose_indicators(_read_booked_loans(spark, data_dir))


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the booked loans' missing numeric features with the exact column median."""
    loans = _read_booked_loans(spark, data_dir)
    return preparation.fill_missing(loans, preparation.feature_medians(loans))


def design_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the booked loans' design matrix and store each input's median, mean and scale."""
    loans = _read_booked_loans(spark, data_dir)
    training_set = preparation.TrainingSet(loans)
    (terms,) = training_set.input_terms([training_set.parts])
    preprocessing_params = create_literal_df(
        spark,
        [
            (i, t.feature, t.fill_value, t.center, t.spread)
            for i, t in enumerate(terms, start=1)
        ],
        "input_no int, feature string, fill_value double, center double, spread double",
    )
    Warehouse(spark, output).table("model_inputs").replace(preprocessing_params)
    return loans.select(
        "loan_id", "is_default", build_model_inputs(terms).alias("inputs")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the booked loans 80/20 into training and test sets, stratified by label."""
    labels = _read_booked_loans(spark, data_dir).select("loan_id", "is_default")
    return splits.with_subsets(labels)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the booked loans to five shuffled folds, stratified by label."""
    labels = _read_booked_loans(spark, data_dir).select("loan_id", "is_default")
    return splits.with_folds(labels)


def fit_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on all booked loans and return its weights (empty for single-class data)."""
    scorecard = training.fit_on_all(_read_booked_loans(spark, data_dir))
    terms = scorecard.all_terms() if math.isfinite(scorecard.intercept) else ()
    weights = [(term.feature, term.weight) for term in terms]
    return create_literal_df(spark, weights, "feature string, weight double")


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default model on 80% of the booked loans and return holdout scores and AUC."""
    holdout = training.score_holdout(_read_booked_loans(spark, data_dir))
    return holdout.withColumn("auc", lit(compute_auc(holdout)).cast("double"))


def train_default_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the holdout AUC and store an out-of-fold default probability for every booked loan."""
    return stages.store_predictions(
        Warehouse(spark, output), _read_booked_loans(spark, data_dir)
    )


def score_new_loans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the default model, then reload it to score the newly ingested raw records."""
    warehouse = Warehouse(spark, output)
    model_table = warehouse.table("default_model")
    scores_table = warehouse.table("new_loan_scores")
    model_table.replace(
        scorecard_to_df(spark, training.fit_on_all(_read_booked_loans(spark, data_dir)))
    )

    _, scorecard = load_latest_scorecard(model_table.read())
    new_loans = preparation.finite_features(
        build_features(read_input(spark, data_dir, "raw_loan_data"))
    )
    scores_table.replace(
        with_scores(new_loans, scorecard).select("loan_id", "prob_default")
    )
    return scores_table.read()


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the default model's regularization strength with five-fold cross-validation."""
    return training.cross_validate_penalties(_read_booked_loans(spark, data_dir))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on raw records from earlier issue years and test on each subsequent year."""
    raw = read_input(spark, data_dir, "raw_loan_data")
    return training.validate_out_of_time(build_features_with_issue_month(raw))


def nonlinear_challenger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the same holdout set with logistic regression and a random forest; store both AUCs."""
    holdout = training.challenge_on_holdout(_read_booked_loans(spark, data_dir))
    scored = holdout.unpivot(
        "is_default", ["logistic_pd", "challenger_pd"], "model", "prob_default"
    )
    metrics_table = Warehouse(spark, output).table("challenger_quality")
    metrics_table.replace(estimate_score_metrics(scored, "model", max_error=0.0005))
    for row in metrics_table.read().collect():
        log.info("holdout AUC of %s: %s", row.model, row.auc)
    return holdout


def purpose_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate default model for each loan purpose to compare risk drivers."""
    return fit_per_purpose(_read_booked_loans(spark, data_dir))


def _read_booked_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "booked_loans")
