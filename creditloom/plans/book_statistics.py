"""Jobs that compute statistics on the loan book and its update feed."""

from pyspark.sql import DataFrame, SparkSession

from creditloom.features import statistics, updates
from creditloom.features.build import build_features
from creditloom.sources.inputs import read_input


def default_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked loans per default label, to check the class balance before training."""
    return statistics.count_by_label(read_input(spark, data_dir, "booked_loans"))


def purpose_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booked loans per purpose, largest first."""
    return statistics.count_by_purpose(read_input(spark, data_dir, "booked_loans"))


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate default rates and capital by grade, term and purpose, with all subtotals."""
    return statistics.build_default_rate_cube(
        read_input(spark, data_dir, "booked_loans")
    )


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by issue month and grade from the raw records."""
    raw = read_input(spark, data_dir, "raw_loan_data")
    return statistics.compute_vintage_default_rates(
        statistics.build_features_with_issue_month(raw)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of every numeric feature in one scan."""
    return statistics.estimate_quantiles(read_input(spark, data_dir, "booked_loans"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric features with each other and with the default label."""
    return statistics.compute_correlations(read_input(spark, data_dir, "booked_loans"))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the information value of each numeric feature against the default label."""
    return statistics.compute_information_value(
        read_input(spark, data_dir, "booked_loans")
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between booked and newly loaded loans."""
    new_features = build_features(read_input(spark, data_dir, "raw_loan_data"))
    return statistics.compute_drift(
        read_input(spark, data_dir, "booked_loans"), new_features
    )


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each loan's repayment status history (SCD Type 2) from the update feed."""
    return updates.build_status_history(read_input(spark, data_dir, "loan_updates"))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often loans move from one repayment status to another."""
    return updates.compute_roll_rates(read_input(spark, data_dir, "loan_updates"))
