"""Column names and schemas of the tables shared between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Header columns of a source CSV export.
EXPORT_COLUMNS = (
    "id",
    "member_id",
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "verification_status",
    "issue_d",
    "loan_status",
    "loan_desc",
    "purpose",
    "addr_state",
    "dti",
    "delinq_2yrs",
    "pub_rec",
    "revol_util",
)

# An export may omit these columns or add others; the feature build requires the remaining 16.
OPTIONAL_COLUMNS = ("member_id", "emp_title", "issue_d", "loan_desc", "addr_state")
REQUIRED_COLUMNS = tuple(
    name for name in EXPORT_COLUMNS if name not in OPTIONAL_COLUMNS
)

# Numeric features, in the order the model expects.
NUMERIC_FEATURES = (
    "int_rate",
    "installment",
    "annual_inc",
    "dti",
    "delinq_2yrs",
    "pub_rec",
    "revol_util",
    "term_months",
    "loan_amnt",
    "expected_interest",
    "grade_num",
    "home_ownership_num",
    "verification_num",
)

CANDIDATE_COLUMNS = (
    "loan_id",
    "loan_amnt",
    "purpose",
    "expected_interest",
    "prob_default",
)

CANDIDATE_SCHEMA = (
    "loan_id string, loan_amnt double, purpose string, expected_interest double, "
    "prob_default double"
)
DECISION_SCHEMA = f"run_id bigint, {CANDIDATE_SCHEMA}, approved int"
UPDATE_SCHEMA = (
    "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + ", ".join(f"{name} string" for name in REQUIRED_COLUMNS)
)


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{description} lack the columns: {', '.join(missing)}")
