"""Encode categorical values as integers. Matching is exact, including case and whitespace."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

from creditloom.functions.literals import typed_literal

# Loan statuses that count as a default, and the lender's codes for three categorical columns.
DEFAULT_STATUSES = (
    "Charged Off",
    "Default",
    "Late (31-120 days)",
    "Does not meet the credit policy. Status:Charged Off",
)
GRADE_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}
HOME_OWNERSHIP_CODES = {"MORTGAGE": 3, "OWN": 2, "RENT": 1}
VERIFICATION_CODES = {"Verified": 2, "Source Verified": 1}


def default_label(status: Column) -> Column:
    """Return 1 for a default status and 0 otherwise, so loans still in repayment count as good."""
    return when(status.isin(*DEFAULT_STATUSES), 1).otherwise(0)


def encode_grade(grade: Column) -> Column:
    """Encode the grade as 1 (safest) to 7, or null if unknown. The model median-imputes nulls."""
    return _encode_category(grade, GRADE_CODES)


def encode_home_ownership(ownership: Column) -> Column:
    """Encode home ownership as 1 to 3 by increasing housing stability, or 0 for other values."""
    return zeroifnull(_encode_category(ownership, HOME_OWNERSHIP_CODES))


def encode_verification(status: Column) -> Column:
    """Return 2 if the income was verified, 1 if only its source was, and 0 otherwise."""
    return zeroifnull(_encode_category(status, VERIFICATION_CODES))


def _encode_category(category: Column, codes: Mapping[str, int]) -> Column:
    return typed_literal(codes, "map<string, int>")[category]
