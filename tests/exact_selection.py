"""Reference calculations for loan selection, computed in memory over all candidates."""

import numpy as np
import pandas as pd
import pytest

from creditloom.policy import Policy


def compute_knapsack_terms(candidates: pd.DataFrame, policy: Policy) -> pd.DataFrame:
    """Return the expected profit and constraint coefficients for each eligible candidate."""
    eligible = candidates[
        (candidates.loan_amnt > 0) & candidates.expected_interest.notna()
    ]
    is_msme = eligible.purpose == "small_business"
    risk = eligible.prob_default * np.where(is_msme, policy.retained_risk, 1)
    return pd.DataFrame(
        {
            "profit": eligible.expected_interest * (1 - risk),
            "capital": eligible.loan_amnt,
            "risk": (risk - policy.risk_ceiling) * eligible.loan_amnt,
            "floor": (policy.msme_floor - is_msme) * eligible.loan_amnt,
        }
    )
