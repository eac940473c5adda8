"""Lending policy configuration: portfolio limits and credit guarantee terms."""

import math
from dataclasses import dataclass

# Default loan purpose that qualifies as priority-sector lending to small enterprises (MSME).
MSME_PURPOSE = "small_business"

# Names of the numeric policy fields.
LIMITS = ("budget", "risk_ceiling", "msme_floor", "retained_risk")


@dataclass(frozen=True)
class Policy:
    """Limits on a portfolio of approved loans. The defaults are the lender's standard policy.

    Attributes:
        budget: Maximum capital to lend, in rupees.
        risk_ceiling: Maximum capital-weighted mean default probability, after the guarantee.
        msme_floor: Minimum share of deployed capital that must go to small businesses.
        retained_risk: Share of a small-business loan's default probability retained by the
            lender; a credit guarantee covers the rest.
        msme_purposes: Loan purposes that identify a small-business loan, matched exactly.
    """

    budget: float = 50_000_000.0
    risk_ceiling: float = 0.10
    msme_floor: float = 0.015
    retained_risk: float = 0.20
    msme_purposes: tuple[str, ...] = (MSME_PURPOSE,)

    def __post_init__(self) -> None:
        for name in LIMITS:
            object.__setattr__(self, name, float(getattr(self, name)))
        if isinstance(self.msme_purposes, str):
            raise ValueError(
                "msme_purposes must be a list of purposes, not a single text"
            )
        object.__setattr__(self, "msme_purposes", tuple(self.msme_purposes))
        if not 0 <= self.budget < math.inf:
            raise ValueError(f"budget must be finite and at least 0, not {self.budget}")
        for name in ("risk_ceiling", "msme_floor", "retained_risk"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} must lie between 0 and 1, not {getattr(self, name)}"
                )


DEFAULT_POLICY = Policy()
