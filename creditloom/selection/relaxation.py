"""LP relaxation of loan selection: maximum profit with fractional loans, and shadow prices.

For any shadow prices on the three constraints, the priced capacity plus each loan's surplus over
its priced usage is an upper bound on profit. The minimum of these dual bounds is the LP optimum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.functions.measures import total
from creditloom.functions.pricing import is_eligible
from creditloom.selection import tasks
from creditloom.selection.bundles import NEW_BUNDLES, refine
from creditloom.selection.problems import with_knapsack_terms


def solve_lp_relaxation(
    problem_loans: DataFrame, tolerance: float = 1e-6, new_bundles: int = NEW_BUNDLES
) -> DataFrame:
    """Return ``upper_bound``, ``value`` and the three ``prices`` per problem with an eligible loan.

    The LP optimum lies between ``value`` and ``upper_bound``, whose relative gap is at most
    ``tolerance``. ``problem_loans`` is scanned several times, so its source should be cached.
    """
    loans = with_knapsack_terms(problem_loans).withColumn("offered", is_eligible())
    _, solutions = refine(
        loans,
        lambda table: tasks.relax_bundles(table, tolerance, new_bundles),
        tasks.RELAXATION,
    )
    return solutions


def compute_surplus(problem_loans: DataFrame, shadow_prices: Sequence[float]) -> float:
    """Sum the positive surplus (profit minus priced constraint usage) over eligible loans."""
    usage_cost = sum(
        col(name) * price
        for name, price in zip(tasks.USAGE, shadow_prices, strict=True)
    )
    surplus = col("profit") - usage_cost
    loans = with_knapsack_terms(problem_loans.filter(is_eligible()))
    return loans.agg(total(surplus, where=surplus > 0)).first()[0]
