"""Select the most profitable loans subject to a budget, a risk ceiling and a small-business floor.

Expressed in rupees, all three limits are sums over the selected loans, so selection is a 0/1
knapsack problem with three constraints. The same aggregation-based algorithm is used at any scale:

1. ``bundles`` aggregates similar loans into bundles, tracking their amount, yield and risk ranges.
2. A task solves each problem over its bundles. The ranges give an upper bound that is valid for
   any split of the bundles. ``knapsack`` and ``tasks`` implement these calculations.
3. While the optimality gap is too large, the bundles that contribute to it are split and the
   loans are reaggregated. This typically takes two or three passes.

``whole_loans`` solves the integer problem this way, and ``relaxation`` solves its LP relaxation.
"""
