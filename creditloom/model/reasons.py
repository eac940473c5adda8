"""Reason codes: the features that contribute most to a loan's default risk."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, posexplode, sort_array

from creditloom.functions.literals import typed_literal, to_sql_double
from creditloom.model.scorecard import Scorecard, Term, split_terms

# ``relief`` is the negated contribution, so the top reason sorts first; ``term_no`` breaks ties.
_REASONS_TYPE = "array<struct<relief: double, term_no: int>>"


def get_top_reasons(features: DataFrame, scorecard: Scorecard, n: int = 3) -> DataFrame:
    """Return the ``n`` terms that increase each loan's logit most, breaking ties by term name.

    Terms are ranked within each row, so no shuffle is needed.
    """
    names = sorted(term.feature for term in scorecard.terms)
    term_ids = {name: i for i, name in enumerate(names)}
    numeric, indicators = split_terms(scorecard.terms)
    reasons = concat(
        _numeric_reasons(numeric, term_ids), _purpose_reasons(indicators, term_ids, n)
    )
    top_reasons = posexplode(F.slice(sort_array(reasons), 1, n)).alias(
        "place", "reason"
    )
    return (
        features.select("loan_id", top_reasons)
        .filter("reason.relief < 0")
        .select(
            "loan_id",
            (col("place") + 1).alias("place"),
            typed_literal(names, "array<string>")[col("reason.term_no")].alias(
                "feature"
            ),
            (-col("reason.relief")).alias("contribution"),
        )
    )


def _numeric_reasons(terms: Sequence[Term], term_ids: Mapping[str, int]) -> Column:
    reasons = ", ".join(
        f"struct(-({to_sql_double(term.weight)} * {term.input_sql()}), {term_ids[term.feature]})"
        for term in terms
    )
    return expr(f"array({reasons})").cast(_REASONS_TYPE)


def _purpose_reasons(
    indicators: Sequence[Term], term_ids: Mapping[str, int], n: int
) -> Column:
    """Look up the top ``n`` indicator reasons, which depend only on the loan's purpose."""

    def to_reason(term: Term, x: int) -> tuple[float, int]:
        return -term.contribution(x), term_ids[term.feature]

    def take_top_n(reasons: Iterable[tuple[float, int]]) -> list[dict]:
        return [
            {"relief": sort_key, "term_no": i} for sort_key, i in sorted(reasons)[:n]
        ]

    # Keep one extra, because each purpose replaces its own indicator's x=0 reason with x=1.
    baseline = set(sorted(to_reason(term, 0) for term in indicators)[: n + 1])
    by_purpose = {
        term.purpose: take_top_n(
            (baseline - {to_reason(term, 0)}) | {to_reason(term, 1)}
        )
        for term in indicators
    }
    matched = typed_literal(by_purpose, f"map<string, {_REASONS_TYPE}>")[col("purpose")]
    return coalesce(matched, typed_literal(take_top_n(baseline), _REASONS_TYPE))
