"""Logistic scorecards, fitted or manually defined, and the column expressions that apply them."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    get,
    lit,
    posexplode,
    when,
)

from creditloom.functions.literals import (
    typed_literal,
    create_literal_df,
    to_sql_double,
)
from creditloom.functions.searching import index_of
from creditloom.operators.bounded import collect_at_most
from creditloom.schemas import NUMERIC_FEATURES

INTERCEPT = "intercept"
PURPOSE_PREFIX = "purpose_"
SCORECARD_SCHEMA = (
    "model_id bigint, feature string, fill_value double, center double, spread double, "
    "weight double"
)
MAX_SAVED_TERMS = 100_000

# Struct type used for scoring: ``base`` is the logit with every indicator at 0, and a purpose's
# offset is the amount added when its indicator is 1.
_SCORECARD_TYPE = "struct<base: double, offsets: array<double>, {}>".format(
    ", ".join(
        f"{n}: struct<fill: double, center: double, slope: double>"
        for n in NUMERIC_FEATURES
    )
)
# Contributions that overflow in opposite directions sum to NaN, which is treated as a logit of 0.
_LOGIT_SQL = "nanvl(_card.base + coalesce(get(_card.offsets, _level), 0) + {}, 0)".format(
    " + ".join(
        f"(coalesce({name}, _card.{name}.fill) - _card.{name}.center) * _card.{name}.slope"
        for name in NUMERIC_FEATURES
    )
)


class Term(NamedTuple):
    """One input of a scorecard. It contributes ``weight * ((x - center) / spread)`` to the logit.

    For a numeric feature x is the loan's value, or ``fill_value`` if that is null. For 'purpose_'
    followed by a purpose, x is 1 if the loan has exactly that purpose and 0 otherwise.
    """

    feature: str
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0

    @property
    def purpose(self) -> str | None:
        """The purpose that this term indicates, or ``None`` for a numeric feature."""
        is_indicator = self.feature.startswith(PURPOSE_PREFIX)
        return self.feature.removeprefix(PURPOSE_PREFIX) if is_indicator else None

    @property
    def scale(self) -> float:
        """The standardisation divisor: ``spread``, or 1 if ``spread`` is 0."""
        return self.spread or 1.0

    @property
    def slope(self) -> float:
        """The change in the logit per unit of x."""
        return self.weight / self.scale

    def standardize(self, x: float) -> float:
        """Center and scale ``x`` to get the model input."""
        return (x - self.center) / self.scale

    def input_sql(self) -> str:
        """Return a SQL expression that imputes and standardises this numeric feature."""
        imputed = f"coalesce({self.feature}, {to_sql_double(self.fill_value)})"
        return f"(({imputed} - {to_sql_double(self.center)}) / {to_sql_double(self.scale)})"

    def contribution(self, x: float) -> float:
        """Return the contribution of the value ``x`` to the logit."""
        return self.weight * self.standardize(x)


@dataclass(frozen=True)
class Scorecard:
    """A logistic model together with its preprocessing parameters.

    A model fitted on a single class has no terms and an infinite intercept: it predicts that class.
    """

    intercept: float
    terms: tuple[Term, ...] = ()

    def all_terms(self) -> tuple[Term, ...]:
        """Return all terms as they are stored, with the intercept first."""
        return (Term(INTERCEPT, weight=self.intercept), *self.terms)


def split_terms(terms: Sequence[Term]) -> tuple[list[Term], list[Term]]:
    """Split ``terms`` into numeric terms and purpose indicators, preserving order."""
    return [t for t in terms if t.purpose is None], [
        t for t in terms if t.purpose is not None
    ]


def load_scorecards(scorecards_df: DataFrame) -> dict[int, Scorecard]:
    """Load scorecards from ``SCORECARD_SCHEMA`` rows in model id order, skipping unknown terms."""
    terms = defaultdict(dict)
    for row in collect_at_most(scorecards_df, MAX_SAVED_TERMS, "scorecard terms"):
        terms[row.model_id][row.feature] = Term(*(row[name] for name in Term._fields))
    return {
        model_id: Scorecard(
            terms_by_name.get(INTERCEPT, Term(INTERCEPT)).weight,
            tuple(
                term
                for name, term in sorted(terms_by_name.items())
                if name in NUMERIC_FEATURES or term.purpose is not None
            ),
        )
        for model_id, terms_by_name in sorted(terms.items())
    }


def load_latest_scorecard(scorecards_df: DataFrame) -> tuple[int, Scorecard]:
    """Return the highest model id and its scorecard."""
    scorecards = load_scorecards(scorecards_df)
    if not scorecards:
        raise ValueError("no scorecard has been saved")
    return max(scorecards), scorecards[max(scorecards)]


def scorecard_to_df(
    spark: SparkSession, scorecard: Scorecard, model_id: int = 1
) -> DataFrame:
    """Convert a scorecard to a DataFrame that round-trips through ``load_scorecards``."""
    rows = [(model_id, *term) for term in scorecard.all_terms()]
    return create_literal_df(spark, rows, SCORECARD_SCHEMA)


def with_scores(features: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``prob_default``, which is non-null and within [0, 1] for any input."""
    return with_scores_by_card(features, [scorecard], lit(0))


def with_scores_by_card(
    features: DataFrame, scorecards: Sequence[Scorecard], index: Column
) -> DataFrame:
    """Add ``prob_default``, scoring each row with the scorecard at its ``index``.

    Scorecards are looked up in an array literal, so one short expression handles any number.
    """
    purposes = sorted(
        {term.purpose for scorecard in scorecards for term in scorecard.terms} - {None}
    )
    structs = [_scorecard_to_struct(scorecard, purposes) for scorecard in scorecards]
    scorecard = get(typed_literal(structs, f"array<{_SCORECARD_TYPE}>"), index)
    if len(scorecards) > 1:
        # A generator evaluates the lookup once. Inlining it makes a method too long for the JIT.
        scorecard = explode(array(scorecard))
    probability = expr(f"1 / (1 + exp(-{_LOGIT_SQL}))")
    scoring_df = features.withColumns(
        {"_card": scorecard, "_level": index_of(purposes, col("purpose"))}
    )
    return scoring_df.withColumn("prob_default", probability).drop("_card", "_level")


def build_model_inputs(terms: Sequence[Term]) -> Column:
    """Build an array of imputed, standardised inputs: numeric features, then indicators."""
    numeric, indicators = split_terms(terms)
    off, on = (
        typed_literal([t.standardize(x) for t in indicators], "array<double>")
        for x in (0, 1)
    )
    pos = index_of([term.purpose for term in indicators], col("purpose")) + 1
    one_hot = concat(
        F.slice(off, 1, pos - 1),
        F.slice(on, pos, 1),
        F.slice(off, pos + 1, len(indicators)),
    )
    values = expr(f"array({', '.join(term.input_sql() for term in numeric)})")
    return concat(values.cast("array<double>"), when(pos > 0, one_hot).otherwise(off))


def score_with_all_cards(
    features: DataFrame, scorecards: dict[int, Scorecard]
) -> DataFrame:
    """Score each row once per scorecard in one scan, adding ``model_id`` and ``prob_default``."""
    model_ids = posexplode(typed_literal(list(scorecards), "array<bigint>")).alias(
        "card_no", "model_id"
    )
    scored = with_scores_by_card(
        features.select("*", model_ids), list(scorecards.values()), col("card_no")
    )
    return scored.drop("card_no")


def _scorecard_to_struct(scorecard: Scorecard, purposes: Sequence[str]) -> dict:
    """Convert a scorecard to a dict matching ``_SCORECARD_TYPE``."""
    numeric_terms, indicators = split_terms(scorecard.terms)
    by_name = {name: Term(name) for name in NUMERIC_FEATURES} | {
        t.feature: t for t in numeric_terms
    }
    offsets = {term.purpose: term.slope for term in indicators}
    return {
        "base": scorecard.intercept + sum(term.contribution(0) for term in indicators),
        "offsets": [offsets.get(purpose) for purpose in purposes],
        **{
            name: {"fill": term.fill_value, "center": term.center, "slope": term.slope}
            for name, term in by_name.items()
        },
    }
