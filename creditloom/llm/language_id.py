"""Hierarchical language identification: predict the family, then the language within it.

Texts are represented as vectors of hashed character n-grams. One-vs-rest linear support vector
machines (SVMs) select the family. Within a family, one-vs-one SVMs vote on the language, which lets
each classifier focus on the few features that distinguish its two languages.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from creditloom.functions.literals import create_literal_df
from creditloom.llm.columns import apply_text_udf, with_struct_fields
from creditloom.llm.hashing import GOLDEN_GAMMA, to_code_points
from creditloom.operators.bounded import collect_at_most
from creditloom.operators.dedupe import top_n_per_key
from creditloom.sources.scratch import checkpoint

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 1_000
# Exceeds the number of languages, so a column with more distinct values is not a language column.
MAX_LABELS = 10_000

# ISO 639-1 codes of closely related languages. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_CHARS_AT_ONCE = 2**18
_LETTER = r"\p{L}"
# Maps ASCII letters to themselves and all other ASCII characters to a space.
_ASCII_NORMALIZATION_TABLE = np.array(
    [code if chr(code).isalpha() else 32 for code in range(128)], np.uint64
)

_SVM_COST = 10.0
_MAX_EPOCHS = 100
_TOLERANCE = 0.05
# Gives a confidence of 0.98 for a text exactly on an SVM's margin.
_SIGMOID_SLOPE = 4.0


@dataclass(frozen=True)
class LanguageClassifier:
    """A two-stage classifier. ``weights`` has a row per family, then per within-family pair."""

    families: Sequence[tuple[str, ...]]
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a confidence in [0, 1] that grows with the decision margins."""
        if not self.families or not regex.search(_LETTER, text):
            return UNDETERMINED, 0.0
        features = extract_text_features(text)
        margins = self.weights[: len(self.families)] @ features
        family = int(margins.argmax())
        family_margin = (
            margins[family] - np.delete(margins, family).max(initial=-np.inf)
        ) / 2

        languages = self.families[family]
        offset = len(self.families) + sum(
            len(f) * (len(f) - 1) // 2 for f in self.families[:family]
        )
        pair_margins = np.zeros((len(languages), len(languages)))
        for row, (i, j) in enumerate(combinations(range(len(languages)), 2), offset):
            pair_margins[i, j] = self.weights[row] @ features
        pair_margins -= pair_margins.T
        best_idx = np.lexsort(
            (-pair_margins.sum(axis=1), -(pair_margins > 0).sum(axis=1))
        )[0]
        min_pair_margin = np.delete(pair_margins[best_idx], best_idx).min(
            initial=np.inf
        )
        return languages[best_idx], _margin_to_confidence(
            family_margin
        ) * _margin_to_confidence(min_pair_margin)


def train_classifier(
    docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageClassifier:
    """Train on ``text`` and ``lang``, using at most ``texts_per_language`` full texts per language.

    Texts are sampled by hash and deduplicated. Rows with no language label or no letters are
    ignored. Each SVM is fitted in its own task, on at most twice ``texts_per_language`` feature
    vectors.
    """
    spark = docs.sparkSession
    labelled = docs.select("lang", "text").dropna()
    counts = dict(
        collect_at_most(labelled.groupBy("lang").count(), MAX_LABELS, "language labels")
    )
    fractions = [
        (lang, 2 * texts_per_language / count) for lang, count in counts.items()
    ]
    fractions = create_literal_df(spark, fractions, "lang string, share double")
    sampled = (
        labelled.join(broadcast(fractions), "lang")
        .withColumn("draw", xxhash64("text"))
        .filter(
            (col("draw") / 2.0**64 + 0.5 < col("share")) & col("text").rlike(_LETTER)
        )
        .dropDuplicates(["lang", "draw"])
    )
    features = apply_text_udf(
        lambda: lambda text: (extract_text_features(text),),
        "x array<float>",
        col("text"),
    )
    train_df = checkpoint(
        top_n_per_key(sampled, ["lang"], ["draw"], texts_per_language, "place").select(
            "lang", "place", features["x"].alias("x")
        )
    )

    observed_families = _group_by_family(
        [row.lang for row in train_df.filter("place = 1").collect()], families
    )
    assignments = [
        (classifier_id, lang, sign, max(texts_per_language // len(class_languages), 1))
        for classifier_id, class_pair in enumerate(_get_class_pairs(observed_families))
        for sign, class_languages in zip((1, -1), class_pair, strict=True)
        for lang in class_languages
    ]
    assignments = create_literal_df(
        spark, assignments, "machine int, lang string, sign int, quota int"
    )
    classifiers = (
        train_df.join(broadcast(assignments), "lang")
        .filter("place <= quota")
        .groupBy("machine")
        .applyInArrow(_fit_binary_classifier, "machine int, weights array<float>")
        .toArrow()
        .sort_by("machine")
    )
    weights = classifiers["weights"].combine_chunks().flatten().to_numpy()
    return LanguageClassifier(observed_families, weights.reshape(-1, 2**_FEATURE_BITS))


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and ``score``, predicted from the full ``text`` only, without a shuffle.

    Text that is null or has no letters gets ``und`` and 0, as does all text if the model had no
    training data. Tied votes are broken by the larger sum of margins, then by label order.
    Duplicate rows are preserved, and existing columns with the same names are replaced.
    """
    schema = "lang_pred string, score double"
    return with_struct_fields(
        docs, apply_text_udf(lambda: model.predict, schema, col("text"))
    )


def extract_text_features(text: str) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a unit vector."""
    padded = f" {text.lower()}" + " " * (_MAX_NGRAM_LENGTH - 1)
    counts = np.zeros(2**_FEATURE_BITS, np.int64)
    for start in range(0, len(padded) - _MAX_NGRAM_LENGTH + 1, _CHARS_AT_ONCE):
        code_points = to_code_points(
            padded[start : start + _CHARS_AT_ONCE + _MAX_NGRAM_LENGTH - 1]
        )
        code_points = np.where(
            code_points < 128,
            _ASCII_NORMALIZATION_TABLE.take(code_points, mode="clip"),
            code_points,
        )
        hashes = np.zeros(len(code_points) - _MAX_NGRAM_LENGTH + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (
                hashes + code_points[offset : offset + len(hashes)]
            ) * GOLDEN_GAMMA
            buckets = (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
            counts += np.bincount(buckets, minlength=len(counts))
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def fit_svm(
    vectors: Sequence[np.ndarray], labels: np.ndarray, cost: float = _SVM_COST
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Uses dual coordinate descent (Hsieh et al., 2008). All vectors are non-negative with unit norm,
    so no separate intercept is needed.
    """
    weights = np.zeros_like(vectors[0])
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(vectors)):
            vector, label = vectors[row], int(labels[row])
            dual = min(max(duals[row] + 1 - label * float(weights @ vector), 0.0), cost)
            if step := dual - duals[row]:
                weights += step * label * vector
                duals[row], max_step = dual, max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_by_lang = {
        lang: tuple(family) for family in families.values() for lang in family
    }
    langs_by_family = defaultdict(list)
    for lang in sorted(languages):
        langs_by_family[family_by_lang.get(lang, (lang,))].append(lang)
    return [tuple(members) for members in langs_by_family.values()]


def _get_class_pairs(
    families: Sequence[tuple[str, ...]],
) -> list[tuple[Sequence[str], Sequence[str]]]:
    """Return each SVM's positive and negative classes, in ``LanguageClassifier.weights`` order."""
    languages = [lang for family in families for lang in family]
    one_vs_rest = [
        (family, [x for x in languages if x not in family]) for family in families
    ]
    one_vs_one = [
        ([pos], [neg]) for family in families for pos, neg in combinations(family, 2)
    ]
    return one_vs_rest + one_vs_one


def _fit_binary_classifier(examples: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        examples, [("place", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    vectors = [examples["x"][row].values.to_numpy() for row in order]
    weights = fit_svm(vectors, examples["sign"].to_numpy()[order])
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


def _margin_to_confidence(margin: float) -> float:
    return float(1 + np.tanh(_SIGMOID_SLOPE * margin / 2)) / 2
