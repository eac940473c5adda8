"""Score toxicity with a weighted lexicon that handles obfuscated spellings.

Texts and terms go through the same normalization, so homoglyphs and leetspeak do not affect
matching. An Aho-Corasick automaton finds all terms and exception phrases in a single pass. The
weights of matches not covered by an exception are summed and divided by the text length.
"""

import re
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    left,
    lit,
    log,
    log2,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from creditloom.functions.literals import create_literal_df
from creditloom.functions.measures import total
from creditloom.llm.bloom import BlockedBloom
from creditloom.llm.columns import apply_text_udf, with_struct_fields
from creditloom.operators.dedupe import first_per_key
from creditloom.operators.lookup import lookup_join
from creditloom.sources.scratch import stored

# Benign uses of English words that can also be insults.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)
MAX_TERMS = 50_000

# Lowercase Cyrillic and Greek letters mapped to their Latin homoglyphs.
_HOMOGLYPHS = {
    **dict(zip("авеікмнорстухјѕԁԛԝ", "abeikmhopctyxjsdqw", strict=True)),
    **dict(zip("αβεζηικμνορτυχ", "abezhikmvoptux", strict=True)),
}
# Leetspeak digits and symbols. "1" can mean "i" or "l", so all three normalize to "i".
_LEET_SUBSTITUTIONS = dict(zip("013456789@$l", "oieasgtbgasi", strict=True))
# Soft hyphen and zero-width characters.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_NON_LATIN_PATTERN = re.compile("[^\x00-\x7fß-öø-ɏ]")
_DIGITS_AND_SYMBOLS_PATTERN = re.compile(rb"[0-9@$]+")
_ASCII_FOLDING = bytes(
    ord(_LEET_SUBSTITUTIONS.get(c, c if c.isalnum() or not c.isascii() else " "))
    for c in map(chr, range(256))
)

# Smoothing added to every word count so that one low-weight term does not flag a very short text.
_PRIOR_WORDS = 50
_STEM_LENGTHS = (4, 5, 6)
_MIN_RATE_RATIO = 10.0
_MIN_EVIDENCE = 6.0
_HALF_WEIGHT_EVIDENCE = 10.0
_MIN_BENIGN_COUNT = 3
_DENSITY_STEPS_PER_DOUBLING = 16


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in ``*`` matches as a prefix.

    A text whose weight per word equals ``threshold`` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    threshold: float = 0.005


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``hits``, ``density`` (weight per word), ``score`` (0 to 1) and ``predicted`` (0 or 1).

    The score depends only on the full ``text``; null or empty text scores 0. If several terms start
    at the same word, the highest weight is used. A score of exactly 0.5 is toxic. Requires no
    shuffle, preserves duplicate rows and overwrites existing columns with the same names.
    """
    density = col("density")
    return (
        with_struct_fields(docs, _measure_toxicity(col("text"), lexicon))
        .withColumn("score", density / (density + lexicon.threshold))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Drop the rows that ``score_toxicity`` classifies as toxic, leaving the schema unchanged."""
    return docs.filter(
        _measure_toxicity(col("text"), lexicon)["density"] < lexicon.threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms, weights, additional exceptions and the threshold from all labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``. Null ids and labels are ignored, and conflicting labels
    resolve to toxic. Terms are words and prefixes that are far more frequent in toxic texts; the
    top ``max_terms`` by log-likelihood ratio are kept. If either class is missing, the lexicon is
    empty and every text scores 0.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = stored(
        doc_labels.agg(F.max(col("toxic") == 1).alias("toxic")), "toxic-labels"
    )
    candidates, _ = BlockedBloom.of(
        doc_labels.withColumn("key", _doc_id_join_key()), "key"
    ).split(docs, _doc_id_join_key())
    normalized = apply_text_udf(
        lambda: lambda text: (normalize_text(text),), "text string", col("text")
    )["text"]
    texts = candidates.select("doc_id", "text")
    examples = lookup_join(
        texts,
        doc_labels,
        ["doc_id"],
        table_rows=doc_labels.count(),
        spread_by="text",
        how="inner",
    )
    examples = stored(examples.withColumn("text", normalized), "toxic-examples")

    word_counts = stored(_word_counts(examples), "toxic-words")
    weights = _learn_term_weights(word_counts, max_terms)
    lexicon = Lexicon(
        weights, (*exceptions, *_find_benign_words(word_counts, weights, max_terms))
    )
    return replace(lexicon, threshold=_find_best_threshold(examples, lexicon))


def normalize_text(text: str) -> str:
    """Return lowercase, single-spaced words with homoglyphs and leetspeak normalized."""
    encoded = _NON_LATIN_PATTERN.sub(
        _to_latin, unicodedata.normalize("NFKC", text).lower()
    ).encode()
    words = (
        _DIGITS_AND_SYMBOLS_PATTERN.sub(_normalize_digits_and_symbols, encoded)
        .translate(_ASCII_FOLDING)
        .split()
    )
    return b" ".join(words).decode()


def _to_latin(match: re.Match) -> str:
    char = match.group()
    if unicodedata.category(char)[0] in "LMN":
        return _HOMOGLYPHS.get(char, char)
    return "" if char in _INVISIBLE_CHARS else " "


def _normalize_digits_and_symbols(match: re.Match) -> bytes:
    """Keep digits next to a letter and symbols before one. Replace standalone numbers with 2."""
    text, run = match.string, match.group()
    if text[match.end() : match.end() + 1].translate(_ASCII_FOLDING).strip():
        return run
    if (
        text[max(match.start() - 1, 0) : match.start()]
        .translate(_ASCII_FOLDING)
        .strip()
    ):
        return run.rstrip(b"@$")
    return b"2" if run.strip(b"@$") else b""


def _measure_toxicity(text: Column, lexicon: Lexicon) -> Column:
    return apply_text_udf(
        lambda: _build_matcher(lexicon), "hits bigint, density double", text
    )


def _build_matcher(lexicon: Lexicon) -> Callable[[str], tuple[int, float]]:
    automaton = ahocorasick.Automaton()
    for phrase, weight in [
        *lexicon.weights.items(),
        *((p, None) for p in lexicon.exceptions),
    ]:
        if normalized := normalize_text(phrase):
            pattern = f" {normalized}" if phrase.endswith("*") else f" {normalized} "
            automaton.add_word(pattern, (len(pattern), weight))

    def score_text(text: str) -> tuple[int, float]:
        padded = f" {normalize_text(text)} "
        max_weights, excluded = {}, set()
        for end, (length, weight) in automaton.iter(padded) if len(automaton) else ():
            start = end - length + 1
            if weight is None:
                excluded.update(range(start, end))
            else:
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        weights = [
            weight for start, weight in max_weights.items() if start not in excluded
        ]
        return len(weights), sum(weights) / (padded.count(" ") - 1 + _PRIOR_WORDS)

    automaton.make_automaton()
    return score_text


def _doc_id_join_key() -> Column:
    """Cast ``doc_id`` to string so that documents and labels share a join key type."""
    return col("doc_id").cast("string")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Return each word's ``clean`` and ``toxic`` counts and its min and max toxic document ids.

    To keep repetition from making ordinary words look toxic, toxic occurrences are counted once
    per distinct trigram, and near-duplicate toxic documents, which usually share a MinHash, are
    deduplicated.
    """
    words = col("words")
    tokenized = examples.select("doc_id", "toxic", split("text", " ").alias("words"))

    def with_context_hash(word: Column, index: Column) -> Column:
        context_hash = xxhash64(get(words, index - 1), word, get(words, index + 1))
        return struct(word.alias("word"), context_hash.alias("context"))

    contexts = transform(words, with_context_hash)
    minhash_df = tokenized.filter("toxic").withColumn(
        "smallest", array_min(contexts["context"])
    )
    toxic_words = (
        first_per_key(minhash_df, ["smallest"], ["doc_id", "words"])
        .select("doc_id", inline(contexts))
        .groupBy("word", "context")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    clean_words = tokenized.filter("NOT toxic").select(explode(words).alias("word"))
    occurrences = (
        toxic_words.drop("context")
        .unionByName(clean_words, allowMissingColumns=True)
        .filter("word != ''")
    )
    return occurrences.groupBy("word").agg(
        F.count("doc_id").alias("toxic"),
        count_if(isnull("doc_id")).alias("clean"),
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
    )


def _explode_candidate_terms(words: DataFrame) -> DataFrame:
    """Explode each word into one row per candidate term: the word itself and its prefixes."""
    stems = (
        when(F.length("word") >= length, concat(left("word", lit(length)), lit("*")))
        for length in _STEM_LENGTHS
    )
    return words.withColumn("term", explode(array("word", *stems))).dropna(
        subset="term"
    )


def _learn_term_weights(word_counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Weight terms from 0 to 1 by the log-likelihood ratio of their toxic and clean frequencies.

    A prefix cannot qualify through words that are already terms. Otherwise it would pass their
    weight on to rare clean words with the same prefix. Frequent clean words become exceptions.
    """
    total_toxic, total_clean = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not (total_toxic and total_clean):
        return {}
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (total_toxic + total_clean)
    llr = sum(
        zeroifnull(count * log(count / class_total / pooled_rate))
        for count, class_total in ((toxic, total_toxic), (clean, total_clean))
    )

    def meets_rate_ratio(toxic: Column, clean: Column) -> Column:
        return toxic / total_toxic >= _MIN_RATE_RATIO * clean / total_clean

    is_significant = (
        expr("first < last") & meets_rate_ratio(toxic, clean) & (llr > _MIN_EVIDENCE)
    )
    residual_counts = (
        total(count, where=~col("is_settled")) for count in (toxic, clean)
    )
    terms = (
        _explode_candidate_terms(
            word_counts.withColumn("is_settled", is_significant | _is_benign())
        )
        .groupBy("term")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            meets_rate_ratio(*residual_counts).alias("fits_others"),
        )
        .filter(is_significant & col("fits_others"))
        .select("term", (llr - _MIN_EVIDENCE).alias("surplus"))
    )
    top_terms = terms.orderBy(desc("surplus"), "term").limit(max_terms).collect()
    return {
        term: margin / (margin + _HALF_WEIGHT_EVIDENCE) for term, margin in top_terms
    }


def _is_benign() -> Column:
    return (col("toxic") == 0) & (col("clean") >= _MIN_BENIGN_COUNT)


def _find_benign_words(
    word_counts: DataFrame, weights: Mapping[str, float], limit: int
) -> list[str]:
    """Return words that match a toxic prefix but occur repeatedly and only in clean texts."""
    terms = create_literal_df(
        word_counts.sparkSession, [(term,) for term in weights], "term string"
    )
    benign_df = word_counts.filter(_is_benign())
    matched_df = (
        _explode_candidate_terms(benign_df)
        .join(broadcast(terms), "term")
        .select("word", "clean")
    )
    top_words = matched_df.distinct().orderBy(desc("clean"), "word").limit(limit)
    return [row.word for row in top_words.collect()]


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent density bins that minimizes misclassifications."""
    density_bin = floor(log2("density") * _DENSITY_STEPS_PER_DOUBLING)
    bins = score_toxicity(examples, lexicon).groupBy(density_bin.alias("step"))
    net_toxic = F.sum(when(col("toxic"), 1).otherwise(-1))
    histogram = (
        bins.agg(F.min("density"), F.max("density"), net_toxic).drop("step").collect()
    )

    candidates, errors, prev_max = [], 0, 0.0
    for bin_min, bin_max, error_delta in sorted(histogram):
        if bin_min > 0:
            candidates.append((errors, (prev_max + bin_min) / 2))
        errors, prev_max = errors + error_delta, bin_max
    return min(candidates)[1] if candidates else lexicon.threshold
