import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from creditloom.functions.literals import create_literal_df
from creditloom.llm.hashing import GOLDEN_GAMMA, mix64
from creditloom.llm.winnowing import (
    Winnowing,
    fingerprint_digest,
    fingerprint_texts,
    jaccard_similarity,
    find_window_minima,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    with_clashing_columns,
)


def rightmost_minima(hashes: list[int], window_size: int) -> list[int]:
    starts = range(max(len(hashes) - window_size + 1, 1))
    windows = (range(len(hashes))[start : start + window_size] for start in starts)
    return sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    )


def reference_fingerprint(
    text: str | None, ngram_size: int, window_size: int
) -> tuple[list, list]:
    indexed_chars = [
        (pos, c) for pos, c in enumerate(text or "") if c not in " \t\n\x0b\x0c\r"
    ]
    if not indexed_chars:
        return [], []
    code_points = [ord(c.lower() if c.isascii() else c) for _, c in indexed_chars]
    ngrams = [
        code_points[start : start + ngram_size]
        for start in range(max(len(code_points) - ngram_size + 1, 1))
    ]
    polynomial_hashes = [
        sum(c * int(GOLDEN_GAMMA) ** power for power, c in enumerate(ngram)) % 2**64
        for ngram in ngrams
    ]
    hashes = mix64(np.array(polynomial_hashes, np.uint64))
    selected_indices = rightmost_minima(hashes.tolist(), window_size)
    return hashes.view(np.int64)[selected_indices].tolist(), [
        indexed_chars[i][0] for i in selected_indices
    ]


@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 12))
def test_ties_resolve_to_rightmost_minimum(values, window):
    hashes = np.array(values, np.uint64) << 40
    assert find_window_minima(hashes, window).tolist() == rightmost_minima(
        values, window
    )


def test_edge_case_and_long_texts_match_reference(spark):
    rows = [*make_edge_case_rows(), (1, " ".join(generate_words(0, 32_000)))]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    result_df = fingerprint_texts(docs_df, Winnowing(5, 6)).select(
        "doc_id", "hashes", "positions"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, *reference_fingerprint(text, 5, 6)) for doc_id, text in rows
    )
    assert fingerprint_texts(make_documents_df(spark, [])).isEmpty()


def test_detects_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(0)
    winnowing = Winnowing()
    rows = []
    for _ in range(300):
        passage = "".join(rng.choices("abcdefgh", k=winnowing.guarantee))
        paddings = [
            "".join(rng.choices(alphabet, k=rng.randrange(200)))
            for alphabet in ("ijkl", "mnop")
        ]
        texts = [padding + passage + padding for padding in paddings]
        rows.append((*texts, len(paddings[0]) - len(paddings[1])))
    pairs_df = create_literal_df(spark, rows, "one string, other string, shift int")
    fingerprints_df = pairs_df.select(
        winnowing.of(col("one")), winnowing.of(col("other")), "shift"
    )
    for left, right, shift in fingerprints_df.collect():
        assert {(hash_value, pos - shift) for hash_value, pos in zip(*left)} & set(
            zip(*right)
        )


def test_jaccard_similarity_and_digest(spark):
    text = " ".join(generate_words(0, 900))
    unrelated_text = " ".join(generate_words(1, 900))
    first_half = text[: len(text) // 2]
    rows = [
        (text, text.upper()),
        (text, first_half),
        (text, unrelated_text),
        (None, ""),
        (None, "a"),
    ]
    left, right = (Winnowing().of(col(name)) for name in ("one", "other"))
    pairs_df = create_literal_df(spark, rows, "one string, other string")
    similarities, digest_matches = zip(
        *pairs_df.select(
            jaccard_similarity(left, right),
            fingerprint_digest(left) == fingerprint_digest(right),
        ).collect()
    )
    assert similarities == (1, pytest.approx(0.5, abs=0.06), 0, 1, 0)
    assert digest_matches == (True, False, False, True, False)
