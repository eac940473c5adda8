import math
import random

import numpy as np
import pytest

from creditloom.functions.literals import create_literal_df
from creditloom.llm import queries, queries_sql
from creditloom.llm.top_k import quantize_embeddings, scan_sorted_lists, top_k
from tests.llm.corpus import to_sorted_tuples, with_clashing_columns
from tests.support import assert_matches_sql

INVALID_VECTOR_ROWS = [
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan]),
    (904, [-math.inf]),
    (None, [1.0]),
]


def make_vectors_df(spark, rows):
    df = create_literal_df(spark, rows, "vec_id bigint, embedding array<double>")
    return with_clashing_columns(quantize_embeddings(with_clashing_columns(df), 4))


def brute_force_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        neg_scores = [
            (
                -sum(
                    math.floor(4 * x) * math.floor(4 * y) for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [12, 1_000])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, block_rows):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.choice([-0.6, -0.1, 0, 0.3]) for _ in range(3)])
        for vec_id in range(-5, 150)
    ]
    rows += [rows[7], (200, []), (201, [0.0] * 3), (202, [1.0] * 9)]
    rows += [(203, [6e8, 0.3]), (204, [6e8])]
    vectors_df = make_vectors_df(spark, [*rows, *INVALID_VECTOR_ROWS, (905, [1e30])])
    result_df = top_k(
        vectors_df.filter("vec_id < 10 OR vec_id >= 200"), vectors_df, 5, block_rows
    )
    query_rows = [row for row in rows if not 10 <= row[0] < 200]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(query_rows, rows, 5)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, []), (2, [])], [(1, [1.0]), (2, [-1.0])]]
)
def test_fewer_than_k_candidates(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert to_sorted_tuples(top_k(vectors_df, vectors_df)) == to_sorted_tuples(
        brute_force_top_k(rows, rows, 10)
    )


def test_sorted_list_scan_terminates_early():
    candidates = np.random.default_rng(0).integers(-10, 10, (800, 4))
    candidates[[5, 50, 500]] = [100, -100, 100, 100]
    top_candidates, depths = scan_sorted_lists(
        np.array([[3, -1, 2, 0]]), np.array([-1]), candidates, np.arange(800), k=3
    )
    assert sorted(top_candidates[0]) == [5, 50, 500] and depths[0] <= 100


def test_sample_matches_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.TOP_K_INNER_PRODUCTS, sample_dir)
