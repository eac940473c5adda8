import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from creditloom.functions.literals import create_literal_df
from creditloom.llm import near_duplicates as module
from creditloom.llm import queries
from creditloom.llm.components import connected_components
from creditloom.llm.minhash import MinHash, compute_signature
from creditloom.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    near_duplicates,
)
from creditloom.sources.scratch import stored
from tests.llm.corpus import (
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    generate_words,
    read_rows,
    with_clashing_columns,
    split_words,
)


def brute_force_clusters(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    clusters = np.arange(len(rows))
    for i, j in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if min_size and 5 * min_size >= 4 * max_size:
            overlap = len(shingle_sets[i] & shingle_sets[j])
            if 5 * overlap >= 4 * (min_size + max_size - overlap):
                clusters[clusters == clusters[j]] = clusters[i]
    ids_by_cluster = defaultdict(list)
    for (doc_id, _), cluster in zip(rows, clusters):
        ids_by_cluster[cluster] += [] if doc_id is None else [doc_id]
    roots = [min(ids_by_cluster[cluster], default=None) for cluster in clusters]
    return [
        (doc_id, len(shingles), root, doc_id == root)
        for (doc_id, _), shingles, root in zip(rows, shingle_sets, roots)
    ]


def mutate_words(words: list[str], num_changes: int, rng: random.Random) -> list[str]:
    words = list(words)
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.randrange(10**9)}"
    return words


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-threshold duplicates, a transitive chain and short texts sharing a passage."""
    rng = random.Random(0)
    base = generate_words(1, 120)
    passage = generate_words(2, 40)
    texts = [mutate_words(base, rng.randrange(12), rng) for _ in range(120)]
    chain = generate_words(3, 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    texts += [
        passage + generate_words(100 + n, rng.randrange(2, 14), 6) for n in range(100)
    ]
    texts += [generate_words(500 + n, rng.randrange(1, 9), 3) for n in range(100)]
    texts += [list("abcdef"), list("abcde"), list("ABCDE"), list("uvwxy"), list("uvwx")]
    rng.shuffle(texts)
    return [
        *((doc_id, " ".join(words)) for doc_id, words in enumerate(texts)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("width", "tiling"),
    [
        (2, TilingConfig()),
        (2, TilingConfig(2, 16, 4_000)),
        (5, TilingConfig(10**6, 20)),
    ],
)
def test_clusters_match_brute_force(spark, width, tiling):
    rows = make_near_duplicate_corpus()
    result_df = near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows)), MinHash(width), tiling
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_clusters(rows, width)
    )


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert to_sorted_tuples(
        queries.duplicate_groups(spark, sample_dir)
    ) == to_sorted_tuples(brute_force_clusters(rows, 2))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        *make_near_duplicate_corpus(),
        (-1, "p q r s t u"),
        (-1, "P Q R S T U"),
        (None, "p q r s t u"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and deduped_df.exceptAll(docs_df).isEmpty()
    )
    expected = {
        (doc_id, *split_words(text))
        for (doc_id, text), row in zip(rows, brute_force_clusters(rows, 5))
        if row[-1]
    }
    assert to_sorted_tuples(
        (row.doc_id, *split_words(row.text)) for row in deduped_df.collect()
    ) == to_sorted_tuples(expected)


def test_candidate_pairs_scale_linearly_with_cluster_size(spark, monkeypatch):
    dfs_by_label = defaultdict(list)

    def materialize_spy(df, label):
        dfs_by_label[label].append(stored(df, label))
        return dfs_by_label[label][-1]

    monkeypatch.setattr(module, "stored", materialize_spy)
    rng = random.Random(0)
    base = generate_words(1, 140)
    texts = [*(mutate_words(base, 3, rng) for _ in range(3_000)), base]
    result_df = near_duplicates(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    )
    assert to_sorted_tuples(result_df.select("component_id").distinct()) == [(0,)]
    num_pairs = sum(
        len(row.partners) for df in dfs_by_label["candidates"] for row in df.collect()
    )
    assert num_pairs < 5 * len(texts)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (3, " ")]])
def test_handles_empty_input_and_keeps_blank_documents(spark, rows):
    assert drop_near_duplicates(make_documents_df(spark, rows)).count() == len(rows)


def test_minhash_collisions_follow_binomial_distribution():
    minhash, counts = MinHash(words=1), []
    for trial in range(3_000):
        words = [f"{trial}-{i}" for i in range(20)]
        shingle_sets = (
            minhash.shingles(" ".join(part).encode())
            for part in (words[2:], words[:-2])
        )
        counts.append(
            np.equal(
                *(
                    compute_signature(shingles, minhash.multipliers())
                    for shingles in shingle_sets
                )
            ).sum()
        )
    assert np.mean(counts) == pytest.approx(64 * 0.8, abs=0.2)
    assert np.var(counts) == pytest.approx(64 * 0.8 * 0.2, rel=0.1)
    assert min(counts) >= minhash.min_collisions == 34


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(path),
        *((2_000, leaf) for leaf in range(1_000, 1_500)),
        (7, 7),
        (900, 900),
    ]
    components_df = connected_components(
        create_literal_df(spark, edges, "one bigint, other bigint")
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1_001, 1_500), 2_000], 1_000
    )
    assert dict(to_sorted_tuples(components_df)) == expected
