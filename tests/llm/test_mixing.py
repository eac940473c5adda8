import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from creditloom.llm import queries
from creditloom.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    compute_mix_allocations,
    mix_sources,
    compute_shard_quotas,
)
from tests.llm.corpus import (
    as_tuples,
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan


def reference_capped_targets(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(
            w for source, w in enumerate(weights) if source not in capped
        )
        targets = [
            2 * sizes[s] if s in capped else remaining * w / uncapped_weight
            for s, w in enumerate(weights)
        ]
        over_cap = {
            source
            for source, target in enumerate(targets)
            if target > 2 * sizes[source]
        }
        if not over_cap:
            return targets
        capped |= over_cap


def make_skewed_corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["big"] * 6 + ["Z", "a", "", "～", "😀", None]
    rows = [
        (n, "w " * rng.randrange(1, 60), "en", rng.choice(sources))
        for n in range(4_000)
    ]
    return [*rows, *make_edge_case_rows(), (-1, None, None, "wordless")]


def assert_meets_targets(allocations: list) -> None:
    by_source = defaultdict(list)
    for row in allocations:
        by_source[row.source].append(row)
    groups = [by_source[s] for s in sorted(by_source, key=lambda s: (s is None, s))]
    sizes = [sum(row.size for row in rows) for rows in groups]
    targets = reference_capped_targets(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(groups))]
    )
    for rows, size, target in zip(groups, sizes, targets):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )


@given(st.lists(st.tuples(st.integers(0, 1_000), st.integers(1, 5)), max_size=8))
def test_capped_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert compute_capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


@given(st.lists(st.integers(0, 200), min_size=1, max_size=5), st.integers(1, 13))
def test_shard_quotas_are_exact_and_balanced(quotas, num_shards):
    allocated = np.zeros(len(quotas), int)
    shard_sizes = []
    for shard in range(num_shards):
        offsets, shard_quotas = compute_shard_quotas(
            np.array(quotas), shard, num_shards, seed=1
        )
        assert offsets.tolist() == allocated.tolist()
        allocated += shard_quotas
        shard_sizes.append(shard_quotas.sum())
    assert allocated.tolist() == quotas and max(shard_sizes) - min(shard_sizes) <= 1


def test_shard_quotas_follow_hypergeometric_distribution():
    samples = [
        compute_shard_quotas(np.array([30, 70]), 2, 5, seed)[1][0]
        for seed in range(3_000)
    ]
    assert np.mean(samples) == pytest.approx(6, abs=0.15)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_mix_matches_allocations(spark):
    rows = make_skewed_corpus()
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    allocations = compute_mix_allocations(docs_df, queries.TRAINING_MIX).collect()
    sizes = [(row[0], len(split_words(row[1]))) for row in rows]
    assert to_sorted_tuples(
        (row.doc_id, row.size) for row in allocations
    ) == to_sorted_tuples(sizes)
    assert_meets_targets(allocations)

    mixed_df = mix_sources(docs_df, queries.TRAINING_MIX)
    assert (
        mixed_df.columns == docs_df.columns
        and mixed_df.distinct().exceptAll(docs_df).isEmpty()
    )
    assignments = as_tuples(mixed_df.select("doc_id", spark_partition_id()))
    assert to_sorted_tuples(assignments) == to_sorted_tuples(
        (row.doc_id, shard) for row in allocations for shard in row.shards
    )
    shard_sizes = Counter(shard for _, shard in assignments)
    assert len(shard_sizes) == 8 and max(shard_sizes.values()) < 1.3 * min(
        shard_sizes.values()
    )


def test_output_order_depends_only_on_seed(spark):
    def collect_doc_ids(rows, num_partitions, seed):
        config = replace(queries.TRAINING_MIX, seed=seed)
        mixed_df = mix_sources(make_documents_df(spark, rows, num_partitions), config)
        assert get_physical_plan(mixed_df).count("Exchange shufflepartitionid") == 1
        return as_tuples(mixed_df.select("doc_id"))

    rows = make_skewed_corpus()
    assert (
        collect_doc_ids(rows, 1, 0)
        == collect_doc_ids(rows[::-1], 7, 0)
        != collect_doc_ids(rows, 1, 1)
    )


def test_handles_named_weights_and_empty_input(spark):
    mixed_df = mix_sources(
        make_documents_df(spark, make_skewed_corpus()),
        MixConfig({"a": 1, None: 1}, volume=0.1),
    )
    assert to_sorted_tuples(mixed_df.select("source").distinct()) == [("a",), (None,)]
    assert mix_sources(make_documents_df(spark, []), queries.TRAINING_MIX).isEmpty()
    assert (
        compute_mix_allocations(
            make_documents_df(spark, [(1, None)]), queries.TRAINING_MIX
        )
        .first()
        .taken
        == 0
    )


def test_meets_targets_on_sample_data(spark, sample_dir):
    assert_meets_targets(queries.source_mix(spark, sample_dir).collect())
