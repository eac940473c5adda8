"""Mix sources according to target weights and partition the result into shuffled shards.

Each source is read in a seeded random order, for as many passes as its target requires, and split
into blocks of whole documents. A binary tree distributes each source's exact block quota across the
shards: every node samples the left half's quotas from a multivariate hypergeometric distribution
(based on Sanders et al., "Efficient Parallel Random Sampling", 2018). Each shard then takes its own
slice of a permutation of each source's blocks and shuffles its documents locally.

Shard composition therefore matches a global shuffle of all blocks without needing a global sort:
each text is moved once, directly to its shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode_outer,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from creditloom.functions.literals import create_literal_df
from creditloom.llm.columns import WORD_PATTERN, text_or_empty
from creditloom.operators.bounded import collect_at_most
from creditloom.operators.lookup import MAX_BROADCAST_ROWS, lookup_join
from creditloom.operators.ordered import order_rows
from creditloom.sources.scratch import stored

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, up to ``max_passes`` per source.

    ``weights`` maps sources to weights, or is a callable that builds such a mapping from the list
    of all sources, sorted by code point with null last. Sources without a weight are excluded.
    Shards hold about ``shard_words`` words each, subject to a minimum of ``min_shards`` shards.
    """

    weights: Weights
    volume: float = 1.0
    max_passes: int = 2
    seed: int = 0
    shard_words: int = 2**22
    min_shards: int = 8
    blocks_per_shard: int = 128


def cycle_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to sources in round-robin order."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix with the input schema, one row per occurrence and one partition per shard.

    ``docs`` must have ``doc_id``, ``source`` and ``text``. Documents are never split, so a source
    can miss its target by up to half a document. Null is treated as a separate source, and
    documents with no words are dropped. Rows with the same id and text are included or excluded
    together. The result depends on the config and the rows, not on row order or partitioning.
    """
    plan = _build_mix_plan(
        stored(_measure_documents(docs, col("doc_id"), config), "document-sizes"),
        config,
    )
    occurrences = plan.uses(_measure_documents(docs, struct("*"), config)).filter(
        col("shard").isNotNull()
    )
    with_sort_key = occurrences.select(
        "shard", xxhash64("draw", "pass").alias("order"), "row"
    )
    partitioned = with_sort_key.repartitionById(plan.shards, "shard")
    return partitioned.sortWithinPartitions("order").select("row.*")


def compute_mix_allocations(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report how ``mix_sources`` allocates each row, without shuffling any text.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``,
    ``taken`` (sampled words, including repeats), its ``source`` and its assigned ``shards``.
    """
    row_key = struct("doc_id", monotonically_increasing_id().alias("number"))
    doc_sizes = stored(_measure_documents(docs, row_key, config), "document-sizes")
    return (
        _build_mix_plan(doc_sizes, config)
        .uses(doc_sizes)
        .groupBy("row", "origin", "size", "source_size", "target")
        .agg(sort_array(collect_list("shard")).alias("shards"))
        .withColumn("taken", col("size") * F.size("shards"))
        .select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "origin.source",
            "shards",
        )
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_passes: int
) -> list[Fraction]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over a source's cap."""
    weights = [Fraction(weight) for weight in weights]
    if min([*weights, volume, max_passes]) < 0:
        raise ValueError("weights, volume and passes cannot be negative")
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(weights)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        allocation = remaining_words * weights[source] / remaining_weight
        targets[source] = min(allocation, Fraction(max_passes * sizes[source]))
        remaining_words -= targets[source]
        remaining_weight -= weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, shard: int, num_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-source block counts for all preceding shards and for ``shard`` itself.

    Each tree node is seeded by its shard range, so shards can traverse the tree independently and
    still compute the same split at every shared node.
    """
    offsets = np.zeros_like(quotas)
    start = 0
    end = num_shards
    while end - start > 1:
        mid = (start + end) // 2
        num_left = int(quotas.sum()) * (mid - start) // (end - start)
        left = np.random.default_rng([seed, start, end]).multivariate_hypergeometric(
            quotas, num_left
        )
        if shard < mid:
            quotas, end = left, mid
        else:
            offsets = offsets + left
            quotas = quotas - left
            start = mid
    return offsets, quotas


@dataclass(frozen=True)
class _MixPlan:
    """Per-source sampling limits (``sources``) and block-to-shard assignments (``blocks``)."""

    sources: DataFrame
    blocks: DataFrame
    block_count: int
    shards: int

    def uses(self, doc_sizes: DataFrame) -> DataFrame:
        """Return a row per document occurrence with ``pass`` and ``shard``, both null if unused."""
        in_last_pass = (col("draw") <= col("last_draw")).eqNullSafe(True)
        num_passes = col("full_passes") + in_last_pass.cast("int")
        passes = when(
            (col("size") > 0) & (num_passes > 0), sequence(lit(0), num_passes - 1)
        )
        source_passes = col("full_passes") + zeroifnull(_draw_to_fraction("last_draw"))
        progress = try_divide(col("pass") + _draw_to_fraction("draw"), source_passes)
        block = least(floor(progress * col("quota")), col("quota") - 1)
        occurrences = (
            doc_sizes.join(broadcast(self.sources), "origin")
            .withColumn("pass", explode_outer(passes))
            .withColumn("block", when(col("pass").isNotNull(), block))
        )
        join_keys = ["source_no", "block"]
        return lookup_join(
            occurrences,
            self.blocks,
            join_keys,
            table_rows=self.block_count,
            spread_by="draw",
        )


def _measure_documents(
    docs: DataFrame, payload: Column, config: MixConfig
) -> DataFrame:
    """Compute each document's word count (``size``) and sampling hash (``draw``).

    ``origin`` wraps the source in a struct to make joins on it null-safe.
    """
    return docs.select(
        payload.alias("row"),
        struct(col("source").cast("string").alias("source")).alias("origin"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint").alias("size"),
        xxhash64(lit(config.seed), "doc_id", "text").alias("draw"),
    )


def _draw_to_fraction(hash_col: str) -> Column:
    """Scale a signed 64-bit sampling hash to [0, 1], its relative position within a pass."""
    return col(hash_col) / 2.0**64 + 0.5


def _build_mix_plan(doc_sizes: DataFrame, config: MixConfig) -> _MixPlan:
    spark = doc_sizes.sparkSession
    totals = doc_sizes.groupBy("origin.source").agg(F.sum("size"))
    size_by_source = dict(
        collect_at_most(totals, MAX_BROADCAST_ROWS, "sources to give weights to")
    )
    names = sorted(size_by_source, key=lambda name: (name is None, name))
    weights = config.weights(names) if callable(config.weights) else config.weights
    sizes = [size_by_source[name] for name in names]
    targets = compute_capped_targets(
        sizes,
        [weights.get(name, 0) for name in names],
        config.volume,
        config.max_passes,
    )

    num_shards = max(math.ceil(sum(targets) / config.shard_words), config.min_shards)
    words_per_block = max(sum(targets) / (num_shards * config.blocks_per_shard), 1)
    quotas = [math.ceil(target / words_per_block) for target in targets]
    sources = create_literal_df(
        spark,
        [
            (
                idx,
                {"source": name},
                size,
                float(target),
                *divmod(round(target), size or 1),
                quota,
            )
            for idx, name, size, target, quota in zip(
                count(), names, sizes, targets, quotas
            )
        ],
        """source_no int, origin struct<source: string>, source_size bigint, target double,
        full_passes int, last_words bigint, quota bigint""",
    )
    sources = sources.join(_find_cutoff_draws(doc_sizes, sources), "origin", "left")
    blocks = _assign_blocks_to_shards(
        spark.range(num_shards), np.array(quotas, np.int64), num_shards, config.seed
    )
    return _MixPlan(
        stored(sources, "mix-sources"),
        stored(blocks, "mix-blocks"),
        sum(quotas),
        num_shards,
    )


def _find_cutoff_draws(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the cutoff hash that brings each source's final partial pass closest to its target."""
    sizes_by_hash = doc_sizes.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    cumulative = (
        order_rows(sizes_by_hash, ["draw"], ["origin"])
        .with_running_totals("size")
        .rows()
    )
    return (
        cumulative.join(broadcast(sources.select("origin", "last_words")), "origin")
        .filter("2 * running_size - size < 2 * last_words")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )


def _assign_blocks_to_shards(
    shards_df: DataFrame, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Return (``source_no``, ``block``, ``shard``) assignments for the shard ids in ``shards_df``.

    Shards take disjoint ranges of a source's slots. A stride coprime with the quota maps slots to
    blocks one-to-one.
    """
    sizes = np.maximum(quotas, 1)
    shifts, strides = np.random.default_rng(seed).integers(sizes, size=(2, len(sizes)))
    while (not_coprime := np.gcd(strides, sizes) > 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            offsets, counts = compute_shard_quotas(quotas, shard, num_shards, seed)
            source = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            slot = (
                np.arange(len(source)) + (offsets + counts - np.cumsum(counts))[source]
            )
            block = (slot * strides[source] + shifts[source]) % quotas[source]
            shard_ids = np.full(len(source), shard, np.int32)
            yield pa.record_batch(
                {"source_no": source, "block": block, "shard": shard_ids}
            )

    return shards_df.mapInArrow(assign_blocks, "source_no int, block bigint, shard int")
