"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted exactly: each task pre-aggregates its counts, then one task per
shard merges them and sets that shard's bits. The filter is broadcast, and workers derive smoothed
probabilities from repeated membership probes. If the filter is too large to broadcast, the lookup
keys are shuffled to its shards instead, with identical results.

An exact unigram model with add-one smoothing is also scored as a baseline. Frequent tokens are
broadcast and only rare tokens are joined, which avoids join key skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    count,
    explode,
    inline,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from creditloom.llm.columns import text_bytes, configure_arrow_batch_size
from creditloom.llm.count_filter import CountFilter, shard_words
from creditloom.llm.ngrams import Ngrams, rebatch_by_text_size
from creditloom.llm.parcels import (
    SHARD_PAYLOAD_SCHEMA,
    decode_payload_keys,
    serialize_batch,
    encode_shard_payloads,
    deserialize_batch,
)
from creditloom.session import preferring, get_shuffle_partitions
from creditloom.sources.scratch import stored

MAX_BROADCAST_BYTES = 2**27
MAX_BROADCAST_TOKENS = 1_000_000
TEXT_BYTES_PER_SHARD = 2**23

_Batches = Iterator[pa.RecordBatch]
_Probe = Callable[[np.ndarray], np.ndarray]
_Scorer = Callable[[pa.RecordBatch, _Probe], pa.Table]

# Text bytes per run (the batch a task processes at once). Longer runs pre-aggregate more keys
# before a shuffle.
_SHORT_RUN_BYTES, _LONG_RUN_BYTES = 2**20, 2**23
_COMBINE_THRESHOLD_KEYS = 2**21
# Let Spark delete the shuffle files for the counts once the filter is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SHARD_SCHEMA = "shard bigint, words binary, size bigint, tokens array<bigint>, counts array<bigint>"
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, score double, rare array<bigint>"


@dataclass(frozen=True)
class NgramModel:
    """A trained model whose ``shards`` hold the filter and exact unigram counts by key range.

    ``tokens_by_level`` maps a count's bit length to the number of distinct tokens at that level.
    """

    shards: DataFrame
    shard_count: int
    order: int
    train_tokens: int
    tokens_by_level: dict[int, int]

    @property
    def outcomes(self) -> int:
        """The add-one smoothing denominator: token count + vocabulary size + one unknown token."""
        return self.train_tokens + sum(self.tokens_by_level.values()) + 1


def train_ngram_model(
    docs: DataFrame, order: int = 2, text_bytes_per_shard: int = TEXT_BYTES_PER_SHARD
) -> NgramModel:
    """Train a model by counting all n-grams up to ``order`` in ``text``, including duplicate rows.

    Texts are split on ASCII whitespace, A-Z is lowercased and an end token is appended. A null or
    empty text has only the end token. No n-gram is pruned, so the filter grows with the corpus.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_bytes().alias("text"))
    (total_bytes,) = texts.agg(F.sum(length("text"))).first()
    shard_count = max(
        math.ceil((total_bytes or 0) * max(order - 1, 1) / text_bytes_per_shard), 1
    )

    def count_ngrams(batches: _Batches) -> _Batches:
        for run in rebatch_by_text_size(batches, _LONG_RUN_BYTES):
            ngrams = Ngrams.of(run["text"], order)
            for size in range(1, order + 1):
                keys, counts = np.unique(ngrams.occurring(size), return_counts=True)
                payloads = encode_shard_payloads(
                    keys, shard_count, counts=counts.astype(np.int32)
                )
                yield payloads.append_column(
                    "single", pa.repeat(size == 1, len(payloads))
                )

    fields = f"{SHARD_PAYLOAD_SCHEMA}, counts array<int>, single boolean"
    partial_counts = texts.mapInArrow(count_ngrams, fields).withColumn(
        "number", col("shard").cast("int")
    )
    # Partition directly by shard id to balance the tasks; hash partitioning would be uneven.
    partitioned = partial_counts.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "number"
    )
    with preferring(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        shards = stored(
            partitioned.groupBy("number").applyInArrow(_build_shard, _SHARD_SCHEMA),
            "ngram-filter",
        )
    levels = _token_counts(shards).groupBy(length(F.bin("count")).alias("level"))
    levels = levels.agg(
        count("*").alias("tokens"), F.sum("count").alias("uses")
    ).collect()
    tokens_by_level = {row.level: row.tokens for row in levels}
    return NgramModel(
        shards, shard_count, order, sum(row.uses for row in levels), tokens_by_level
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` under
    the exact add-one baseline. ``n_known`` counts the tokens seen in training. A null or empty text
    is scored as a single end token, and a model trained on no data scores every text 0. Ids may be
    null or repeated, and other columns are ignored. The broadcast limits never affect the result.
    """
    texts = docs.select("doc_id", text_bytes().alias("text"))
    fields = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    scorer = _make_scorer(model, max_broadcast_tokens)
    (filter_word_count,) = model.shards.agg(F.sum("size")).first()
    can_broadcast = (
        8 * ((filter_word_count or 0) + 2 * model.shard_count) <= max_broadcast_bytes
    )
    scored = (_score_with_broadcast if can_broadcast else _score_with_shards)(
        texts, model, scorer, fields
    )
    scored = stored(
        scored.withColumn("row", monotonically_increasing_id()), "text-scores"
    )

    rare_token_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(_token_counts(model.shards), "token")
        .groupBy("row")
        .agg(count("*").alias("known"), F.sum(log10(col("count") + 1)).alias("logs"))
    )
    log_counts = col("log_counts") + zeroifnull("logs")
    return scored.join(rare_token_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("known")).alias("n_known"),
        (log_counts - col("n_tokens") * math.log10(model.outcomes)).alias("base_score"),
        "score",
    )


def _token_counts(shards: DataFrame) -> DataFrame:
    return shards.select(inline(arrays_zip("tokens", "counts"))).toDF("token", "count")


def _build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers = {True: [], False: []}
    for batch in batches:
        for is_unigram, buffer in buffers.items():
            rows = batch.filter(
                batch["single"].to_numpy(zero_copy_only=False) == is_unigram
            )
            buffer.append(
                [
                    decode_payload_keys(rows).view(np.int64),
                    rows["counts"].flatten().to_numpy(),
                ]
            )
            if sum(len(keys) for keys, _ in buffer[1:]) > _COMBINE_THRESHOLD_KEYS:
                buffer[:] = [_merge_counts(buffer)]
    (tokens, token_counts), (ngram_keys, ngram_counts) = _merge_counts(
        buffers[True]
    ), _merge_counts(buffers[False])
    words = shard_words(
        np.append(tokens, ngram_keys).view(np.uint64),
        np.append(token_counts, ngram_counts),
    )
    row = {
        "words": [words.tobytes()],
        "size": [len(words)],
        "tokens": [tokens],
        "counts": [token_counts],
    }
    yield pa.record_batch({"shard": batch["shard"][:1], **row})


def _merge_counts(partial_counts: list) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into distinct keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    keys, inverse = np.unique(keys, return_inverse=True)
    return keys, np.bincount(inverse, counts).astype(np.int64)


def _make_scorer(model: NgramModel, max_tokens: int) -> _Scorer:
    """Build a function that scores a batch, given a level lookup for its sorted distinct keys."""
    frequent = _token_counts(model.shards).filter(_is_frequent(model, max_tokens))
    frequent = frequent.toArrow().sort_by("token")
    # Append a sentinel so that searchsorted always returns a valid index.
    tokens = np.append(frequent["token"].to_numpy(), np.iinfo(np.int64).max)
    log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0.0)
    broadcast_counts = model.shards.sparkSession.sparkContext.broadcast(
        (tokens, log_counts)
    )
    order, denominator = model.order, model.outcomes

    def score_batch(batch: pa.RecordBatch, probe: _Probe) -> pa.Table:
        ngrams = Ngrams.of(batch["text"], order)
        keys, inverse = np.unique(ngrams.keys, return_inverse=True)
        frequent_tokens, frequent_log_counts = broadcast_counts.value
        indices = np.searchsorted(frequent_tokens, keys.view(np.int64))
        key_log_counts = np.where(
            frequent_tokens[indices] == keys.view(np.int64),
            frequent_log_counts[indices],
            0.0,
        )
        token_log_counts = key_log_counts[inverse[0, 1:]]
        n_known = ngrams.sum_by_text(token_log_counts > 0)
        rare_tokens = ngrams.occurring(1)[token_log_counts == 0].view(np.int64)
        rare_offsets = np.append(0, np.cumsum(ngrams.lengths - n_known)).astype(
            np.int32
        )
        return pa.table(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ngrams.lengths,
                "n_known": n_known,
                "log_counts": ngrams.sum_by_text(token_log_counts),
                "score": ngrams.log_probabilities(probe(keys)[inverse], denominator),
                "rare": pa.ListArray.from_arrays(rare_offsets, rare_tokens),
            }
        )

    return score_batch


def _is_frequent(model: NgramModel, max_tokens: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``max_tokens`` tokens."""
    cumulative_tokens = 0
    for level, n_tokens in sorted(model.tokens_by_level.items(), reverse=True):
        cumulative_tokens += n_tokens
        if cumulative_tokens > max_tokens:
            return col("count") >= 2**level
    return lit(True)


def _score_with_broadcast(
    texts: DataFrame, model: NgramModel, score: _Scorer, fields: str
) -> DataFrame:
    sizes = np.ones(model.shard_count, np.int64)
    for shard, size in model.shards.select("shard", "size").collect():
        sizes[shard] = size
    offsets = np.append(0, np.cumsum(sizes))
    words = np.zeros(offsets[-1], np.uint64)
    for shard, shard_bytes in model.shards.select("shard", "words").toLocalIterator():
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(
            shard_bytes, np.uint64
        )
    broadcast_filter = texts.sparkSession.sparkContext.broadcast((words, offsets))

    def score_runs(batches: _Batches) -> _Batches:
        for run in rebatch_by_text_size(batches, _SHORT_RUN_BYTES):
            yield from score(
                run, CountFilter(*broadcast_filter.value).levels
            ).to_batches()

    return texts.mapInArrow(score_runs, fields)


def _score_with_shards(
    texts: DataFrame, model: NgramModel, score: _Scorer, fields: str
) -> DataFrame:
    """Score texts by shuffling each run's distinct keys to the shards to look up their levels.

    Each run is materialized as one compressed row, so its lookup requests are built without a
    shuffle and stay the same on a task retry.
    """
    order = model.order
    shard_count = model.shard_count

    def serialize_runs(batches: _Batches) -> _Batches:
        first_run_id = TaskContext.get().partitionId() << 32
        for run_id, run in enumerate(
            rebatch_by_text_size(batches, _LONG_RUN_BYTES), first_run_id
        ):
            yield pa.record_batch({"run": [run_id], "rows": [serialize_batch(run)]})

    def build_requests(batches: _Batches) -> _Batches:
        for run in (run for batch in batches for run in batch.to_pylist()):
            ngrams = Ngrams.of(deserialize_batch(run["rows"])["text"], order)
            requests = encode_shard_payloads(
                np.unique(ngrams.keys, return_counts=True)[0], shard_count
            )
            yield requests.append_column("run", pa.repeat(run["run"], len(requests)))

    def score_run(run: pa.Table, responses: pa.Table) -> pa.Table:
        levels = (
            responses.sort_by("shard")["levels"].combine_chunks().flatten().to_numpy()
        )
        return score(deserialize_batch(run["rows"][0].as_py()), lambda _: levels)

    runs = stored(
        texts.mapInArrow(serialize_runs, "run bigint, rows binary"), "text-runs"
    )
    responses = (
        runs.mapInArrow(build_requests, f"{SHARD_PAYLOAD_SCHEMA}, run bigint")
        .unionByName(model.shards.select("shard", "words"), allowMissingColumns=True)
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("run"))
        .mapInArrow(_lookup_levels, "run bigint, shard bigint, levels array<tinyint>")
    )
    return (
        runs.groupBy("run")
        .cogroup(responses.groupBy("run"))
        .applyInArrow(score_run, fields)
    )


def _lookup_levels(batches: _Batches) -> _Batches:
    """Look up the filter level of each requested key.

    Rows must be sorted by shard, with each shard's ``words`` row before its requests. A shard
    without ``words`` is treated as empty.
    """
    current_shard, shard_filter = None, None
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(batch)]
        ):
            rows = batch.slice(start, end - start)
            if shard_ids[start] != current_shard:
                words = np.frombuffer(rows["words"][0].as_py() or bytes(8), np.uint64)
                current_shard = shard_ids[start]
                shard_filter = CountFilter(words, np.array([0, len(words)]))
            requests = rows.filter(rows["run"].is_valid())
            offsets = np.append(
                0, np.cumsum(requests["middles"].value_lengths())
            ).astype(np.int32)
            levels = pa.ListArray.from_arrays(
                offsets, shard_filter.levels(decode_payload_keys(requests))
            )
            yield requests.select(["run", "shard"]).append_column("levels", levels)
