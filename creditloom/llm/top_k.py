"""Exact top-k search by inner product, with the no-random-access algorithm.

Each dimension gives a list of the candidates sorted by their component. The lists are only read in
sequence. What has been read bounds every candidate's score from below and from above, and a query
stops once no outsider's upper bound reaches the lower bounds of its k best (Fagin, Lotem and Naor,
"Optimal Aggregation Algorithms for Middleware", 2001). Only those k then get their exact scores.

Queries and candidates are both cut into blocks. Each pair of blocks is one task's work, and the
blocks' winners are merged by query, so neither side is ever broadcast or gathered.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
)

from creditloom.operators.dedupe import top_n_per_key
from creditloom.sources.scratch import stored

BLOCK_ROWS = 8_192

_READ_BATCH_SIZE = 8
_QUERY_BATCH_SIZE = 64
# Two vectors whose squared lengths stay below this have a product that fits in 64 bits.
_MAX_SQUARED_NORM = 9e18
_TOP_K_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"


def quantize_embeddings(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, and as ``vector`` the floor of ``scale`` times each component of ``embedding``.

    Left out are rows with a null id, a null vector or a null or non-finite component, and vectors
    so large that a score might not fit in 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN counts as larger than any number.
    squared_length = aggregate(scaled, lit(0.0), lambda total, x: total + x * x)
    usable = vectors.filter(
        col("vec_id").isNotNull() & (squared_length < _MAX_SQUARED_NORM)
    )
    return usable.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each query's ``k`` best candidates, or all if fewer: query_id, rank, vec_id and score.

    Both sides have the columns that ``quantized`` gives; others are ignored. Ties go to the smaller
    id, and a candidate with the query's id is skipped. Every row counts by itself, even a repeated
    one. A shorter vector is padded with zeros. ``block_rows`` never changes the result.
    """
    queries, query_blocks = _assign_row_numbers(queries, block_rows)
    candidates, candidate_blocks = _assign_row_numbers(candidates, block_rows)

    def own(blocks: int) -> Column:
        return pmod(F.hash("number"), lit(blocks))

    def each(blocks: int) -> Column:
        return explode(sequence(lit(0), lit(blocks - 1)))

    asking = queries.withColumn("row", own(query_blocks)).withColumn(
        "col", each(candidate_blocks)
    )
    offered = candidates.withColumn("row", each(query_blocks))
    offered = offered.withColumn("col", own(candidate_blocks))
    winners = (
        asking.groupBy("row", "col")
        .cogroup(offered.groupBy("row", "col"))
        .applyInArrow(lambda left, right: _block_top_k(left, right, k), _TOP_K_SCHEMA)
    )
    ranked = top_n_per_key(winners, ["query_no"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def scan_sorted_lists(
    queries: np.ndarray,
    query_ids: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the places of its ``k`` best candidates, and how deep it read the lists.

    Candidates come in order of their ids. One with the query's id is chosen only to fill up ``k``.
    """
    size = len(candidates)
    # A negative weight reads its list from the other end, which is the list of negated components.
    grades = np.hstack([candidates, -candidates])
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    owners = np.argsort(-grades, axis=0)
    # Scores are stretched so that subtracting the place breaks ties. Doubles are used while exact.
    beyond = (int(weights.sum(axis=1).max()) * int(grades.max(initial=0)) + 1) * size
    exact = np.float64 if beyond < 2**53 else object
    lists = np.take_along_axis(grades, owners, axis=0).astype(exact)
    weights, places = weights.astype(exact) * size, np.arange(size).astype(exact)

    def bounds(asking: np.ndarray, components: np.ndarray) -> np.ndarray:
        scores = weights[asking] @ components.T - places
        scores[query_ids[asking, None] == ids] = -beyond
        return scores

    at_least = np.tile(lists[-1], (size, 1))
    best = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for start, depth in pairwise(
        np.unique(np.linspace(0, size, _READ_BATCH_SIZE + 1, dtype=np.int64))
    ):
        np.put_along_axis(at_least, owners[start:depth], lists[start:depth], axis=0)
        at_most = np.maximum(at_least, lists[depth - 1])
        unfinished = np.flatnonzero(depths == 0)
        for first in range(0, len(unfinished), _QUERY_BATCH_SIZE):
            asking = unfinished[first : first + _QUERY_BATCH_SIZE]
            lower = bounds(asking, at_least)
            upper = bounds(asking, at_most)
            best[asking] = np.argpartition(lower, -k, axis=1)[:, -k:]
            bar = np.take_along_axis(lower, best[asking], axis=1).min(axis=1)
            np.put_along_axis(upper, best[asking], -beyond, axis=1)
            depths[asking[upper.max(axis=1) <= bar]] = depth
        if depths.all():
            break
    return best, depths


def _assign_row_numbers(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """The rows with a ``number`` of their own, and how many blocks they need."""
    number = monotonically_increasing_id().alias("number")
    rows = stored(
        vectors.select(number, col("vec_id").cast("bigint"), "vector"), "vectors"
    )
    return rows, max(math.ceil(rows.count() / block_rows), 1)


def _block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    names = ["query_no", "query_id", "vec_id", "score"]
    if not (len(queries) and len(candidates)):
        return pa.table([np.zeros(0, np.int64)] * len(names), names)
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    asked, offered = _pad_vectors(queries["vector"]), _pad_vectors(candidates["vector"])
    asked, offered = asked[:, : offered.shape[1]], offered[:, : asked.shape[1]]

    best, _ = scan_sorted_lists(asked, query_ids, offered, ids, min(k, len(ids)))
    scores = np.stack(
        [(asked * offered[places]).sum(axis=1) for places in best.T], axis=1
    )
    query, place = np.nonzero(ids[best] != query_ids[:, None])
    numbers = queries["number"].to_numpy()
    columns = [
        numbers[query],
        query_ids[query],
        ids[best[query, place]],
        scores[query, place],
    ]
    return pa.table(columns, names)


def _pad_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
