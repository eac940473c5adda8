"""Executor-side near-duplicate detection: shingle sets, MinHash signatures and collision counts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditloom.llm.hashing import GOLDEN_GAMMA, extend_hashes, mix64, hash_words

_SHINGLE_BATCH_SIZE = 2_048


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters for near-duplicate detection.

    Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` percent. Signatures have ``coordinates`` values. The false negative rate is at most
    ``miss_rate`` for pairs exactly at the threshold, and much lower for more similar pairs.
    """

    words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                f"{self} cannot find links; check the limit or use more coordinates"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps false negatives within ``miss_rate``."""
        n = self.coordinates
        p = self.percent / 100
        miss_probability = 0.0
        for k in range(n):
            miss_probability += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if miss_probability > self.miss_rate:
                return k
        return n

    @property
    def prefix_length(self) -> int:
        """The prefix filter length: candidate pairs collide within this many rarest values."""
        return self.coordinates - self.min_collisions + 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Too-short text forms a single shingle."""
        word_hashes = hash_words(text)
        num_shingles = max(len(word_hashes) - self.words + 1, 1)
        hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = extend_hashes(hashes, word_hashes[offset : offset + num_shingles])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per signature position, each defining a hash permutation."""
        return (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            | 1
        )


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum shingle hash under each permutation."""
    signature = np.full(len(multipliers), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        permuted = multipliers[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature.view(np.int64)


def find_tile_candidates(tiles: pa.RecordBatch, min_collisions: int) -> pa.RecordBatch:
    """Return each tile's pairs with at least ``min_collisions``, as ``node`` and ``partners``.

    A tile holds one or two blocks of a posting list. Collisions in the long lists skipped by prefix
    filtering are counted from each member's sketch (one byte per signature position), which can
    only overestimate the count. A pair is emitted only for the first posting list shared by both
    prefixes, and is skipped if it is already known to be connected.
    """
    members = tiles["members"].flatten()
    nodes, groups, blocks = (
        members.field(name).to_numpy() for name in ("node", "group", "block")
    )
    sketches = members.field("sketch").flatten().to_numpy().reshape(len(nodes), -1)
    earlier_values = members.field("earlier")
    ends = np.cumsum(tiles["members"].value_lengths().to_numpy())

    tile_indices = []
    candidate_nodes = []
    neighbours = []
    start = 0
    for i, (end, is_cross_block) in enumerate(
        zip(ends, tiles["across"].to_pylist(), strict=True)
    ):
        tile, start = slice(start, end), end
        collisions = (sketches[tile, None] == sketches[None, tile]).sum(axis=2)
        order_key = blocks[tile] if is_cross_block else nodes[tile]
        pair_mask = (collisions >= min_collisions) & (order_key[:, None] < order_key)
        pair_mask &= groups[tile, None] != groups[tile]
        if not pair_mask.any():
            continue
        pair_mask &= ~_overlap_matrix(earlier_values[tile])
        for member in np.flatnonzero((pair_mask | pair_mask.T).any(axis=1)):
            tile_indices.append(i)
            candidate_nodes.append(nodes[tile][member])
            neighbours.append(nodes[tile][pair_mask[member]])
    return pa.record_batch(
        {
            "tile": tiles["tile"].take(pa.array(tile_indices, pa.int64())),
            "node": pa.array(candidate_nodes, pa.int64()),
            "partners": pa.array(neighbours, pa.list_(pa.int64())),
        }
    )


def verify_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidates by exact Jaccard similarity and return a spanning forest's edges.

    Pairs that are already connected are skipped, as they cannot change any component.
    """
    nodes = tile["node"].to_pylist()
    index_by_node = {node: idx for idx, node in enumerate(nodes)}
    sets = [minhash.shingles(text.as_py()) for text in tile["text"]]
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(shingle_ids, np.cumsum([len(shingles) for shingles in sets[:-1]]))

    left_nodes, right_nodes = [], []
    component = np.arange(len(nodes))
    in_left = np.zeros(len(unique_shingles), bool)
    for left, neighbours in enumerate(tile["partners"].to_numpy()):
        in_left[sets[left]] = True
        for right in map(index_by_node.get, neighbours.tolist()):
            if component[left] == component[right]:
                continue
            overlap = np.count_nonzero(in_left[sets[right]])
            if 100 * overlap >= minhash.percent * (
                len(sets[left]) + len(sets[right]) - overlap
            ):
                component[component == component[right]] = component[left]
                left_nodes.append(nodes[left])
                right_nodes.append(nodes[right])
        in_left[sets[left]] = False
    return pa.table(
        {
            "one": pa.array(left_nodes, pa.int64()),
            "other": pa.array(right_nodes, pa.int64()),
        }
    )


def _overlap_matrix(lists: pa.ListArray) -> np.ndarray:
    values, col_idx = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    incidence = np.zeros((len(lists), len(values)), np.float32)
    incidence[
        np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), col_idx
    ] = 1
    return incidence @ incidence.T > 0
