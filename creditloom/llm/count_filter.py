"""A log-frequency Bloom filter that stores approximate counts without storing the keys.

Each count is quantised to a level, its bit length, and the key is inserted once for every level up
to its own. A lookup probes successive levels until one is missing. False positives can overestimate
the level, but it is never underestimated (Talbot and Osborne, "Smoothed Bloom Filter Language
Models", 2007). The filter is sharded by key range, with each shard sized to its number of entries.
"""

from dataclasses import dataclass

import numpy as np

from creditloom.llm.hashing import mix64

BITS_PER_ENTRY = 10
MAX_LEVEL = 63

_BITS_PER_ENTRY = 5


@dataclass(frozen=True)
class CountFilter:
    """A sharded filter: ``words`` concatenates the shards' bit arrays at offsets ``borders``."""

    words: np.ndarray
    borders: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive successful membership probes for each key."""
        shard_ids = get_shard_ids(keys, len(self.borders) - 1)
        offsets = self.borders[shard_ids]
        sizes = np.diff(self.borders)[shard_ids]
        levels = np.zeros(len(keys), np.int8)
        active_idx = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_idx, mask = _get_word_and_mask(
                keys[active_idx], level, sizes[active_idx]
            )
            active_idx = active_idx[
                (self.words[offsets[active_idx] + word_idx] & mask) == mask
            ]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit key. Sorted keys map to non-decreasing shard ids."""
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).view(np.int64)


def shard_words(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's bit array, as 64-bit words, from distinct keys and their counts."""
    _, levels = np.frexp(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_word_and_mask(keys, level, len(words)))
    return words


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range: 0, 1, 2.5, 5.5 and so on."""
    return np.append(0.0, 1.5 * 2.0 ** np.arange(MAX_LEVEL) - 0.5)[levels]


def _get_word_and_mask(
    keys: np.ndarray, level: int, words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each (key, level).

    All bits fall in the same word, so a probe needs only one read.
    """
    hashes = mix64(keys + np.uint64(level))
    mask = np.zeros_like(hashes)
    for i in range(_BITS_PER_ENTRY):
        mask |= np.uint64(1) << ((hashes >> (6 * i)) & 63)
    return ((hashes >> 33).view(np.int64) * words) >> 31, mask
