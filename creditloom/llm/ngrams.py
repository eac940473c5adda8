"""Hash the n-grams of a batch of texts to 64-bit keys and compute smoothed probabilities."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditloom.llm.count_filter import levels_to_counts
from creditloom.llm.hashing import GOLDEN_GAMMA, extend_hashes, hash_words

# The end-of-text token, also used as the history of a text's first word.
_END_TOKEN_HASH = np.array([GOLDEN_GAMMA])
# Multi-token keys keep their top 48 bits. Even with a trillion n-grams, a key collision is rarer
# than a filter false positive and, like a false positive, can only overestimate a count.
_KEY_MASK = np.uint64(0xFFFF_FFFF_FFFF_0000)
# The maximum interpolation weight of a history, and the count at which it reaches half that weight.
_HISTORY_WEIGHT = 0.7
_HALF_CONFIDENCE_COUNT = 200.0


@dataclass(frozen=True)
class Ngrams:
    """Hashed n-grams of a batch: ``keys[n, i]`` covers the ``n + 1`` tokens ending at token ``i``.

    Token 0 is a padding end token that belongs to no text. ``exists`` is false where an n-gram
    would extend before the start of its text, and ``lengths`` holds each text's token count.
    """

    keys: np.ndarray
    exists: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, order: int) -> "Ngrams":
        """Extract the n-grams up to ``order`` from one or more texts, given as UTF-8 bytes."""
        word_hashes = [hash_words(text.as_py()) for text in texts]
        tokens = np.concatenate(
            [
                _END_TOKEN_HASH,
                *(part for hashes in word_hashes for part in (hashes, _END_TOKEN_HASH)),
            ]
        )
        lengths = np.array([len(hashes) + 1 for hashes in word_hashes])
        keys = np.tile(tokens, (order, 1))
        for lower_order, higher_order in pairwise(keys):
            higher_order[1:] = extend_hashes(lower_order[:-1], tokens[1:]) & _KEY_MASK
        history_lengths = np.arange(len(tokens))
        history_lengths[1:] -= np.repeat(np.cumsum(lengths) - lengths, lengths)
        return cls(keys, np.arange(order)[:, None] <= history_lengths, lengths)

    def occurring(self, size: int) -> np.ndarray:
        """Return the key of every occurrence of an n-gram of the given size."""
        return self.keys[size - 1, 1:][self.exists[size - 1, 1:]]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths)

    def log_probabilities(self, levels: np.ndarray, denominator: int) -> np.ndarray:
        """Return each text's log10 probability, given the filter level of each entry in ``keys``.

        Unigrams use add-one smoothing with the given ``denominator``. Each higher order is
        interpolated with the lower orders, using a weight that grows with its history count.
        """
        counts = levels_to_counts(levels[0])
        probs = np.minimum((counts[1:] + 1) / denominator, 1.0)
        for ngram_levels, exists in zip(levels[1:], self.exists[1:], strict=True):
            history_counts = counts[:-1] * exists[1:]
            # Cap each count by its prefix and suffix counts, which corrects most false positives.
            counts = np.minimum(
                levels_to_counts(ngram_levels),
                np.minimum(counts, np.append(0.0, history_counts)),
            )
            weight_per_count = _HISTORY_WEIGHT / (
                history_counts + _HALF_CONFIDENCE_COUNT
            )
            probs = (
                weight_per_count * counts[1:]
                + (1 - weight_per_count * history_counts) * probs
            )
        return self.sum_by_text(np.log10(probs))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch into non-empty slices with about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
