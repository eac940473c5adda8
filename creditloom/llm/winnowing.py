"""Fingerprint texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each n-gram of ``gram`` characters is hashed, and the minimum of each sliding window of ``window``
hashes is selected. Selection depends only on the window, so two texts that share a substring of at
least ``gram + window - 1`` characters share a hash, and its positions locate the match.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    lit,
    sha2,
    size,
    try_divide,
)

from creditloom.llm.columns import apply_text_udf, with_struct_fields
from creditloom.llm.hashing import GOLDEN_GAMMA, to_code_points, mix64

_POSITION_BITS = 16
_BLOCK_SIZE = 2**_POSITION_BITS


@dataclass(frozen=True)
class Winnowing:
    """Winnowing parameters. Lengths are in code points; ASCII whitespace and case are ignored."""

    gram: int = 16
    window: int = 32

    def __post_init__(self) -> None:
        if min(self.gram, self.window) < 1 or self.guarantee > _BLOCK_SIZE // 2:
            raise ValueError(
                f"gram and window must be positive and span at most {_BLOCK_SIZE // 2}"
            )

    @property
    def guarantee(self) -> int:
        """The minimum length at which a shared substring is guaranteed to be detected."""
        return self.gram + self.window - 1

    def of(self, text: Column) -> Column:
        """Return the fingerprint as a struct of ``hashes`` and ``positions``, ordered by position.

        A position is the zero-based code point offset of the n-gram in the original text. Ties in
        a window go to the rightmost hash. Text shorter than an n-gram or a window is treated as a
        single n-gram or window. Null, empty or blank text produces no hashes.
        """
        return apply_text_udf(
            self._start, "hashes array<bigint>, positions array<int>", text
        )

    def _start(self) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        powers, inverse_powers = (
            np.cumprod(np.full(_BLOCK_SIZE, base)) for base in (GOLDEN_GAMMA, inverse)
        )

        def compute_rolling_hashes(code_points: np.ndarray) -> np.ndarray:
            """Compute each polynomial hash as a difference of prefix sums, rescaled to power 0."""
            gram = min(self.gram, len(code_points))
            sums = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum(code_points * powers[: len(code_points)], out=sums[1:])
            return mix64(
                (sums[gram:] - sums[:-gram]) * inverse_powers[: len(sums) - gram]
            )

        def compute_fingerprint(text: str) -> tuple[np.ndarray, np.ndarray]:
            code_points = to_code_points(text.encode().lower().decode())
            offsets = np.flatnonzero(
                (code_points != 32) & ((code_points < 9) | (code_points > 13))
            )
            if not len(offsets):
                return [], []
            hashes = []
            positions = []
            overlap = self.guarantee - 1
            for start in range(
                0, max(len(offsets) - overlap, 1), _BLOCK_SIZE - overlap
            ):
                block_offsets = offsets[start : start + _BLOCK_SIZE]
                block_hashes = compute_rolling_hashes(code_points[block_offsets])
                min_indices = find_window_minima(block_hashes, self.window)
                hashes.append(block_hashes[min_indices])
                positions.append(block_offsets[min_indices])
            positions, unique_indices = np.unique(
                np.concatenate(positions), return_index=True
            )
            return np.concatenate(hashes)[unique_indices].view(
                np.int64
            ), positions.astype(np.int32)

        return compute_fingerprint


def fingerprint_texts(docs: DataFrame, winnowing: Winnowing = Winnowing()) -> DataFrame:
    """Add ``hashes`` and ``positions`` for the full ``text``, as described in ``Winnowing.of``.

    Requires no shuffle, preserves duplicate rows and overwrites columns with the same names.
    """
    return with_struct_fields(docs, winnowing.of(col("text")))


def fingerprint_digest(fingerprint: Column) -> Column:
    """Return an order-sensitive SHA-256 hex digest of the fingerprint's hashes."""
    return sha2(array_join(fingerprint["hashes"].cast("array<string>"), " "), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    union_size = size(array_union(left["hashes"], right["hashes"]))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def find_window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's rightmost minimum in a block of hashes.

    The low bits of each hash are replaced with its reversed index, so a plain minimum both breaks
    ties and encodes the index. Minima of larger windows are built from those of smaller ones.
    """
    index_mask = np.uint64(_BLOCK_SIZE - 1)
    keys = (hashes | index_mask) - np.arange(len(hashes), dtype=np.uint64)
    span, window = 1, min(window, len(hashes))
    while span < window:
        shift = min(span, window - span)
        keys = np.minimum(keys[:-shift], keys[shift:])
        span += shift
    distinct_keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (~distinct_keys & index_mask).view(np.int64)
