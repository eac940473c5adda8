"""64-bit hashes of words and of sequences, computed on NumPy arrays inside tasks."""

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-spread bits: the golden ratio, and the two of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping after which every bit depends on all bits of the value."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def extend_hashes(sequences: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of ``sequences`` after each has grown by one more element."""
    return mix64(sequences * GOLDEN_GAMMA + following)


def hash_words(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text. ASCII white space separates words; A-Z equal a-z."""
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def to_code_points(text: str) -> np.ndarray:
    """The text as an array of its code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
