"""Byte-pair encoding and decoding as streaming transducers.

The encoder reads text in chunks and emits a token as soon as the vocabulary's lookahead guarantees
that later input cannot change it. The decoder buffers only an incomplete character between batches
of tokens. Apart from the input row and its result, both use constant memory regardless of text or
word length. No shuffle is required.
"""

import codecs
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col
from tokenizers import normalizers

from creditloom.llm.columns import apply_text_udf, make_struct_udf, with_struct_fields
from creditloom.llm.vocabulary import LATIN_CHARS, Vocabulary, bytes_to_unicode

CHUNK_SIZE = 2**15
WORD_CACHE_SIZE = 400_000

_MAX_CACHED_WORD_LENGTH = 32
# Characters of lookahead needed to confirm a word boundary, e.g. for 'll or a run of spaces.
_WORD_CONTEXT = 3
# NFC composition never crosses the start of a matching character, so it is safe to split there.
_NFC_BOUNDARY = regex.compile(r"(?=\p{ccc=0})\p{NFC_QC=Y}")
# Latin letters are already in NFC and lowercase identically in all Unicode versions.
_NON_LATIN_PATTERN = re.compile(f"[^{re.escape(LATIN_CHARS)}]")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, matching the ``tokenizers`` library.

    Null or empty text yields no tokens. Special tokens are recognised in the text but never added.
    Merges of equal rank are applied leftmost first. Duplicate rows are preserved, and an existing
    ``ids`` column is replaced.
    """

    def make_encode_fn() -> Callable[[str], tuple]:
        encoder = Encoder(vocabulary)
        return lambda text: (encoder.encode(text),)

    return with_struct_fields(
        docs, apply_text_udf(make_encode_fn, "ids array<int>", col("text"))
    )


def decode(df: DataFrame, vocabulary: Vocabulary, readable: bool = False) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from ``ids``. See ``Decoder``.

    A null or empty array decodes to an empty string. Null and unknown ids are skipped.
    """

    def make_decode_fn() -> Callable[[np.ndarray], tuple]:
        decoder = Decoder(vocabulary, readable)
        return lambda ids: (decoder.decode(ids),)

    ids = array_compact(coalesce("ids", F.array()))
    return with_struct_fields(
        df, make_struct_udf(make_decode_fn, "decoded string")(ids)
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, readable: bool = False
) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single Python worker."""

    def make_round_trip_fn() -> Callable[[str], tuple]:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary, readable)
        return lambda text: (ids := encoder.encode(text), decoder.decode(ids))

    return with_struct_fields(
        docs,
        apply_text_udf(
            make_round_trip_fn, "ids array<int>, decoded string", col("text")
        ),
    )


class WordMerger:
    """Applies BPE merges one word at a time, buffering only bytes whose tokens may still change."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids, merges = vocabulary.ids, vocabulary.merges
        self.lookahead = vocabulary.lookahead()
        self.held = b""
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]
        self._inner = [ids[char] for char in bytes_to_unicode()]
        self._final = [ids[char + vocabulary.word_end] for char in bytes_to_unicode()]
        self._widths = {token_id: len(token) for token, token_id in ids.items()}
        self._window = 2 * self.lookahead + max(self._widths.values())

    def feed(self, data: bytes) -> list[int]:
        """Consume more bytes of the current word and return the tokens that are now stable."""
        data, start, stable_tokens = self.held + data, 0, []
        while len(data) - start > self._window:
            end = start + self._window
            for token in self._merged([self._inner[byte] for byte in data[start:end]]):
                if start + self._widths[token] + self.lookahead > end:
                    break
                stable_tokens.append(token)
                start += self._widths[token]
        self.held = data[start:]
        return stable_tokens

    def finish(self, data: bytes) -> list[int]:
        """Consume the last bytes of the current word and flush its remaining tokens."""
        stable_tokens = self.feed(data)
        remaining, self.held = self.held, b""
        symbols = [self._inner[byte] for byte in remaining]
        symbols[-1] = self._final[remaining[-1]]
        return stable_tokens + self._merged(symbols)

    def _merged(self, tokens: list[int]) -> list[int]:
        get_rank = self._ranks.get
        no_merge_rank = len(self._products)
        ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge_rank:
            idx = ranks.index(min_rank)
            tokens[idx] = merged_id = self._products[min_rank]
            del tokens[idx + 1], ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((tokens[idx - 1], merged_id), no_merge_rank)
            if idx < len(ranks):
                ranks[idx] = get_rank((merged_id, tokens[idx + 1]), no_merge_rank)
        return tokens


class Encoder:
    """Reads text ``chunk_size`` characters at a time, splits it into words and applies BPE."""

    def __init__(self, vocabulary: Vocabulary, chunk_size: int = CHUNK_SIZE) -> None:
        self._vocabulary = vocabulary
        self._step = chunk_size
        self._merger = WordMerger(vocabulary)
        self._any_words = regex.compile(vocabulary.word_pattern)
        self._latin_words = re.compile(vocabulary.latin_pattern)
        sorted_specials = sorted(vocabulary.specials, key=len, reverse=True)
        self._specials = regex.compile(
            "|".join(map(regex.escape, sorted_specials)) or "(?!)"
        )
        self._recent: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Return all token ids for ``text``."""
        return np.frombuffer(b"".join(self.stream(text)), np.int32)

    def stream(self, text: str) -> Iterator[bytes]:
        """Yield batches of token ids, packed as 32-bit integers, as soon as they are stable."""
        start = 0
        for special in self._specials.finditer(text):
            yield from self._ordinary(text, start, special.start())
            yield _pack_ids([self._vocabulary.specials[special.group()]])
            start = special.end()
        yield from self._ordinary(text, start, len(text))

    def _ordinary(self, text: str, start: int, end: int) -> Iterator[bytes]:
        buffer = ""
        while boundary := _NFC_BOUNDARY.search(text, min(start + self._step, end), end):
            buffer += self._normalized(text[start : boundary.start()])
            words, partial_word, buffer = self._certain_part(buffer)
            yield self._ending(words) + _pack_ids(
                self._merger.feed(partial_word.encode())
            )
            start = boundary.start()
        buffer += self._normalized(text[start:end])
        yield self._ending(self._words_in(buffer).findall(buffer))

    def _words_in(self, text: str) -> "re.Pattern | regex.Pattern":
        # The annotation is quoted: this class is pickled for tasks, and regex.Pattern cannot be.
        return self._any_words if _NON_LATIN_PATTERN.search(text) else self._latin_words

    def _normalized(self, text: str) -> str:
        """Normalize text. Non-Latin text uses the Unicode tables the vocabulary was built with."""
        if not _NON_LATIN_PATTERN.search(text):
            return text.lower() if self._vocabulary.lowers_case else text
        if self._vocabulary.composes:
            text = normalizers.NFC().normalize_str(text)
        return (
            normalizers.Lowercase().normalize_str(text)
            if self._vocabulary.lowers_case
            else text
        )

    def _certain_part(self, text: str) -> tuple[list[str], str, str]:
        """Return the complete words, the stable prefix of the next word and the text to rescan."""
        stable_end, words = len(text) - _WORD_CONTEXT, []
        for word in self._words_in(text).finditer(text):
            if word.end() > stable_end:
                split_idx = max(word.start(), stable_end - _WORD_CONTEXT)
                return words, text[word.start() : split_idx], text[split_idx:]
            words.append(word.group())
        return words, "", ""

    def _ending(self, words: list[str]) -> bytes:
        """Encode the words that end in this chunk. The first may start in an earlier chunk."""
        flushed = (
            self._merger.finish(words.pop(0).encode())
            if words and self._merger.held
            else []
        )
        get_cached = self._recent.get
        return _pack_ids(flushed) + b"".join(
            [get_cached(word) or self._new_word(word) for word in words]
        )

    def _new_word(self, word: str) -> bytes:
        ids = _pack_ids(self._merger.finish(word.encode()))
        if len(self._recent) >= WORD_CACHE_SIZE:
            self._recent.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._recent[word] = ids
        return ids


class Decoder:
    """Maps token ids to bytes and incrementally decodes them as UTF-8.

    If the vocabulary file specifies no decoder, the output is the raw token strings joined by
    spaces. With ``readable``, the output is always the text the tokens represent, with a space for
    each end-of-word marker. Invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False) -> None:
        readable = readable or vocabulary.decodes_bytes
        self._bytes_of = vocabulary.token_bytes(readable).get
        self._separator = b"" if readable else b" "

    def decode(self, ids: np.ndarray) -> str:
        """Decode a sequence of token ids into a single string."""
        return "".join(
            self.stream(
                ids[i : i + CHUNK_SIZE].tolist() for i in range(0, len(ids), CHUNK_SIZE)
            )
        )

    def stream(self, batches: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each batch of ids, then flush any remaining bytes."""
        buffer, prefix = b"", b""
        for ids in batches:
            if data := self._separator.join(filter(None, map(self._bytes_of, ids))):
                buffer = buffer + prefix + data
                prefix = self._separator
            text, consumed = codecs.utf_8_decode(buffer, "replace", False)
            buffer = buffer[consumed:]
            yield text
        yield buffer.decode(errors="replace")


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
