"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file."""

import json
import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from pathlib import Path

import regex
from tokenizers import Regex, normalizers

# The two supported pre-tokenization patterns: one drops whitespace, the other preserves it.
_WORD_PATTERN_NO_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PATTERN_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Latin letters and symbols, excluding four control codes that only Python treats as whitespace.
LATIN_CHARS = "".join(chr(code) for code in range(0x250) if not 0x1C <= code <= 0x1F)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary with one character per token byte and ``merges`` in priority order.

    ``word_pattern`` pre-tokenizes any text. ``latin_pattern`` is the equivalent for the faster
    ``re`` module and is only valid for text consisting entirely of ``LATIN_CHARS``.
    """

    ids: Mapping[str, int]
    merges: Sequence[tuple[str, str]]
    specials: Mapping[str, int]
    word_pattern: str
    latin_pattern: str
    word_end: str
    composes: bool
    lowers_case: bool
    decodes_bytes: bool

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

        Executors do not need access to the file. Unsupported settings raise ``ValueError``.
        """
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        config = json.loads(path.read_text(encoding="utf-8"))
        model = config["model"]
        added_tokens = config["added_tokens"]
        pattern = _get_word_pattern(
            _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        )
        normalizer_types = [
            step["type"]
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
            if not (
                step == _WHITESPACE_NORMALIZER and pattern == _WORD_PATTERN_NO_SPACES
            )
        ]
        decoder_types = [
            step["type"] for step in _get_pipeline_steps(config["decoder"], "decoders")
        ]
        if (
            model["type"] != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or pattern not in (_WORD_PATTERN_NO_SPACES, _WORD_PATTERN_WITH_SPACES)
            or normalizer_types
            not in ([], ["NFC"], ["Lowercase"], ["NFC", "Lowercase"])
            or decoder_types not in ([], ["ByteLevel"])
            or any(
                t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]
                for t in added_tokens
            )
        ):
            raise ValueError(f"{path} has tokenizer settings that are not supported")
        return cls(
            ids=model["vocab"],
            merges=[
                tuple(m.split(" ") if isinstance(m, str) else m)
                for m in model["merges"]
            ],
            specials={token["content"]: token["id"] for token in added_tokens},
            word_pattern=_restrict_unicode_version(pattern),
            latin_pattern=regex.sub(r"\\p\{.\}", _expand_class_to_latin, pattern),
            word_end=model["end_of_word_suffix"] or "",
            composes="NFC" in normalizer_types,
            lowers_case="Lowercase" in normalizer_types,
            decodes_bytes=bool(decoder_types),
        )

    def lookahead(self) -> int:
        """Return the number of lookahead bytes needed within a word before a token is final.

        Applying the merges in order to a word and to its prefix gives the same tokens up to a
        boundary. A merge (left, right) moves that boundary back by at most the length of ``left``,
        and only if ``right`` can start at the boundary. A single pass over the merges therefore
        finds the farthest boundary at which each token can start (based on Berglund and van der
        Merwe, "Formalizing BPE Tokenization", 2023).
        """
        max_offsets = defaultdict(int)
        merge_inputs = set()
        for left, right in self.merges:
            if left + right in merge_inputs:
                raise ValueError(
                    f"the token {left + right!r} is merged before it is made"
                )
            merge_inputs.update((left, right))
            max_offsets[left] = max(max_offsets[left], max_offsets[right] + len(left))
            max_offsets[left + right] = max(
                max_offsets[left + right], max_offsets[left]
            )
        # Add one because the last byte read may turn out to be the end of the word.
        return max(max_offsets.values(), default=0) + 1

    def token_bytes(self, decode: bool) -> dict[int, bytes]:
        """Map token ids to decoded text bytes if ``decode`` is set, else to raw UTF-8 tokens."""
        byte_decoder = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}

        def decode_token(token: str) -> bytes:
            stripped = token.removesuffix(self.word_end)
            return stripped.translate(byte_decoder).encode("latin-1") + b" " * (
                stripped != token
            )

        to_bytes = decode_token if decode else str.encode
        regular_tokens = {
            token_id: to_bytes(token) for token, token_id in self.ids.items()
        }
        return regular_tokens | {
            token_id: text.encode() for text, token_id in self.specials.items()
        }


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _expand_class_to_latin(unicode_class) -> str:
    return "".join(regex.findall(unicode_class.group(), LATIN_CHARS))


def _restrict_unicode_version(pattern: str) -> str:
    """Restrict the letter and number classes to the Unicode version used by ``tokenizers``."""
    characters = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(0x40000))))
    )
    unsupported = normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
        characters
    )
    runs = [
        list(run)
        for _, run in groupby(enumerate(unsupported), lambda x: ord(x[1]) - x[0])
    ]
    ranges = "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
    return (
        "(?V1)" + regex.sub(r"\\p\{.\}", rf"[\g<0>--[{ranges}]]", pattern)
        if runs
        else pattern
    )


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    if config is None:
        return []
    return config[steps_key] if config["type"] == "Sequence" else [config]


def _get_word_pattern(steps: list[dict]) -> str | None:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _WORD_PATTERN_WITH_SPACES
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None
