import hashlib
import json
import os
import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.functions.literals import create_literal_df
from creditloom.llm import queries
from creditloom.llm.bpe import Decoder, Encoder, WordMerger, decode, encode
from creditloom.llm.vocabulary import Vocabulary, bytes_to_unicode
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    make_documents_df,
    make_edge_case_rows,
    read_rows,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"ab 'lrest\n\t1.!Σİé日😀\x1c\x85\xa0\u0301\u0323\u1112\u1161",
    "<|endoftext|>",
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    return Vocabulary.from_file(request.param), load_reference_tokenizer(request.param)


@pytest.fixture(scope="module")
def encoders(pair):
    return [Encoder(pair[0], chunk_size) for chunk_size in (1, 5, 10_000)]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 9])),
        max_size=25,
    )
)
def test_encoder_matches_reference_for_any_chunk_size(pair, encoders, runs):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    expected = pair[1].encode(text, add_special_tokens=False).ids
    assert [encoder.encode(text).tolist() for encoder in encoders] == [expected] * 3


def test_encoder_matches_reference_on_unicode_characters(pair, encoders):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    for start in range(0, len(characters), 512):
        text = " ".join(
            f"a{character}\u0323." for character in characters[start : start + 512]
        )
        assert encoders[-1].encode(text).tolist() == pair[1].encode(text).ids, hex(
            start
        )


def test_encoder_matches_reference_on_latin_text(pair, encoders):
    for text in (f"a{c}. a{c}a {c}{c} 1{c}" for c in map(chr, range(0x260))):
        assert encoders[-1].encode(text).tolist() == pair[1].encode(text).ids


def test_long_words_stream_with_bounded_buffer(pair, encoders):
    rng = random.Random(0)
    merger = WordMerger(pair[0])
    tokens = [token for token in pair[0].ids if token.isascii() and token.isalpha()]
    for word in (
        "a" * 5_001,
        "ha" * 3_000,
        "".join(rng.choices(tokens, k=3_000)).lower(),
    ):
        ids = []
        for letter in word[:-1]:
            ids += merger.feed(letter.encode())
            assert len(merger.held) <= 3 * merger.lookahead
        assert ids + merger.finish(word[-1].encode()) == pair[1].encode(word).ids
        assert encoders[1].encode(word).tolist() == pair[1].encode(word).ids


def test_lookahead_covers_chained_merges(pair):
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [(letters[i], letters[i + 1]) for i in reversed(range(25))]
    tokens = bytes_to_unicode() + [left + right for left, right in merges]
    ids = {token: token_id for token_id, token in enumerate(tokens)}
    vocabulary = replace(pair[0], ids=ids, merges=merges, word_end="")
    merger = WordMerger(vocabulary)
    assert merger.finish(letters.encode())[0] != merger.finish(letters[:-1].encode())[0]
    assert vocabulary.lookahead() == 26
    with pytest.raises(ValueError, match="before it is made"):
        replace(vocabulary, merges=[("ab", "c"), ("a", "b")]).lookahead()


def test_streaming_and_batch_decoding_match_reference(pair):
    rng, decoder = random.Random(0), Decoder(pair[0])
    for id_limit in (256, 60_000) * 50:
        ids = rng.choices(range(id_limit), k=30)
        expected = pair[1].decode(ids, skip_special_tokens=False)
        assert "".join(decoder.stream([token_id] for token_id in ids)) == expected
        assert decoder.decode(np.array(ids)) == expected


def test_encode_decode_round_trip():
    byte_vocab, word_vocab = map(
        Vocabulary.from_file, ("byte_bpe_50k.json", "word_bpe_49k.json")
    )
    text = " ".join(filter(None, EDGE_CASE_TEXTS[:-1]))
    assert Decoder(byte_vocab).decode(Encoder(byte_vocab).encode(text)) == text
    assert (
        Decoder(word_vocab, True).decode(Encoder(word_vocab).encode("Grüße,\n日本"))
        == "grüße , 日本 "
    )


def test_handles_edge_case_rows(spark, pair):
    vocabulary, reference = pair
    docs_df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    encoded_rows = [
        (doc_id, reference.encode(text or "").ids)
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [
        (*row, reference.decode(row[1], skip_special_tokens=False))
        for row in encoded_rows
    ]
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert to_sorted_tuples(
        result_df.select("doc_id", "ids", "decoded")
    ) == to_sorted_tuples(expected)
    assert encode(make_documents_df(spark, []), vocabulary).isEmpty()
    invalid_ids_df = create_literal_df(
        spark, [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert to_sorted_tuples(decode(invalid_ids_df, vocabulary).select("decoded")) == [
        ("",),
        ("",),
    ]


def test_digests_match_reference_on_sample_data(spark, sample_dir):
    reference = load_reference_tokenizer(queries.TOKENIZER_FILE)
    expected = []
    for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text, add_special_tokens=False).ids
        parts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(part.encode()).hexdigest() for part in parts)
        expected.append((doc_id, len(ids), *digests))
    assert to_sorted_tuples(
        queries.document_tokens(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_bytes()
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary.from_file("other.json", str(tmp_path))
