import hashlib
import random
import sys
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm.bpe import Decoder, Encoder, decode, encode, encode_texts
from ordermill.llm.bpe_vocabulary import Vocabulary, compute_lookahead
from ordermill.llm.jobs import token_digests
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted_by_id,
    stored,
)
from tests.support import assert_same_rows

FRAGMENTS = "' s t re ve ll l d m a é 軽 🚲 1 ² . ! <| |> <|endoftext|> <|endof".split()
FRAGMENTS += [" ", "  ", "\n", "\u00a0", "\x1c"]
text_strategy = st.lists(
    st.sampled_from(FRAGMENTS) | st.sampled_from(FRAGMENTS).map(lambda part: part * 20)
).map("".join)
hypothesis_settings = settings(deadline=None, database=None, max_examples=150)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_file(tokenizer_dir / "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@hypothesis_settings
@given(st.lists(text_strategy, max_size=5))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, batch):
    assert [ids.tolist() for ids in encode_texts(batch, vocabulary)] == [
        encode_with_library(library, text) for text in batch
    ]


@hypothesis_settings
@given(text_strategy, st.integers(1, 25))
def test_streaming_encoding_is_independent_of_chunk_size(
    vocabulary, library, text, chunk_size
):
    encoder = Encoder(vocabulary)
    emitted = [
        encoder.feed(text[offset : offset + chunk_size])
        for offset in range(0, len(text), chunk_size)
    ]
    assert np.concatenate([*emitted, encoder.finish()]).tolist() == encode_with_library(
        library, text
    )


def test_unicode_tokenization_matches_reference_tokenizer(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 29),
    ]
    text = "".join(
        f"a{chr(code_point)}'s 1{chr(code_point)} " for code_point in code_points
    )
    assert encode_texts([text], vocabulary).values.tolist() == encode_with_library(
        library, text
    )


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "01", "=-'", " \n", "軽量é"])
def test_encoder_state_stays_bounded_for_very_long_words(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=12_000)) + "s end"
    encoder = Encoder(vocabulary)
    emitted = []
    for offset in range(0, len(text), 500):
        emitted.append(encoder.feed(text[offset : offset + 500]))
        assert (
            encoder.held <= vocabulary.lookahead + vocabulary.spellings.sizes.max() + 20
        )
    assert np.concatenate([*emitted, encoder.finish()]).tolist() == encode_with_library(
        library, text
    )
    assert encode_texts([text], vocabulary).values.tolist() == encode_with_library(
        library, text
    )


def reference_bpe(text, merges):
    tokens = list(text)
    for left, right in merges:
        position = 0
        while position < len(tokens) - 1:
            if tokens[position : position + 2] == [left, right]:
                tokens[position : position + 2] = [left + right]
            position += 1
    return tokens


def test_lookahead_bound_is_tight_for_chained_merges():
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (reference_bpe("abcd", merges), reference_bpe("abcde", merges)) == (
        ["ab", "cd"],
        ["a", "bc", "de"],
    )
    assert (compute_lookahead(merges), compute_lookahead(merges[::-1])) == (4, 1)
    with pytest.raises(ValueError, match="used before"):
        compute_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(20))
def test_appending_text_preserves_tokens_before_lookahead_window(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 5:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    for letters in product("ab", repeat=10):
        prefix_tokens, full_tokens = reference_bpe(letters[:7], merges), reference_bpe(
            letters, merges
        )
        n_stable = np.count_nonzero(
            np.cumsum([len(token) for token in prefix_tokens])
            <= 7 - compute_lookahead(merges)
        )
        assert prefix_tokens[:n_stable] == full_tokens[:n_stable]


@hypothesis_settings
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_streaming_decoding_matches_reference_tokenizer(vocabulary, library, ids):
    decoder = Decoder(vocabulary)
    text = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tokenizer_dir / "word_bpe_49k.json")


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    batch = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        (TextGenerator(1).prose(1000) + " 🚲") * 900,
    ]
    rows = collect_sorted_by_id(
        decode(encode(make_documents_df(spark, batch), vocabulary), vocabulary).drop(
            "text"
        )
    )
    assert [row.decoded == (text or "") for row, text in zip(rows, batch)] == [
        True
    ] * len(batch)
    assert all(4 * row.n_tokens == len(row.token_ids) for row in rows)


def test_sample_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for document in stored(sample_dir, "documents"):
        ids = encode_with_library(library, document["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(token_digests(spark, sample_dir), expected)
