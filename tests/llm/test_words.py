import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.words import (
    InvertedIndex,
    mix64,
    hash_shingles,
    split_terms,
    split_words,
)
from tests.llm.support import shingle_set

batch_strategy = st.lists(st.text("ab É-.\n\t\x0b\u00a0軽", max_size=30), max_size=6)
hypothesis_settings = settings(deadline=None, database=None)


def spelt(words):
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[token_id] for token_id in token_ids] for token_ids in words.codes
    ]


@hypothesis_settings
@given(batch_strategy)
def test_word_and_term_tokenization_matches_regex(texts):
    batch = pa.array(["skipped", *texts])[1:]
    assert spelt(split_words(batch)) == [
        re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts
    ]
    assert spelt(split_terms(batch)) == [
        re.findall(r"\w+", text.lower()) for text in texts
    ]


@hypothesis_settings
@given(batch_strategy, st.integers(1, 5))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    words = split_words(pa.array(texts, pa.string()))
    hashed = [
        hashes.tolist() for hashes in hash_shingles(words.hashes(), width).distinct()
    ]
    unhashed = [shingle_set(tokens, width) for tokens in spelt(words)]
    assert [len(hashes) for hashes in hashed] == [
        len(shingles) for shingles in unhashed
    ]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@hypothesis_settings
@given(st.lists(st.integers(0, 9)), st.lists(st.integers(0, 12)))
def test_inverted_index_finds_all_matching_pairs(keys, probes):
    matches = InvertedIndex(mix64(np.array(keys, np.uint64))).find(
        mix64(np.array(probes, np.uint64))
    )
    assert list(zip(*matches)) == [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if probe == key
    ]
