"""Tokenization, word hashing and shingling for batches of texts, backed by flat arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Terms are delimited by any character that is not a letter, digit or combining mark.
TERM_DELIMITER = r"[^\pL\pN\pM]"

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per text, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        sizes = self.sizes[row_indices]
        shifts = self.offsets[row_indices] - (np.cumsum(sizes) - sizes)
        return Ragged.of_sizes(
            self.values[np.arange(sizes.sum()) + np.repeat(shifts, sizes)], sizes
        )

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        return np.bincount(self.rows, weights, len(self))

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first)


@dataclass(frozen=True)
class EncodedWords:
    """Texts encoded as indices into ``vocabulary``, so each distinct word is processed once per batch."""

    vocabulary: pa.Array
    codes: Ragged

    def spread(self, vocab_values: np.ndarray) -> Ragged:
        """Map each word of each text to its entry in ``vocab_values``."""
        return Ragged(vocab_values[self.codes.values], self.codes.offsets)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, stable across batches."""
        return self.spread(hash_strings(self.vocabulary))


class InvertedIndex:
    """An inverted index from uniformly distributed 64-bit keys to their positions in the input array."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, counts = np.unique(keys, return_counts=True)
        self._places = Ragged.of_sizes(np.argsort(keys, kind="stable"), counts)
        self._mask = (1 << max(16, (8 * len(self._keys)).bit_length())) - 1
        self._may_hold = np.zeros(self._mask + 1, bool)
        self._may_hold[self._keys.view(np.int64) & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of probe positions and key positions, with one entry per match."""
        candidates = np.flatnonzero(self._may_hold[probes.view(np.int64) & self._mask])
        slots = np.minimum(
            np.searchsorted(self._keys, probes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[slots] == probes[candidates]
        postings = self._places.take(slots[is_match])
        return candidates[is_match][postings.rows], postings.values


def split_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts on ASCII whitespace."""
    return _dictionary_encode(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase alphanumeric terms, discarding punctuation."""
    words = split_words(texts)
    needs_split = pc.invert(pc.ascii_is_alnum(words.vocabulary))
    normalized = pc.replace_substring_regex(
        words.vocabulary.filter(needs_split), TERM_DELIMITER, " "
    )
    terms = split_words(pc.replace_with_mask(words.vocabulary, needs_split, normalized))
    term_codes = terms.codes.take(words.codes.values)
    return EncodedWords(
        pc.utf8_lower(terms.vocabulary),
        Ragged(term_codes.values, term_codes.offsets[words.codes.offsets]),
    )


def as_bytes(strings: pa.Array) -> np.ndarray:
    """Convert strings to a NumPy object array of UTF-8 ``bytes``."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def window_hashes(word_hashes: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and whether it fits within its text."""
    padded = np.concatenate([word_hashes.values, np.zeros(width, np.uint64)])
    hashes = word_hashes.values.copy()
    is_complete = np.ones(len(hashes), bool)
    for step in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
        is_complete[word_hashes.offsets[1:][word_hashes.sizes >= step] - step] = False
    return mix64(hashes), is_complete


def hash_ngrams(word_hashes: Ragged, width: int) -> Ragged:
    """Hash all n-grams of ``width`` words in text order. Shorter texts produce no hashes."""
    hashes, is_complete = window_hashes(word_hashes, width)
    return Ragged(hashes, word_hashes.offsets).where(is_complete)


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Like ``hash_ngrams``, but hash a non-empty text with fewer than ``width`` words as a single shingle."""
    hashes, is_complete = window_hashes(word_hashes, width)
    for row in np.flatnonzero((word_hashes.sizes > 0) & (word_hashes.sizes < width)):
        hashes[word_hashes.offsets[row]] = xxh3_64_intdigest(word_hashes[row].tobytes())
        is_complete[word_hashes.offsets[row]] = True
    return Ragged(hashes, word_hashes.offsets).where(is_complete)


def _dictionary_encode(word_lists: pa.ListArray) -> EncodedWords:
    encoded = word_lists.flatten().dictionary_encode()
    codes = Ragged.of_sizes(
        encoded.indices.to_numpy().astype(np.int64),
        pc.list_value_length(word_lists).to_numpy(),
    )
    # Splitting produces an empty token when a text has leading or trailing whitespace.
    empty_code = pc.index(encoded.dictionary, "").as_py()
    return EncodedWords(
        encoded.dictionary,
        codes if empty_code < 0 else codes.where(codes.values != empty_code),
    )
