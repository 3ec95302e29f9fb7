"""Licence detection using winnowing fingerprints to find candidate templates and banded alignment to score them.

Winnowing (Schleimer et al., SIGMOD 2003) keeps the minimum hash in each window of word n-grams, so a
text and a template that share a long enough run of words share a fingerprint. The positions of shared
fingerprints determine the band of diagonals used for the word-level alignment.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.license_templates import COMMON_TEMPLATES, LicenseTemplate
from ordermill.llm.words import (
    TERM_DELIMITER,
    InvertedIndex,
    Ragged,
    hash_ngrams,
    split_terms,
)

# Per tier: minimum template length in words, n-gram size, window size in n-grams, and the fraction of a
# template's fingerprints a candidate must match. Scattered edits break more long n-grams than short ones.
_FINGERPRINT_TIERS = ((24, 4, 4, 1 / 16), (3, 2, 2, 1 / 5))
_MATCH, _MISMATCH, _GAP = 2, -1, -1
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)


class Alignment(NamedTuple):
    """A local alignment: its score and the ``(template position, text position)`` of each matched word."""

    score: int
    pairs: list[tuple[int, int]]


@dataclass(frozen=True)
class _FingerprintTier:
    """Winnowing parameters and fingerprint index for the templates in one length range."""

    gram_words: int
    window: int
    least_share: float
    postings: InvertedIndex
    templates: np.ndarray
    places: np.ndarray


class TemplateIndex:
    """An inverted index of template fingerprints, plus the word hashes needed for alignment."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._words = split_terms(
            pa.array([template.text for template in templates], pa.string())
        ).hashes()
        key_words = split_terms(
            pa.array([template.key_words for template in templates], pa.string())
        ).hashes()
        self._key_words = [set(words.tolist()) for words in key_words]
        # Maximum number of words by which insertions or deletions may shift a match off its diagonal.
        self._slack = 2 + self._words.sizes // 8
        self._grains = []
        is_unassigned = np.ones(len(templates), bool)
        for min_words, ngram_size, window, min_hit_ratio in _FINGERPRINT_TIERS:
            selected = np.flatnonzero(is_unassigned & (self._words.sizes >= min_words))
            is_unassigned[selected] = False
            hashes, rows, positions = winnow(
                self._words.take(selected), ngram_size, window
            )
            self._grains.append(
                _FingerprintTier(
                    ngram_size,
                    window,
                    min_hit_ratio,
                    InvertedIndex(hashes),
                    selected[rows],
                    positions,
                )
            )
        if is_unassigned.any():
            raise ValueError(
                f"A template needs at least {_FINGERPRINT_TIERS[-1][0]} words."
            )

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the best non-overlapping matches for each text, ordered by position."""
        words = split_terms(texts).hashes()
        alignments_by_row = [[] for _ in range(len(texts))]
        for row, template_id, low, high in self._candidates(words):
            if alignment := self._confirm(template_id, words[row], low, high):
                alignments_by_row[row].append((template_id, alignment))
        return [
            self._report(texts[row : row + 1], alignments) if alignments else []
            for row, alignments in enumerate(alignments_by_row)
        ]

    def _candidates(self, words: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text row, template id, min diagonal, max diagonal)`` for each cluster of shared fingerprints."""
        for tier in self._grains:
            hashes, rows, positions = winnow(words, tier.gram_words, tier.window)
            query_idx, posting_idx = tier.postings.find(hashes)
            hits = np.stack(
                [
                    rows[query_idx],
                    tier.templates[posting_idx],
                    positions[query_idx] - tier.places[posting_idx],
                ]
            )
            hit_rows, template_ids, diagonals = hits[:, np.lexsort(hits[::-1])]
            is_start = np.diff(diagonals, prepend=0) > 2 * self._slack[template_ids]
            is_start |= (np.diff(hit_rows, prepend=-1) != 0) | (
                np.diff(template_ids, prepend=-1) != 0
            )
            # Diagonals half a template length apart belong to separate occurrences, even if those are adjacent.
            drift = diagonals - diagonals[is_start][np.cumsum(is_start) - 1]
            starts = np.flatnonzero(
                is_start
                | (
                    np.diff(2 * drift // self._words.sizes[template_ids], prepend=0)
                    != 0
                )
            )
            n_hits = np.diff(starts, append=len(hit_rows))
            has_enough_hits = (
                n_hits
                >= tier.least_share * np.bincount(tier.templates)[template_ids[starts]]
            )
            starts, ends = (
                starts[has_enough_hits],
                (starts + n_hits - 1)[has_enough_hits],
            )
            slack = self._slack[template_ids[starts]]
            bands = np.column_stack(
                [
                    hit_rows[starts],
                    template_ids[starts],
                    diagonals[starts] - slack,
                    diagonals[ends] + slack,
                ]
            )
            yield from bands.tolist()

    def _confirm(
        self, template_id: int, text: np.ndarray, low: int, high: int
    ) -> Alignment | None:
        size = self._words.sizes[template_id]
        key_words = self._key_words[template_id]
        start = max(low, 0)
        segment = text[start : high + size].tolist()
        if not key_words.issubset(segment):
            return None
        score, pairs = banded_smith_waterman(
            self._words[template_id].tolist(), segment, low - start, high - start
        )
        if len(pairs) / size < self._min_coverage or not key_words.issubset(
            segment[text_pos] for _, text_pos in pairs
        ):
            return None
        return Alignment(
            score,
            [(template_pos, start + text_pos) for template_pos, text_pos in pairs],
        )

    def _report(
        self, text: pa.Array, alignments: list[tuple[int, Alignment]]
    ) -> list[dict]:
        normalized_text = pc.replace_substring_regex(text, TERM_DELIMITER, " ")[
            0
        ].as_py()
        spans = [word.span() for word in re.finditer("[^ ]+", normalized_text)]
        ranked = sorted(
            (
                -score,
                -len(pairs) / self._words.sizes[template_id],
                self._licenses[template_id],
                pairs[0][1],
                pairs[-1][1],
            )
            for template_id, (score, pairs) in alignments
        )
        is_covered = np.zeros(len(spans), bool)
        matches = []
        for _, neg_coverage, license_id, first, last in ranked:
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                start, end = spans[first][0], spans[last][1]
                matches.append(
                    {
                        "license": license_id,
                        "coverage": -neg_coverage,
                        "start": start,
                        "end": end,
                    }
                )
        return sorted(matches, key=lambda match: match["start"])


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_TEMPLATES,
    min_coverage: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Find licence texts and notices anywhere in each text, without a shuffle. Adds:

    - ``license_matches``: each match's ``license``, its ``coverage`` (the fraction of template words
      matched, at least ``min_coverage``), and its span ``[start, end)`` in code points;
    - ``licenses``: the distinct licence names, sorted.

    Case, punctuation, comment markers and line breaks are ignored. Overlapping matches are resolved by
    highest alignment score, then highest coverage, then licence name. Null texts and texts with no words
    get empty arrays, as do all texts if there are no templates. Duplicate rows each get their own result.
    """
    index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, min_coverage)
    )
    scanned = with_batch_columns(
        documents,
        text_or_empty(text_col),
        lambda texts: {"license_matches": index.value.matches(texts)},
        f"license_matches {_MATCHES_SCHEMA}",
    )
    return scanned.withColumn(
        "licenses", F.sort_array(F.array_distinct(F.col("license_matches")["license"]))
    )


def winnow(
    words: Ragged, ngram_size: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the winnowing fingerprints of all texts as arrays of hashes, row indices and word positions."""
    ngrams = hash_ngrams(words, ngram_size)
    n_windows = max(len(ngrams.values) - window + 1, 0)
    shifted = [ngrams.values[offset : offset + n_windows] for offset in range(window)]
    min_hashes = reduce(np.minimum, shifted)
    in_same_text = ngrams.rows[:n_windows] == ngrams.rows[window - 1 :]
    is_selected = np.zeros(len(ngrams.values), bool)
    for offset, hashes in enumerate(shifted):
        is_selected[offset : offset + n_windows] |= in_same_text & (
            hashes == min_hashes
        )
    selected = np.flatnonzero(is_selected)
    rows = ngrams.rows[selected]
    return ngrams.values[selected], rows, selected - ngrams.offsets[rows]


def banded_smith_waterman(
    template: Sequence[int], text: Sequence[int], low: int, high: int
) -> Alignment:
    """Run Smith-Waterman local alignment within the band ``low <= text position - template position <= high``."""
    width = high - low + 1
    words = np.array(text, np.uint64)
    # Row ``template_pos + 1`` stores the band for that template word, starting at column 1. The rest is zero padding.
    scores = np.zeros((len(template) + 1, width + 2), np.int32)
    gap_penalties = _GAP * np.arange(width, dtype=np.int32)
    for template_pos in range(max(-high, 0), min(len(template), len(text) - low)):
        start = max(template_pos + low, 0)
        end = min(template_pos + high + 1, len(text))
        left = start - template_pos - low + 1
        right = end - template_pos - low + 1
        match_scores = np.where(
            words[start:end] == template[template_pos],
            np.int32(_MATCH),
            np.int32(_MISMATCH),
        )
        best = np.maximum(
            np.maximum(
                scores[template_pos, left:right] + match_scores,
                scores[template_pos, left + 1 : right + 1] + _GAP,
            ),
            0,
        )
        # The gap penalty is linear, so a running maximum handles all skipped text words in the row in one pass.
        row_penalties = gap_penalties[: end - start]
        scores[template_pos + 1, left:right] = (
            np.maximum.accumulate(best - row_penalties) + row_penalties
        )

    row, col = end = divmod(int(scores.argmax()), width + 2)
    pairs = []
    while score := scores[row, col]:
        if score == scores[row - 1, col + 1] + _GAP:
            row, col = row - 1, col + 1
        elif score == scores[row, col - 1] + _GAP:
            col -= 1
        else:
            row -= 1
            if template[row] == text[text_pos := row + low + col - 1]:
                pairs.append((row, text_pos))
    return Alignment(int(scores[end]), pairs[::-1])
