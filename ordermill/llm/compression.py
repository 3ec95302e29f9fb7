"""Text quality rules based on word counts and compression ratio bands.

The compression ratio of prose depends mostly on its length. A much lower ratio indicates repetitive
text; a much higher one indicates random or encoded data. Ratios are checked per chunk as well as per
document, because a repetitive half and a random half average out to a ratio that looks like prose.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor

from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.words import (
    EncodedWords,
    as_bytes,
    mix64,
    split_words,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# (text length in bytes, min ratio, max ratio), where the ratio is compressed size / uncompressed size.
# The lower bounds allow for multi-byte scripts; the upper bounds are below the ratio of Base64.
PROSE_COMPRESSION_BANDS = (
    (64, 0.50, 1.30),
    (128, 0.40, 1.10),
    (256, 0.32, 1.00),
    (512, 0.26, 0.81),
    (1024, 0.22, 0.77),
    (4096, 0.17, 0.71),
    (16384, 0.14, 0.67),
    (65536, 0.12, 0.65),
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, band string"
)

WORD_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS first,
           unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, first FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 5)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    ``bands`` are interpolated over log length and held constant beyond the last entry. Texts shorter
    than the first entry are too short to evaluate and pass this check. A text also fails if more
    than ``max_odd_chunk_share`` of its chunks fall outside the band for ``chunk_bytes``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def outside(
        self, lengths: np.ndarray, ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the ratios below and above the band for their length."""
        knots, lower_bounds, upper_bounds = np.array(self.bands).T
        is_long_enough = lengths >= knots[0]
        log_lengths = np.log(np.maximum(lengths, 1))
        return (
            is_long_enough
            & (ratios < np.interp(log_lengths, np.log(knots), lower_bounds)),
            is_long_enough
            & (ratios > np.interp(log_lengths, np.log(knots), upper_bounds)),
        )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each document, without a shuffle. Adds:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words (split on ASCII whitespace), their
      code points, and characters in ``SYMBOLS``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text;
    - ``compression_ratio``, ``n_chunks``, ``n_repetitive_chunks``, ``n_incompressible_chunks``;
    - ``band``: ``prose``, ``repetitive`` or ``incompressible``;
    - ``base_failed``: too few words or too many repeated words; ``kept``: prose and not ``base_failed``.

    Null text is treated as empty: all counts are 0, the ratio is null and ``kept`` is false. Texts are
    never truncated. Values exactly at a threshold pass. Duplicate rows are preserved.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        byte_texts = as_bytes(texts)
        return _compute_word_metrics(
            split_words(texts), byte_texts
        ) | _compute_compression_metrics(byte_texts, rules)

    exceeds_repeat_limit = 100 * F.col(
        "n_repeat_words"
    ) > rules.max_repeat_percent * F.col("n_words")
    return (
        with_batch_columns(
            documents, text_or_empty(text_col), compute_metrics, _METRICS_SCHEMA
        )
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | exceeds_repeat_limit
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("band") == "prose"))
    )


def _compute_word_metrics(words: EncodedWords, byte_texts: np.ndarray) -> dict:
    lengths = words.spread(pc.utf8_length(words.vocabulary).to_numpy())
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in byte_texts
    )
    return {
        "n_words": words.codes.sizes,
        "word_chars": words.codes.totals(lengths.values),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in byte_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in non_blank_lines],
        "n_repeat_words": words.codes.totals(_repeated_ngram_mask(words)),
    }


def _repeated_ngram_mask(words: EncodedWords) -> np.ndarray:
    word_hashes = words.spread(
        mix64(np.arange(1, len(words.vocabulary) + 1, dtype=np.uint64))
    )
    ngram_hashes, is_complete = window_hashes(word_hashes, REPEAT_WINDOW)
    starts = np.flatnonzero(is_complete)
    doc_ngram_keys = ngram_hashes[starts] + words.codes.rows[starts].astype(np.uint64)
    sort_order = np.argsort(doc_ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(doc_ngram_keys[sort_order]) == 0)
    repeated_starts = starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(ngram_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _compute_compression_metrics(byte_texts: np.ndarray, rules: QualityRules) -> dict:
    compress = ZstdCompressor(level=rules.level).compress
    chunk_size = rules.chunk_bytes
    lengths = np.array([len(text) for text in byte_texts], np.int64)
    ratios = np.array([len(compress(text)) for text in byte_texts]) / np.maximum(
        lengths, 1
    )
    too_low, too_high = rules.outside(lengths, ratios)

    # The last chunk overlaps the previous one so that all chunks are the same size and cover every byte.
    n_chunks = np.where(lengths >= chunk_size, -(-lengths // chunk_size), 0)
    chunks = (
        text[min(start, len(text) - chunk_size) : start + chunk_size]
        for text in byte_texts[n_chunks > 0]
        for start in range(0, len(text), chunk_size)
    )
    chunk_ratios = np.array([len(compress(chunk)) / chunk_size for chunk in chunks])
    rows = np.repeat(np.arange(len(byte_texts)), n_chunks)
    n_low, n_high = (
        np.bincount(rows[mask], minlength=len(byte_texts))
        for mask in rules.outside(np.array(chunk_size), chunk_ratios)
    )
    too_many_outliers = n_low + n_high > rules.max_odd_chunk_share * n_chunks
    return {
        "compression_ratio": pa.array(ratios, mask=lengths == 0),
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
        "band": np.select(
            [
                too_low,
                too_high,
                too_many_outliers & (n_low >= n_high),
                too_many_outliers,
            ],
            ["repetitive", "incompressible", "repetitive", "incompressible"],
            "prose",
        ),
    }
