"""Benchmark decontamination: detect short test items inside long documents.

MinHash estimates Jaccard similarity, which is close to zero for an item inside a long text. As in
LSH Ensemble (Zhu et al., VLDB 2016), items are therefore partitioned by size, and the containment
threshold is converted to a similarity threshold per partition. Each text is split into tiles whose
length is the partition's upper bound, at most twice the size of any of its items. If the text contains
a fraction ``t`` of an item's shingles, at any positions, each of the item's min-hashes matches that of
some tile with probability at least ``t / 3``, regardless of text length. A single collision makes the
item a candidate. Items shorter than a shingle are matched against the text's n-grams of the same length.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.llm.batches import temp_column_name, text_or_empty, with_batch_columns
from ordermill.llm.words import InvertedIndex, Ragged, mix64, hash_ngrams, split_terms
from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Search settings. A text matches an item if it contains at least ``threshold`` of its distinct shingles.

    ``miss_chance`` bounds the false negative probability for an item exactly at the threshold. The benchmark
    is searched in blocks of about ``block_bytes`` of text, which limits the size of the broadcast index.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_bytes: int = 16 << 20

    @property
    def n_hashes(self) -> int:
        """The MinHash signature length required to achieve ``miss_chance``."""
        return math.ceil(math.log(self.miss_chance) / math.log(1 - self.threshold / 3))


class BenchmarkIndex:
    """MinHash index of benchmark items, partitioned by the next power of two above their size."""

    def __init__(
        self, ids: np.ndarray, texts: pa.Array, containment: ContainmentConfig
    ) -> None:
        self._containment = containment
        self._multipliers = (
            mix64(np.arange(1, containment.n_hashes + 1, dtype=np.uint64)) | 1
        )
        word_hashes = split_terms(texts).hashes()
        self._ids = ids
        self._sets = hash_ngrams(word_hashes, containment.shingle_words).distinct()
        self._short_items = [
            (
                n_words,
                item_indices,
                InvertedIndex(
                    hash_ngrams(word_hashes.take(item_indices), n_words).values
                ),
            )
            for n_words in range(1, containment.shingle_words)
            if len(item_indices := np.flatnonzero(word_hashes.sizes == n_words))
        ]
        upper_bounds = 1 << np.frexp(self._sets.sizes)[1].astype(np.int64)
        self._partitions = []
        for upper_bound in np.unique(upper_bounds[self._sets.sizes > 0]):
            item_indices = np.flatnonzero(upper_bounds == upper_bound)
            tiles, _ = _split_into_tiles(self._sets.take(item_indices), upper_bound)
            signatures = [
                _min_hashes(tiles, multiplier) for multiplier in self._multipliers
            ]
            self._partitions.append(
                (upper_bound, item_indices, InvertedIndex(np.concatenate(signatures)))
            )

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """Return the matching items for each text, with their exact containment scores."""
        word_hashes = split_terms(texts).hashes()
        text_shingles = hash_ngrams(word_hashes, self._containment.shingle_words)
        results = [[] for _ in range(len(texts))]
        candidates = self._candidates(text_shingles)
        for row in np.flatnonzero(candidates.sizes):
            item_shingles = self._sets.take(candidates[row])
            scores = (
                item_shingles.totals(np.isin(item_shingles.values, text_shingles[row]))
                / item_shingles.sizes
            )
            for item_id, score in zip(self._ids[candidates[row]], scores):
                if score >= self._containment.threshold:
                    results[row].append({"item_id": item_id, "containment": score})
        for n_words, item_indices, postings in self._short_items:
            ngrams = hash_ngrams(word_hashes, n_words).distinct()
            hits, positions = postings.find(ngrams.values)
            for row, item_id in zip(
                ngrams.rows[hits], self._ids[item_indices[positions]]
            ):
                results[row].append({"item_id": item_id, "containment": 1.0})
        return results

    def _candidates(self, text_shingles: Ragged) -> Ragged:
        """For each text, return the indices of items that share a min-hash with any of its tiles."""
        pairs = [np.empty(0, np.int64)]
        for upper_bound, item_indices, postings in self._partitions:
            tiles, rows = _split_into_tiles(text_shingles, upper_bound)
            for multiplier in self._multipliers:
                hit_tiles, positions = postings.find(_min_hashes(tiles, multiplier))
                pairs.append(
                    np.unique(
                        rows[hit_tiles] << 32
                        | item_indices[positions % len(item_indices)]
                    )
                )
        pairs = np.unique(np.concatenate(pairs))
        return Ragged.of_sizes(
            pairs & 0xFFFFFFFF, np.bincount(pairs >> 32, minlength=len(text_shingles))
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Add ``matches``, the ``(item_id, containment)`` of each item found in a text, and a ``contaminated`` flag.

    Case and punctuation are ignored. Containment is computed exactly over the full text, and the
    threshold is inclusive. The documents are scanned once per benchmark block; a single block
    requires no shuffle.

    An item shorter than a shingle matches any text that contains its words consecutively. Texts and
    items that are null or have no words never match. Items without an id are reported with a null id,
    and duplicate items are reported once. Duplicate documents are preserved.
    """
    items = benchmark.select(
        column(item_id_col).cast("long").alias("id"),
        text_or_empty(item_text_col).alias("text"),
    )
    # Include the signature size, a fixed overhead per item regardless of text length.
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + 8 * containment.n_hashes)).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / containment.block_bytes)

    def search_block(block_id: int) -> DataFrame:
        block_items = (
            items.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block_id)
            .distinct()
            .toArrow()
        )
        ids = np.array(block_items["id"].to_pylist(), object)
        texts = block_items["text"].combine_chunks()
        index = documents.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(ids, texts, containment)
        )
        return with_batch_columns(
            documents,
            text_or_empty(text_col),
            lambda batch: {"matches": index.value.matches(batch)},
            f"matches {_MATCHES_SCHEMA}",
        )

    result = search_block(0)
    if n_blocks > 1:
        result = _add_matches(result, map(search_block, range(1, n_blocks)), text_col)
    return result.withColumns(
        {"matches": F.sort_array("matches"), "contaminated": F.size("matches") > 0}
    )


def _add_matches(
    result: DataFrame, other_results: Iterable[DataFrame], text_col: str
) -> DataFrame:
    """Search the remaining blocks sequentially, materialize only their hits, and join them back on the text hash."""
    key_col = temp_column_name()
    hits_col = temp_column_name()
    text_hash = F.md5(column(text_col)).alias(key_col)
    hits = [
        materialize(df.select(text_hash, F.explode("matches").alias("hit")).distinct())
        for df in other_results
    ]
    hits_by_key = materialize(
        reduce(DataFrame.union, hits)
        .groupBy(key_col)
        .agg(F.collect_list("hit").alias(hits_col))
    )
    return (
        lookup_join(result.select("*", text_hash), hits_by_key, key_col)
        .withColumn("matches", F.concat("matches", F.coalesce(hits_col, F.array())))
        .drop(key_col, hits_col)
    )


def _split_into_tiles(
    shingles: Ragged, tile_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one column per tile, and each tile's source row. Rows are padded with their last value."""
    n_tiles = -(-shingles.sizes // tile_size)
    rows = np.repeat(np.arange(len(shingles)), n_tiles)
    starts = shingles.offsets[rows] + tile_size * (
        np.arange(len(rows)) - (np.cumsum(n_tiles) - n_tiles)[rows]
    )
    return (
        shingles.values[
            np.minimum(
                starts + np.arange(tile_size)[:, None], shingles.offsets[rows + 1] - 1
            )
        ],
        rows,
    )


def _min_hashes(tiles: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return the min-hash of each tile. ``multiplier`` must be odd for the product to permute 64-bit values."""
    return (tiles * multiplier).min(axis=0)
