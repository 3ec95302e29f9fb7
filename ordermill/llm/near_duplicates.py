"""Near-duplicate detection using SetSketch LSH banding, a likelihood filter and exact Jaccard verification.

Candidate pairs are never materialized. Documents are compared in tiles of bounded size, and each tile
emits at most one edge per document:

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Documents that match on a band of registers form a bucket. Buckets with the same minimum id are merged
   into one candidate group, so documents that match on many bands are compared only once.
3. A group that fits in one tile is resolved there. A large group is split into a chain of overlapping
   tiles, where a few probe documents are compared with the rest. This links any number of close copies.
4. A similarity bound based on unshared shingle counts prunes most members of a large group that are still
   unlinked. This eliminates groups that only share boilerplate.
5. The rest are compared with their group's centre (its most typical member), which links variants of one
   original even if they are dissimilar to each other. Only documents still unlinked after that are
   compared with all the others, tile by tile.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ordermill.functions.columns import column
from ordermill.llm import set_sketch
from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.words import Ragged, hash_shingles, split_words
from ordermill.operators.graphs import connected_components
from ordermill.operators.joins import lookup_join, skew_join
from ordermill.operators.key_set import KeySet
from ordermill.sources.scratch import materialize, materialize_with_cleanup

MAX_BROADCAST_MEMBERS = 500_000

_PROBE_DOCS_PER_BLOCK = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH banding and block size settings for near-duplicate detection.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Enough bands of ``band_registers`` registers are used to keep the false negative
    probability for a pair at the threshold within ``miss_chance``; the likelihood test has the same bound.
    A tile holds two blocks, each limited to roughly ``block_documents`` documents and ``block_shingles`` shingles.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_registers: int = 4
    miss_chance: float = 1e-6
    block_documents: int = 128
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and not above 1.")

    @cached_property
    def n_bands(self) -> int:
        """The number of bands needed to keep the false negative probability within ``miss_chance``."""
        band_miss_prob = max(1 - self.threshold**self.band_registers, self.miss_chance)
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    def is_reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Check whether ``intersection / union`` meets the threshold, using exact integer arithmetic."""
        return intersection * self._ratio.denominator >= union * self._ratio.numerator


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A to Z lowercased; a text shorter than the shingle size
    forms a single shingle. ``component_id`` is the minimum id in the connected component, and only that
    document is ``kept``. The similarity threshold is inclusive. Matches are verified against the 64-bit
    hashes of all shingles in the full texts.

    Null texts and texts with no words have no shingles, match nothing and are kept. Rows that share an
    id are deduplicated to the one whose text sorts last. A row with a null id matches nothing and is
    kept, with a null component. Other input columns are not returned.
    """
    texts = documents.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    return _find_groups(
        _deduplicate_by_id(texts, "id", "text"), similarity
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that ``find_near_duplicate_groups`` keeps, with all their columns and one row per id."""
    documents = _deduplicate_by_id(documents, id_col, text_col)
    texts = documents.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    dropped_ids = (
        _find_groups(texts, similarity)
        .where(~F.col("kept"))
        .select(F.col("id").alias(id_col))
    )
    return KeySet(dropped_ids, id_col).exclude(documents)


def _deduplicate_by_id(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Keep the row whose text sorts last for each id. Only rows with duplicate ids are shuffled."""
    counts = documents.groupBy(column(id_col).alias("id")).count()
    duplicate_ids = materialize(
        counts.where("count > 1 AND id IS NOT NULL").select(F.col("id").alias(id_col))
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicate_keys = KeySet(duplicate_ids, id_col)
    row = F.struct(*map(column, documents.columns))
    max_row = F.max_by(row, F.struct(text_or_empty(text_col), F.to_json(row))).alias(
        "row"
    )
    deduplicated = (
        duplicate_keys.select(documents)
        .groupBy(column(id_col).alias("id"))
        .agg(max_row)
        .select("row.*")
    )
    return duplicate_keys.exclude(documents).unionByName(deduplicated)


def _find_groups(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketches = materialize(
        _sketch_texts(texts, similarity, "digest binary", _compute_set_digests)
    )
    valid_sketches = sketches.where("size > 0 AND id IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("digest", "size", "registers").agg(
            F.min("id").alias("id")
        )
    )
    representative_ids = representatives.select("digest", F.col("id").alias("original"))
    components = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _cluster_distinct_sets(representatives, texts, similarity),
    )
    with_representative = lookup_join(
        sketches.drop("registers"), representative_ids, "digest"
    )
    with_component = lookup_join(
        with_representative, components.toDF("original", "component"), "original"
    )
    component = F.when(
        F.col("id").isNotNull(), F.coalesce("component", "original", "id")
    )
    return with_component.select(
        "id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _sketch_texts(
    texts: DataFrame,
    similarity: SimilarityConfig,
    schema: str,
    extra_columns_fn: Callable[[Ragged], dict],
) -> DataFrame:
    """Return each text's ``id``, shingle set ``size``, sketch ``registers`` and the columns from ``extra_columns_fn``."""

    def sketch_batch(batch: pa.Array) -> dict:
        sets = hash_shingles(
            split_words(pc.ascii_lower(batch)).hashes(), similarity.shingle_words
        ).distinct()
        registers = set_sketch.build_sketches(
            sets, similarity.n_bands * similarity.band_registers
        )
        return {
            "size": sets.sizes,
            "registers": [row.tobytes() for row in registers],
            **extra_columns_fn(sets),
        }

    return with_batch_columns(
        texts,
        text_or_empty("text"),
        sketch_batch,
        f"size long, registers binary, {schema}",
    ).drop("text")


def _compute_set_digests(sets: Ragged) -> dict:
    return {"digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets]}


def _to_shingle_arrays(sets: Ragged) -> dict:
    return {
        "shingles": pa.ListArray.from_arrays(sets.offsets, sets.values.view(np.int64))
    }


def _cluster_distinct_sets(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for each distinct shingle set connected to one with a smaller id."""
    blocked = materialize(
        _assign_blocks(
            _build_candidate_groups(representatives, similarity), ["hub"], similarity
        )
    )
    # Tile n contains blocks n and n + 1.
    tiles = F.array_distinct(
        F.expr("array(greatest(block - 1, 0), greatest(least(block, n_blocks - 2), 0))")
    )
    is_sampled = (
        F.pmod(F.hash("id"), F.lit(similarity.block_documents)) < _PROBE_DOCS_PER_BLOCK
    )
    assignment = F.struct(
        "hub", "tile", ((F.col("n_blocks") <= 2) | is_sampled).alias("probes")
    )
    # A document has at most two tile assignments per band. Join them before shingling so its set is shuffled only once.
    assignments = (
        blocked.withColumn("tile", F.explode(tiles))
        .groupBy("id")
        .agg(F.collect_list(assignment).alias("seats"))
    )
    candidates = texts.join(
        (
            F.broadcast(assignments)
            if blocked.count() <= MAX_BROADCAST_MEMBERS
            else assignments
        ),
        "id",
    )
    sets = materialize(
        _sketch_texts(
            candidates, similarity, "shingles array<long>", _to_shingle_arrays
        )
    )

    tiled_sets = sets.select("*", F.inline("seats"), F.col("id").alias("component"))
    components = connected_components(
        _link_in_tiles(tiled_sets.drop("seats"), similarity)
    )
    return _resolve_large_groups(
        blocked.where("n_blocks > 2"), components, sets.drop("seats"), similarity
    )


def _resolve_large_groups(
    members: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Update the components with any edges that the overlapping tiles missed in large groups."""
    labels = lookup_join(members.select("id"), components.toDF("id", "component"), "id")
    labels = materialize(
        labels.select("id", F.coalesce("component", "id").alias("component")).distinct()
    )
    if labels.isEmpty():
        return components
    sets = materialize(sets.join(labels, "id"))

    def find_edges(assignments: DataFrame) -> DataFrame:
        return materialize(
            _link_in_tiles(
                skew_join(assignments, sets.drop("component"), "id"), similarity
            )
        )

    candidates = materialize(_filter_linkable_members(members, sets, similarity))
    center_edges = find_edges(_build_center_tiles(candidates))
    edges = center_edges.union(
        find_edges(
            _build_remaining_tiles(
                materialize(_relabel_components(candidates, center_edges)), similarity
            )
        )
    )
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _build_candidate_groups(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(hub, id, size)`` for members of non-singleton LSH buckets, where ``hub`` is the bucket's minimum id."""
    band_bytes = similarity.band_registers * set_sketch.REGISTER.itemsize
    bands = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.n_bands - 1)))
    )
    bucket = F.xxhash64(
        "band", F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    )
    entries = bands.select(bucket.alias("bucket"), "id", "size")
    hubs = (
        entries.groupBy("bucket")
        .agg(F.min("id").alias("hub"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        skew_join(entries, hubs.drop("n"), "bucket")
        .select("hub", "id", "size")
        .distinct()
    )


def _assign_blocks(
    members: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` blocks of bounded size, indexed by ``block``."""
    blocks_needed = F.greatest(
        F.count("*") / similarity.block_documents,
        F.sum("size") / similarity.block_shingles,
    )
    counts = members.groupBy(*keys).agg(F.ceil(blocks_needed).alias("n_blocks"))
    return skew_join(members, counts, keys).withColumn(
        "block", F.pmod(F.xxhash64("hub", "id"), F.col("n_blocks"))
    )


def _filter_linkable_members(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members of large groups that could still match another component, and add their group's ``centre``.

    Shingles private to one component add to the union with any document outside it, but never to the
    intersection. The centre is the member with the fewest private shingles, so a member can only match
    if ``shared / (size + centre.private)`` meets the threshold.
    """
    shingles = sets.select("id", "component", F.explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared = skew_join(
        shingles,
        materialize(shingle_flags.where("is_shared").select("shingle")),
        "shingle",
        "left_semi",
    )
    with_counts = materialize(
        members.join(
            shared.groupBy("id", "component").agg(F.count("*").alias("shared")), "id"
        )
    )
    centers = with_counts.groupBy("hub").agg(
        F.expr("min(struct(size - shared AS private, id, component)) AS centre")
    )
    can_meet_threshold = similarity.is_reached(
        F.col("shared"), F.col("size") + F.col("centre.private")
    )
    return skew_join(with_counts, centers, "hub").where(can_meet_threshold)


def _build_center_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each large group's centre with every block in the group."""
    centers = members.selectExpr(
        "hub", "block", "centre.id", "centre.component", "true"
    ).distinct()
    return members.selectExpr(
        "hub", "block AS tile", "id", "component", "false AS probes"
    ).union(centers)


def _relabel_components(members: DataFrame, center_edges: DataFrame) -> DataFrame:
    """Relabel each component that matched a centre, choosing the matched centre with the highest in-degree."""
    with_degree = skew_join(center_edges, center_edges.groupBy("b").count(), "b")
    new_labels = with_degree.groupBy(F.col("a").alias("component")).agg(
        F.max(F.struct("count", "b"))["b"].alias("joined")
    )
    relabeled = lookup_join(members, new_labels, "component")
    return relabeled.select(
        "hub", "id", "size", F.coalesce("joined", "component").alias("component")
    )


def _build_remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that compare members outside a group's largest component with each other and with that component.

    Blocks of the largest component are numbered from -1 down and the others from 0 up. Each non-negative
    block probes itself and every lower block, so the largest component is never compared with itself.
    """
    sizes = members.groupBy("hub", "component").count()
    largest = sizes.groupBy("hub").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    flagged = skew_join(members, largest, "hub").withColumn(
        "is_stray", F.col("component") != F.col("largest")
    )
    signed_block = F.when(F.col("is_stray"), F.col("block")).otherwise(
        -1 - F.col("block")
    )
    blocked = materialize(
        _assign_blocks(flagged, ["hub", "is_stray"], similarity).withColumn(
            "block", signed_block
        )
    )
    block_ranges = blocked.groupBy("hub").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    paired_blocks = F.sequence(
        F.when(F.col("is_stray"), F.col("first")).otherwise(0), F.col("last")
    )
    assignments = skew_join(blocked, block_ranges.where("last >= 0"), "hub").withColumn(
        "partner", F.explode(paired_blocks)
    )
    tile = F.struct(
        F.greatest("block", "partner").alias("upper"),
        F.least("block", "partner").alias("lower"),
    )
    is_probe = F.col("block") >= F.col("partner")
    return assignments.select(
        "hub", tile.alias("tile"), "id", "component", is_probe.alias("probes")
    )


def _link_in_tiles(seated: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compare the sets in each ``(hub, tile)`` and return edges ``(a, b)`` where component ``a`` merges into ``b``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = _merge_tile_components(tile, similarity)
        return pa.table({"a": old_labels, "b": new_labels}).filter(
            old_labels != new_labels
        )

    return seated.groupBy("hub", "tile").applyInArrow(find_tile_edges, "a long, b long")


def _merge_tile_components(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return each document's component after merging probes with their matches under the smallest probe label."""
    components = tile["component"].to_numpy().copy()
    sizes = tile["size"].to_numpy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), set_sketch.REGISTER
    ).reshape(len(tile), -1)
    unique_shingles, codes = np.unique(
        pc.list_flatten(tile["shingles"]).to_numpy(), return_inverse=True
    )
    sets = Ragged.of_sizes(codes, sizes)
    probe_by_shingle = np.full(len(unique_shingles), -1)
    is_probe = tile["probes"].to_numpy()
    is_pending = np.ones(len(tile), bool)
    for row in np.flatnonzero(is_probe):
        is_pending[row] = False
        candidates = np.flatnonzero(is_pending & (components != components[row]))
        register_matches = (registers[candidates] == registers[row]).reshape(
            -1, similarity.n_bands, similarity.band_registers
        )
        candidates = candidates[register_matches.all(axis=2).any(axis=1)]
        if not len(candidates):
            continue
        likelihood = set_sketch.JointLikelihood(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            likelihood.may_reach(similarity.threshold, similarity.miss_chance)
        ]
        probe_by_shingle[sets[row]] = row
        candidate_sets = sets.take(candidates)
        overlap = candidate_sets.where(
            probe_by_shingle[candidate_sets.values] == row
        ).sizes
        matches = candidates[
            similarity.is_reached(overlap, sizes[row] + sizes[candidates] - overlap)
        ]
        if len(matches):
            merge_mask = np.isin(components, components[np.append(matches, row)])
            components[merge_mask] = components[merge_mask & is_probe].min()
    return components
