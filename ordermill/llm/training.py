"""Distributed training of text models by iterative parameter mixing (McDonald et al., NAACL 2010).

A bounded sample of labelled texts is partitioned into shards. In each round, every shard trains the same
model on its own examples, and the results are averaged. Only model parameters are collected to the driver.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.llm.batches import prepare_workers, text_or_empty
from ordermill.sources.scratch import materialize

Model = TypeVar("Model")
Update = TypeVar("Update")

SHARD_EXAMPLES = 2000
SHARD_BYTES = 16 << 20


@dataclass(frozen=True)
class Shards:
    """Labelled texts in a fixed pseudo-random order, in shards of about ``SHARD_EXAMPLES`` or ``SHARD_BYTES``."""

    rows: DataFrame

    def apply(
        self, func: Callable[[pa.Array, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's texts and labels and return the combined output."""

        def apply_sorted(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("draw")
            return func(shard["text"].combine_chunks(), shard["label"].to_numpy())

        return self.rows.groupBy("shard").applyInArrow(apply_sorted, schema)

    def improve(
        self, model: Model, train_func: Callable[[Model, pa.Array, np.ndarray], Update]
    ) -> list[Update]:
        """Train on each shard starting from ``model`` and collect the updates. ``train_func`` must not mutate it."""
        broadcast_model = self.rows.sparkSession.sparkContext.broadcast(model)

        def train_shard(texts: pa.Array, labels: np.ndarray) -> pa.Table:
            return pa.table(
                {
                    "update": [
                        pickle.dumps(train_func(broadcast_model.value, texts, labels))
                    ]
                }
            )

        # Sort so that sums over the updates are deterministic, regardless of where the shards ran.
        updates = sorted(
            row["update"] for row in self.apply(train_shard, "update binary").collect()
        )
        broadcast_model.destroy()
        return [pickle.loads(update) for update in updates]


def average_labels_by_id(labels: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Return the mean ``label`` for each ``id``, ignoring null ids and labels."""
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("double").alias("label")
    ).dropna()
    return valid_labels.groupBy("id").agg(F.avg("label").alias("label"))


def sample_labels(
    labels: DataFrame, label_col: str, max_examples: int, id_col: str
) -> DataFrame:
    """Sample the ``max_examples`` ids with the smallest hashes, returning ``id``, ``label`` and ``draw`` (the hash)."""
    hashed_labels = average_labels_by_id(labels, label_col, id_col).withColumn(
        "draw", F.xxhash64("id")
    )
    return hashed_labels.orderBy("draw").limit(max_examples)


@contextmanager
def labelled_shards(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> Iterator[Shards]:
    """Yield shards containing the full texts of the ``max_examples`` labelled ids with the smallest hashes.

    Capping the sample allows the labels to be broadcast, so the corpus is scanned but not shuffled.
    Duplicate ids keep the lexicographically greatest text. Labels with no matching document are ignored.
    """
    prepare_workers(documents.sparkSession)
    sample = materialize(
        documents.select(column(id_col).alias("id"), column(text_col).alias("text"))
        .join(F.broadcast(sample_labels(labels, label_col, max_examples, id_col)), "id")
        .groupBy("draw", "label")
        .agg(F.max(text_or_empty("text")).alias("text"))
    )
    required_shards = F.greatest(
        F.count("*") / SHARD_EXAMPLES,
        F.sum(F.octet_length("text")) / SHARD_BYTES,
        F.lit(1),
    )
    n_shards = sample.agg(F.ceil(required_shards)).first()[0]
    sharded = sample.withColumn(
        "shard", F.expr(f"int(pmod(draw, {n_shards}))")
    ).repartitionById(n_shards, "shard")
    sharded.persist()
    try:
        yield Shards(sharded)
    finally:
        sharded.unpersist()


def get_training_order(n_examples: int) -> np.ndarray:
    """Return a shard's example indices for one round, cycling through small shards to reach ``SHARD_EXAMPLES``."""
    return np.arange(max(n_examples, SHARD_EXAMPLES)) % n_examples


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
