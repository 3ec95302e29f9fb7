"""Toxicity detection using a text-only convolutional classifier and per-language thresholds."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.llm.batches import temp_column_name, text_or_empty, with_batch_columns
from ordermill.llm.text_cnn import CnnConfig, TextCnn, hash_words_and_stems
from ordermill.llm.training import Shards, average_labels_by_id, labelled_shards
from ordermill.llm.words import split_terms
from ordermill.operators.joins import lookup_join, skew_join

DEFAULT_THRESHOLD = 0.7
MAX_EXAMPLES = 24_000

_THRESHOLD_STEPS = 100
_CONFIDENCE_Z_SCORE = 3.0


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = MAX_EXAMPLES,
    rounds: int = 2,
    settings: CnnConfig = CnnConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TextCnn:
    """Fit the network to the 0/1 labels of a sample of at most ``max_examples`` labelled documents.

    The result does not depend on row order or partitioning. Null ids and labels are ignored, labels
    for duplicate ids are averaged, and null text is treated as empty. With no training examples, the
    network gives every text a low score.
    """
    with labelled_shards(
        documents, labels, label_col, max_examples, id_col, text_col
    ) as shards:
        seed_words = _select_seed_words(shards, settings.n_buckets // 16).toArrow()
        model = TextCnn.seeded(
            settings,
            seed_words["key"].to_numpy().view(np.uint64),
            seed_words["evidence"].to_numpy(),
        )
        for _ in range(rounds):
            model = model.mixed(shards.improve(model, TextCnn.learn))
    return model


def score_toxicity(
    documents: DataFrame, model: TextCnn, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] that depends only on the row's full text. Does not shuffle.

    A toxic passage's score is not diluted by the length of the surrounding text. Null texts and texts
    with no words are scored as a single padding token; duplicate rows get identical scores.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_batch_columns(
        documents,
        text_or_empty(text_col),
        lambda texts: {"score": broadcast_model.value.score(texts)},
        "score double",
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    default: float = DEFAULT_THRESHOLD,
    default_weight: float = 10,
    id_col: str = "doc_id",
    lang_col: str = "lang",
) -> DataFrame:
    """Compute a decision ``threshold`` for each ``language`` that has labelled documents.

    Pass held-out labels; they are not sampled. The threshold maximises F1 in steps of 0.01, with ties
    broken by distance to ``default``. It is then shrunk towards ``default``, which acts as a prior
    worth ``default_weight`` toxic examples. Null languages form their own group, keyed by the
    empty string. Null scores and labels are ignored.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    binned_scores = scored.where(F.col("score").isNotNull()).select(
        column(id_col).alias("id"),
        text_or_empty(lang_col).alias("language"),
        score_bin.alias("step"),
    )
    histogram = (
        skew_join(binned_scores, average_labels_by_id(labels, label_col, id_col), "id")
        .groupBy("language", "step")
        .agg(F.count("*").alias("documents"), F.sum("label").alias("toxic"))
    )
    is_flagged = F.col("step") >= F.col("cut")
    threshold_counts = (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
        )
        .groupBy("language", "cut")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum(F.when(is_flagged, F.col("toxic")).otherwise(0)).alias("caught"),
            F.sum(F.when(is_flagged, F.col("documents")).otherwise(0)).alias("flagged"),
        )
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("caught"), F.col("toxic") + F.col("flagged")), F.lit(0)
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    rank_window = Window.partitionBy("language").orderBy(
        f1.desc(), F.abs(threshold - default), "cut"
    )
    smoothed_threshold = default + (threshold - default) * F.coalesce(
        F.try_divide("toxic", F.col("toxic") + default_weight), F.lit(0)
    )
    best_thresholds = threshold_counts.withColumn(
        "rank", F.row_number().over(rank_window)
    ).where("rank = 1")
    return best_thresholds.select("language", smoothed_threshold.alias("threshold"))


def flag_toxic(
    scored: DataFrame,
    thresholds: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    lang_col: str = "lang",
) -> DataFrame:
    """Add the per-language ``threshold`` (falling back to ``default``) and ``flagged`` (``score >= threshold``)."""
    join_key = temp_column_name()
    keyed = scored.withColumn(join_key, text_or_empty(lang_col)).drop("threshold")
    return (
        lookup_join(keyed, thresholds.withColumnRenamed("language", join_key), join_key)
        .drop(join_key)
        .withColumn("threshold", F.coalesce("threshold", F.lit(default)))
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )


def _select_seed_words(shards: Shards, n_seeds: int) -> DataFrame:
    """Select the word and stem keys used to seed the embeddings, each with an ``evidence`` score in [0, 1].

    Evidence measures how far the Wilson lower bound on the toxic rate of texts containing the word
    exceeds the base rate. Only the top ``n_seeds`` keys are seeded, to keep the table sparse; all other
    words are initialised near zero and trained as usual.
    """

    def count_terms(texts: pa.Array, labels: np.ndarray) -> pa.Table:
        words = split_terms(texts)
        distinct_terms = [
            words.spread(keys).distinct()
            for keys in hash_words_and_stems(words.vocabulary)
        ]
        keys, key_indices = np.unique(
            np.concatenate([terms.values for terms in distinct_terms]),
            return_inverse=True,
        )
        toxic_counts = np.bincount(
            key_indices,
            np.concatenate([labels[terms.rows] for terms in distinct_terms]),
        )
        return pa.table(
            {
                "key": keys.view(np.int64),
                "texts": np.bincount(key_indices),
                "toxic": toxic_counts.astype(float),
            }
        )

    base_rate = min(shards.rows.agg(F.avg("label")).first()[0] or 0.0, 0.99)
    counts = (
        shards.apply(count_terms, "key long, texts long, toxic double")
        .groupBy("key")
        .sum("texts", "toxic")
    )
    n_texts = F.col("texts")
    n_toxic = F.col("toxic")
    z = _CONFIDENCE_Z_SCORE
    lower_bound = (
        n_toxic + z**2 / 2 - z * F.sqrt(n_toxic * (1 - n_toxic / n_texts) + z**2 / 4)
    ) / (n_texts + z**2)
    scored_keys = counts.toDF("key", "texts", "toxic").select(
        "key", ((lower_bound - base_rate) / (1 - base_rate)).alias("evidence")
    )
    return (
        scored_keys.where("evidence > 0")
        .orderBy(F.desc("evidence"), "key")
        .limit(n_seeds)
    )
