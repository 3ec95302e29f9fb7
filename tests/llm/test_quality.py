import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermill.llm import training
from ordermill.llm.jobs import classify_quality, quality_scores
from ordermill.llm.quality import FtrlOptimizer, score_quality, train_quality_model
from ordermill.llm.training import labelled_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted_by_id,
    stored,
)
from tests.support import make_df, collect_tuples


def generate_labelled_texts(seed, count):
    """Generate texts and quality labels where only the order of two words determines the label."""
    generator = TextGenerator(seed)
    labels = [i % 2 for i in range(count)]
    phrases = ("now buy", "buy now")
    return [
        f"{generator.prose(15)} {phrases[1 - label]} {generator.prose(15)}"
        for label in labels
    ], labels


def make_labels_df(spark, labels):
    return make_df(spark, "doc_id long, quality int", enumerate(labels))


def test_ftrl_updates_match_published_algorithm():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.4, l2=0.2)
    rng = TextGenerator(1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for _ in range(200):
        features, label = {
            i: rng.random() for i in rng.sample(range(6), 3)
        }, rng.randint(0, 1)
        optimizer.update(
            state, np.array([*features]), np.array([*features.values()]), label
        )
        error = (
            1 / (1 + math.exp(-sum(weight(i) * x for i, x in features.items()))) - label
        )
        for i, x in features.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.3 * weight(i)
            n[i] += (error * x) ** 2
    assert optimizer.weights(state) == pytest.approx([weight(i) for i in range(6)])


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "SHARD_EXAMPLES", 150)
    texts, labels = generate_labelled_texts(1, 600)
    corpus_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, labels)
    model = train_quality_model(corpus_df, labels_df)
    test_texts, test_labels = generate_labelled_texts(2, 200)
    assert np.mean((model.score(pa.array(test_texts)) >= 0.5) == test_labels) >= 0.97
    assert np.count_nonzero(model.weights) < len(model.weights) / 10
    assert (
        train_quality_model(corpus_df.repartition(3), labels_df.repartition(2)).weights
        == model.weights
    ).all()


def test_shards_limit_sample_size_and_handle_nulls_and_duplicates(spark):
    corpus_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (None, "d")],
    )
    labels_df = make_df(
        spark,
        "doc_id long, quality int",
        [(1, 0), (1, 1), (2, 1), (3, None), (None, 1), (9, 0)],
    )
    with labelled_shards(
        corpus_df, labels_df, "quality", 10, "doc_id", "text"
    ) as shards:
        assert sorted(collect_tuples(shards.rows.select("text", "label"))) == [
            ("", 1.0),
            ("b", 0.5),
        ]
    with labelled_shards(
        corpus_df, labels_df.where("doc_id < 9"), "quality", 1, "doc_id", "text"
    ) as shards:
        assert shards.rows.count() == 1


def test_every_text_scores_one_half_without_labels(spark):
    corpus_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        corpus_df, train_quality_model(corpus_df, make_labels_df(spark, []))
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(EDGE_CASE_TEXTS)


def test_held_out_labels_do_not_affect_scores(spark):
    texts, labels = generate_labelled_texts(3, 60)
    corpus_df = make_documents_df(spark, texts)
    labels_df = make_labels_df(spark, labels)
    flipped_df = labels_df.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert collect_sorted_by_id(
        classify_quality(corpus_df, labels_df)
    ) == collect_sorted_by_id(classify_quality(corpus_df, flipped_df))


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = quality_scores(spark, sample_dir).collect()
    assert len(rows) == len(stored(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = {
        label["doc_id"]: label["quality"] for label in stored(sample_dir, "labels")
    }
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.97
    )
