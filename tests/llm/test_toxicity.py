import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import jobs, training
from ordermill.llm.jobs import toxicity_scores
from ordermill.llm.text_cnn import CnnConfig, TextCnn
from ordermill.llm.toxicity import (
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import EDGE_CASE_TEXTS, TextGenerator, make_documents_df, stored
from tests.support import assert_same_rows, make_df

# Insults made up for the tests.
INSULTS = ["grumbleton", "snarflewit", "quorkhead", "plimsnoot"]


def generate_labelled_texts(seed, count):
    generator = TextGenerator(seed)
    labels = [int(i % 5 == 0) for i in range(count)]
    insults = [generator.choice(INSULTS) * label for label in labels]
    return [
        f"{generator.prose(generator.randint(5, 80))} {insult} {generator.prose(20)}"
        for insult in insults
    ], labels


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = TextCnn.seeded(
        CnnConfig(n_buckets=8, filters_per_width=2), np.empty(0, np.uint64), np.empty(0)
    )
    model = replace(
        model,
        layers={name: layer.astype(float) for name, layer in model.layers.items()},
    )
    embeddings = 0.3 * rng.standard_normal((7, model.settings.dimensions))

    def compute_loss():
        padded = np.vstack([embeddings, np.zeros((3, embeddings.shape[1]))])
        kernel = model.layers["kernel"] * model.mask
        conv_outputs = [
            np.einsum("kd,kdf->f", padded[pos : pos + 3], kernel)
            for pos in range(len(embeddings))
        ]
        pooled = np.maximum(np.max(conv_outputs, axis=0) + model.layers["offsets"], 0)
        return np.logaddexp(
            0, pooled @ model.layers["output"] + model.layers["intercept"][0]
        )

    def compute_numerical_gradient(params):
        grad = np.zeros_like(params)
        for index in np.ndindex(params.shape):
            base_loss = compute_loss()
            params[index] += 1e-7
            grad[index] = (compute_loss() - base_loss) / 1e-7
            params[index] -= 1e-7
        return grad

    layer_grads, positions, position_grads = model.gradients(embeddings, 0)
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, positions, position_grads)
    assert embedding_grads == pytest.approx(
        compute_numerical_gradient(embeddings), abs=1e-5
    )
    for name, gradient in layer_grads.items():
        assert gradient == pytest.approx(
            compute_numerical_gradient(model.layers[name]), abs=1e-5
        )


def test_detects_single_insult_regardless_of_position_and_text_length(
    spark, monkeypatch
):
    monkeypatch.setattr(training, "SHARD_EXAMPLES", 200)
    texts, labels = generate_labelled_texts(1, 600)
    model = train_toxicity_model(
        make_documents_df(spark, texts),
        make_df(spark, "doc_id long, toxic int", enumerate(labels)),
    )
    test_texts, test_labels = generate_labelled_texts(2, 300)
    assert np.mean((model.score(pa.array(test_texts)) >= 0.7) == test_labels) >= 0.99
    long_text = TextGenerator(3).prose(100_000)
    scores = model.score(
        pa.array([long_text, f"{long_text} QUORKHEAD!", f"«quorkhead» {long_text}", ""])
    )
    assert (scores >= 0.7).tolist() == [False, True, True, False]


def test_every_text_scores_non_toxic_without_labels(spark):
    corpus_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scored_df = score_toxicity(
        corpus_df,
        train_toxicity_model(corpus_df, make_df(spark, "doc_id long, toxic int", [])),
    )
    assert [0 < row.score < 0.5 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_TEXTS
    )


def test_calibrates_threshold_per_language(spark):
    cases = [
        *[("shy", 0.105, 0), ("shy", 0.305, 1)] * 10,
        *[("loud", 0.895, 0), ("loud", 1.0, 1)] * 30,
        *[
            (None, 0.0, 0),
            (None, 1.0, 1),
            ("calm", 0.8, 0),
            ("calm", None, 1),
            ("new", 0.7, None),
        ],
    ]
    df = make_df(
        spark,
        "doc_id long, lang string, score double, toxic int",
        [(n, *c) for n, c in enumerate(cases)],
    )
    flagged_df = flag_toxic(
        df.withColumn("threshold", df.toxic), calibrate_thresholds(df, df)
    )
    # The optimal thresholds 0.3 and 0.9 (10 and 30 examples per class) shrink towards the default 0.7 (weight 10).
    assert_same_rows(
        flagged_df.select("lang", "score", "threshold", "flagged").distinct(),
        [
            *[("shy", 0.105, 0.5, False), ("shy", 0.305, 0.5, False)],
            *[("loud", 0.895, 0.85, True), ("loud", 1.0, 0.85, True)],
            *[(None, 0.0, 0.7, False), (None, 1.0, 0.7, True)],
            *[
                ("calm", 0.8, 0.7, True),
                ("calm", None, 0.7, None),
                ("new", 0.7, 0.7, True),
            ],
        ],
    )
    no_shrinkage_df = calibrate_thresholds(df, df, default_weight=0)
    assert_same_rows(
        no_shrinkage_df, [("shy", 0.3), ("loud", 0.9), ("", 0.7), ("calm", 0.7)]
    )


def test_calibration_uses_all_labels_outside_held_out_and_training_sets(
    spark, tmp_path, monkeypatch
):
    df = spark.range(45_000).selectExpr(
        "id AS doc_id", "'ba' AS text", "'en' AS lang", "int(id % 5 = 0) AS toxic"
    )
    df.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    df.select("doc_id", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    training_ids, calibration_ids = set(), set()

    def train_spy(corpus_df, labels_df):
        training_ids.update(row.doc_id for row in labels_df.collect())
        return train_toxicity_model(corpus_df, labels_df, rounds=0)

    def calibrate_spy(scored_df, labels_df):
        calibration_ids.update(row.doc_id for row in labels_df.collect())
        return calibrate_thresholds(scored_df, labels_df)

    monkeypatch.setattr(jobs, "train_toxicity_model", train_spy)
    monkeypatch.setattr(jobs, "calibrate_thresholds", calibrate_spy)
    toxicity_scores(spark, str(tmp_path))
    eligible_ids = {
        doc_id for doc_id in range(45_000) if zlib.crc32(str(doc_id).encode()) % 3 != 1
    }
    assert len(calibration_ids) == len(eligible_ids) - 24_000
    assert calibration_ids == eligible_ids - training_ids


def test_held_out_f1_on_sample_data(spark, sample_dir):
    rows = toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(stored(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = {label["doc_id"]: label["toxic"] for label in stored(sample_dir, "labels")}
    predicted, actual = np.array(
        [
            (r.predicted, labels[r.doc_id])
            for r in rows
            if r.held_out and r.doc_id in labels
        ]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) >= 0.8
