import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.sources.scratch import materialize
from tests.llm.support import TextGenerator
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic email address for testing.
EMAIL_ADDRESS = "jo.doe@example.com"


def write_input_tables(spark, data_dir, documents=(), labels=(), benchmark=()):
    make_df(spark, DOCUMENT_SCHEMA, documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", benchmark).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    generator = TextGenerator(1)
    benchmark_text = generator.prose(25)
    texts = {doc_id: generator.prose(80) for doc_id in range(60)}
    texts |= {doc_id: " | ".join(generator.words(60)) for doc_id in range(60, 80)}
    labels = [(doc_id, int(doc_id < 60), 0) for doc_id in texts]
    texts |= {
        100: " | ".join(generator.words(60)),
        101: texts[1],
        102: generator.edited(texts[2], 1),
        103: f"{generator.prose(50_000)} {benchmark_text}",
        104: f"{generator.prose(60)} Ask Dr. Oz at {EMAIL_ADDRESS} today.",
        105: None,
        106: "",
    }
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in texts.items()
        if text != ""
    ]
    rows += [(106, "", "en", None, 0), rows[0]]
    data_dir = write_input_tables(
        spark, tmp_path, rows, labels, [(1, benchmark_text), (2, None)]
    )
    conflicting_cols = dict.fromkeys(
        "score predicted kept matches entities document n_tokens".split(), F.lit("mine")
    )
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_cols
    )

    outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs.append(
            materialize(
                stage(spark, outputs[-1] if outputs else documents_df, data_dir)
            )
        )
    assert [df.dtypes for df in outputs[:-1]] == [documents_df.dtypes] * 4
    filtered, deduped, decontaminated, anonymized, encoded = (
        {row.doc_id: row for row in df.collect()} for df in outputs
    )
    assert texts.keys() - filtered.keys() == {*range(60, 80), 100}
    assert filtered.keys() - deduped.keys() == {101, 102}
    assert outputs[1].count() == len(deduped)
    assert deduped.keys() - decontaminated.keys() == {103}
    assert [
        doc_id
        for doc_id in decontaminated
        if anonymized[doc_id] != decontaminated[doc_id]
    ] == [104]
    assert (
        EMAIL_ADDRESS not in anonymized[104].text
        and "Oz" not in anonymized[104].text.split()
    )
    assert anonymized[104].n_chars == len(anonymized[104].text)
    assert {row[name] for row in anonymized.values() for name in conflicting_cols} == {
        "mine"
    }

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(row.token_ids, "<u4").tolist())
        for doc_id, row in encoded.items()
    }
    assert decoded == {doc_id: row.text or "" for doc_id, row in anonymized.items()}


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_input_returns_empty_result(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    ]
    assert result_df.collect() == []
