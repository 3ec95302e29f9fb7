"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, pseudonymize, tokenize.

Each stage consumes the full output of the previous stage, and its result is materialized in the
shared checkpoint directory, so losing an executor never recomputes more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.llm.contamination import find_contamination
from ordermill.llm.jobs import (
    classify_quality,
    read_table,
    get_surrogate_secret,
    tokenize,
)
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.pii import pseudonymize_pii
from ordermill.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier. Null and empty texts are scored like any other."""
    scored_df = classify_quality(
        _pack_documents(docs), read_table(spark, sf_dir, "labels")
    )
    return scored_df.where(F.col("predicted") == 1).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents with no words are all kept, and exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are always kept."""
    flagged_df = find_contamination(
        _pack_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.where(~F.col("contaminated")).select("document.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` where the text changed. No rows are dropped."""
    pseudonymized_df = pseudonymize_pii(
        _pack_documents(docs), get_surrogate_secret(spark)
    )
    n_chars = F.when(F.col("n_entities") > 0, F.char_length("text")).otherwise(
        F.col("document.n_chars")
    )
    updated_document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return pseudonymized_df.select(updated_document.alias("document")).select(
        "document.*"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with checksums of the ids and the decoded text.

    Null text produces no tokens.
    """
    return tokenize(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("tokenization", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the id and text, plus the full row as a ``document`` struct so operator outputs cannot overwrite it."""
    return docs.select(
        "doc_id", "text", F.struct(*map(column, docs.columns)).alias("document")
    )
