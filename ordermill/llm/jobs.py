"""Corpus jobs: each applies one operator, with production settings, to a full table in the data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``labels`` (doc_id, quality, toxic), ``url_labels`` (url, label) and ``benchmark`` (item_id, text),
each stored as ``<name>.parquet``. A job requires only the tables it reads.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import bpe
from ordermill.llm.bpe_vocabulary import Vocabulary
from ordermill.llm.compression import apply_quality_rules
from ordermill.llm.contamination import find_contamination
from ordermill.llm.html_text import extract_main_text
from ordermill.llm.licenses import scan_licenses
from ordermill.llm.near_duplicates import find_near_duplicate_groups
from ordermill.llm.pii import pseudonymize_pii
from ordermill.llm.quality import score_quality, train_quality_model
from ordermill.llm.toxicity import (
    DEFAULT_THRESHOLD,
    MAX_EXAMPLES,
    calibrate_thresholds,
    flag_toxic,
    score_toxicity,
    train_toxicity_model,
)
from ordermill.llm.training import sample_labels
from ordermill.llm.urls import Rule, filter_urls, train_url_model
from ordermill.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
SURROGATE_KEY_SETTING = "spark.ordermill.surrogates.secret"
URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

URL_RULES_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(
               regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       arg_max(verdict, length(rule_host || rule_path)) AS rule_verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word counts and compression ratio, and whether it passes the quality rules."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "band",
            "compression_ratio",
            "n_chunks",
            "n_repetitive_chunks",
            "n_incompressible_chunks",
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with one fifth of the labels held out."""
    scored = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored.select("doc_id", "held_out", "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to a classifier."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "url_labels")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str = ""
) -> DataFrame:
    """Compute each document's token count and checksums of its token ids and decoded text.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_file).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag it against the default and per-language thresholds.

    One third of the labels is held out. Remaining labels outside the training sample are used to calibrate
    the thresholds. One eighth is excluded from sampling so that some are always left for calibration.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(3) == 1
    calibration_only = _assign_fold(8) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    sampled_labels = sample_labels(
        labels.where(~calibration_only), "toxic", MAX_EXAMPLES, "doc_id"
    )
    train_set = materialize(sampled_labels.selectExpr("id AS doc_id", "label AS toxic"))
    model = train_toxicity_model(documents, train_set)
    scored = materialize(
        score_toxicity(documents, model).select("doc_id", "lang", "score")
    )
    thresholds = materialize(
        calibrate_thresholds(
            scored, labels.join(F.broadcast(train_set), "doc_id", "left_anti")
        )
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return flag_toxic(scored, thresholds).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    pseudonymized = pseudonymize_pii(
        read_table(spark, data_dir, "documents"), get_surrogate_secret(spark)
    )
    return pseudonymized.select("doc_id", "text", "n_entities", "entities")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment score and matching benchmark items."""
    result = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return result.select(
        "doc_id", "contaminated", max_containment.alias("containment"), "matches"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on the training split and add ``held_out``, ``score`` and ``predicted`` to every document."""
    held_out = _assign_fold(5) == 0
    scored = score_quality(
        documents, train_quality_model(documents, labels.where(~held_out))
    )
    return scored.withColumns(
        {
            "held_out": held_out,
            "predicted": (F.col("score") >= QUALITY_THRESHOLD).cast("int"),
        }
    )


def classify_urls(pages: DataFrame, url_labels: DataFrame) -> DataFrame:
    """Train on the labelled URLs, apply ``URL_RULES``, and return each page's verdict, matched rule and score."""
    classified = filter_urls(pages, train_url_model(url_labels), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")


def tokenize(documents: DataFrame, tokenizer_file: str = "") -> DataFrame:
    """Encode and decode each document, returning ``doc_id``, ``n_tokens``, both checksums and packed ``token_ids``."""
    vocabulary = Vocabulary.from_file(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.round_trip(documents, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the secret from ``SURROGATE_KEY_SETTING``, or warn and fall back to an insecure default for testing."""
    if secret := spark.conf.get(SURROGATE_KEY_SETTING, None):
        return secret
    logging.getLogger(__name__).warning(
        "%s is not set, so anyone can recompute the surrogates.", SURROGATE_KEY_SETTING
    )
    return "trial key"


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


JOBS = {
    job.__name__: job
    for job in (
        compression_bands,
        quality_scores,
        url_verdicts,
        page_texts,
        duplicate_groups,
        token_digests,
        toxicity_scores,
        surrogate_texts,
        benchmark_leaks,
        license_findings,
    )
}
