"""URL filters: explicit rules first, then logistic regression on hashed character n-grams.

Parsing, training and scoring all use Spark SQL functions; no Python runs on the executors.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column, struct_of
from ordermill.llm.batches import text_or_empty, with_struct_fields

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_INTERCEPT_INDEX = 0


class Rule(NamedTuple):
    """Allows or blocks the paths that start with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A linear model with one weight per hash bucket of host and path character n-grams. Index 0 is the intercept."""

    weights: Sequence[float]
    gram_lengths: Sequence[int] = (3, 4, 5)

    def features(self, host: Column, path: Column) -> Column:
        """Return a URL's distinct hash buckets. Punctuation is a word boundary, and digit runs collapse to ``0``."""

        def hash_char_ngrams(namespace: str, text: Column) -> Column:
            delimited = F.regexp_replace(
                F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " "
            )
            normalized = F.regexp_replace(delimited, "[0-9]+", "0")
            ngrams = [
                F.regexp_extract_all(normalized, F.lit(f"(?=(.{{{length}}}))."), 1)
                for length in self.gram_lengths
            ]
            return F.transform(
                F.concat(*ngrams),
                lambda ngram: 1
                + F.pmod(F.hash(F.lit(namespace), ngram), F.lit(len(self.weights) - 1)),
            )

        return F.array_distinct(
            F.concat(
                F.array(F.lit(_INTERCEPT_INDEX)),
                hash_char_ngrams("host", host),
                hash_char_ngrams("path", path),
            )
        )

    def probability(self, features: Column) -> Column:
        """Return the probability that a URL with these features should be blocked."""
        # Pass the weights as JSON to get a single constant array instead of one expression per weight.
        weights = F.from_json(
            F.lit(json.dumps(self.weights, separators=(",", ":"))), "array<double>"
        )
        logit = F.aggregate(
            features, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return 1 / (1 + F.exp(-logit))


def split_url(url: Column) -> tuple[Column, Column]:
    """Return a URL's host, with ASCII letters lower-cased, and path. Both are empty if ``://`` is missing."""
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_model(
    labelled_urls: DataFrame,
    *,
    n_buckets: int = 1 << 15,
    steps: int = 12,
    learning_rate: float = 0.1,
    l2: float = 0.5,
    url_col: str = "url",
    label_col: str = "label",
) -> UrlModel:
    """Fit the model to URLs labelled 1 (block) or 0 (allow), using full-batch AdaGrad with an L2 penalty.

    Each step runs one aggregation over all labelled rows and collects at most ``n_buckets`` sums. Rows
    with a null URL or label are ignored; rows are not deduplicated. With no training examples,
    the model scores every URL 0.5.
    """
    model = UrlModel([0] * n_buckets)
    squared_grad_sums = [1.0] * n_buckets
    valid_rows = labelled_urls.select(
        column(url_col).alias("url"), column(label_col).cast("double").alias("label")
    ).dropna()
    examples = valid_rows.select(
        model.features(*split_url(text_or_empty("url"))).alias("features"), "label"
    ).persist()
    try:
        for _ in range(steps):
            errors = examples.withColumn(
                "error", model.probability(F.col("features")) - F.col("label")
            )
            gradients = (
                errors.select(F.explode("features").alias("bucket"), "error")
                .groupBy("bucket")
                .sum("error")
            )
            weights = list(model.weights)
            for bucket, gradient in gradients.collect():
                gradient += l2 * weights[bucket] * (bucket != _INTERCEPT_INDEX)
                squared_grad_sums[bucket] += gradient**2
                weights[bucket] = round(
                    weights[bucket]
                    - learning_rate * gradient / math.sqrt(squared_grad_sums[bucket]),
                    6,
                )
            model = replace(model, weights=weights)
    finally:
        examples.unpersist()
    return model


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.7,
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL, adding ``host``, ``path``, ``score``, ``rule`` and ``verdict``. Does not shuffle.

    The longest matching rule applies, with ties broken by input order; ``rule`` holds its host and path.
    If no rule matches, ``rule`` is null and the URL is blocked when ``score >= threshold``. A null URL or
    one without ``://`` has an empty host and path, matches no rule and gets the intercept-only score.
    URLs are never truncated. Duplicate rows are preserved.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(invalid_verdicts)}.")
    parsed_host, parsed_path = split_url(text_or_empty(url_col))
    host, path = F.col("host"), F.col("path")
    parsed = with_struct_fields(pages, struct_of(host=parsed_host, path=parsed_path))
    scored = with_struct_fields(
        parsed, struct_of(score=model.probability(model.features(host, path)))
    )

    def apply_rule(fallback: Column, rule: Rule) -> Column:
        host_matches = (host == rule.host.lower()) | host.endswith(
            f".{rule.host.lower()}"
        )
        decision = struct_of(
            rule=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)
        )
        return F.when(host_matches & path.startswith(rule.path), decision).otherwise(
            fallback
        )

    model_verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    rules_by_priority = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    default_decision = struct_of(rule=F.lit(None).cast("string"), verdict=model_verdict)
    return with_struct_fields(
        scored, reduce(apply_rule, reversed(rules_by_priority), default_decision)
    )
