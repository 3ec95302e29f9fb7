"""Text matching against a table of exact and substring rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import top_n_per_group

_ANCHOR_LENGTH = 3


def find_best_matching_rules(
    df: DataFrame, text_column: str, rules: DataFrame
) -> DataFrame:
    """Return one row per distinct matched text, with the columns of its best matching rule.

    A rule matches if the text equals its literal ``MatchText`` (when ``IsExact``) or otherwise contains
    it. Matches are ranked by ascending ``Priority``, nulls last, then by ascending ``RuleID``.

    To avoid a cross join, candidates for substring rules come from an equi-join between each rule's
    prefix and each text's character n-grams, so neither table has to be small.
    """
    text = F.col(text_column)
    match_text = F.col("MatchText")
    ngrams = [
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in range(_ANCHOR_LENGTH + 1)
    ]
    blocking_keys = F.array_distinct(F.concat(F.array(text), *ngrams))
    keyed_texts = (
        df.select(text).distinct().withColumn("_anchor", F.explode(blocking_keys))
    )
    keyed_rules = rules.withColumn(
        "_anchor",
        F.when(F.col("IsExact"), match_text).otherwise(match_text[1:_ANCHOR_LENGTH]),
    )
    matches = skew_join(keyed_texts, keyed_rules, "_anchor").where(
        F.when(F.col("IsExact"), text == match_text).otherwise(
            text.contains(match_text)
        )
    )
    priority_order = [F.asc_nulls_last("Priority"), F.asc("RuleID")]
    return top_n_per_group(matches, [text_column], priority_order).drop("_anchor")
