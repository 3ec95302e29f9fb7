"""PII pseudonymization with consistent surrogates that keep texts natural and entities distinguishable.

Uses only Spark SQL functions; no Python runs on the executors. Mentions are extracted in a single scan.
Only the mentions are shuffled to assign each entity a surrogate, which is then written back into the texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column, evaluate_once
from ordermill.llm.batches import temp_column_name, text_or_empty
from ordermill.llm.pii_entities import (
    build_entity_pattern,
    classify_mention,
    extract_person_names,
)
from ordermill.llm.surrogates import (
    generate_surrogate,
    normalize_mention,
    format_surrogate,
)
from ordermill.operators.joins import lookup_join, skew_join
from ordermill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20

_MAX_ATTEMPTS = 100


def pseudonymize_pii(
    documents: DataFrame, key: str, text_col: str = "text"
) -> DataFrame:
    """Replace names, e-mail and IP addresses, phone, card, account and identity numbers, and secrets.

    Rewrites the text column, and adds ``n_entities`` and ``entities``: the ``kind`` and ``surrogate``
    of each mention in text order. The original values are not returned.

    - An entity gets the same surrogate everywhere, formatted to match each mention's case and grouping.
      A name that appears in full or with a title is also replaced where it later appears alone in that text.
    - Different entities get different surrogates, and no surrogate collides with a real value in the corpus.
      Given names are the exception to the latter: they are permuted within their script and gender.
    - Surrogates are derived from ``key``. Keep it secret, and note that it is visible in query plans.

    Null texts and texts without entities are returned unchanged, with no entities. Texts are scanned in
    full regardless of length. When entities overlap, the one that starts first is replaced.
    No id column is required, and duplicate rows get identical results.
    """
    text_id_col = temp_column_name()
    plan_col = temp_column_name()
    with_text_id = documents.withColumn(text_id_col, F.unhex(F.md5(column(text_col))))
    text_mentions = materialize(
        _find_mentions(
            with_text_id.select(text_id_col, text_or_empty(text_col)).toDF(
                "text_id", "text"
            )
        )
    )
    plans = materialize(
        _build_replacement_plans(text_mentions, key).toDF(text_id_col, plan_col)
    )
    if (
        plans.agg(F.sum(F.octet_length(F.to_json(plan_col)) + 100)).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES:
        plans = F.broadcast(plans)

    entities = F.coalesce(F.col(plan_col)["entities"], F.array())
    rewritten = _replace_mentions(
        text_or_empty(text_col), F.col(plan_col)["names"], entities["surrogate"]
    )
    output_columns = {
        text_col: F.when(F.col(plan_col).isNull(), column(text_col)).otherwise(
            rewritten
        ),
        "n_entities": F.size(entities).cast("long"),
        "entities": entities,
    }
    return (
        lookup_join(with_text_id, plans, text_id_col)
        .withColumns(output_columns)
        .drop(text_id_col, plan_col)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``(kind, identity)``.

    Each attempt generates a candidate for every unassigned entity. Candidates that collide with a real value
    or an assigned surrogate are rejected; if entities share a candidate, the smallest identity gets it.
    """
    unassigned = distinct_entities = materialize(
        entities.select("kind", "identity").distinct()
    )
    reserved = distinct_entities.where(F.col("kind") != "given_name").toDF(
        "kind", "surrogate"
    )
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        candidate = generate_surrogate(F.col("kind"), F.col("identity"), key, attempt)
        with_candidate = unassigned.withColumn("surrogate", evaluate_once(candidate))
        available = with_candidate.join(reserved, ["kind", "surrogate"], "left_anti")
        assignments.append(
            materialize(
                available.groupBy("kind", "surrogate").agg(
                    F.min("identity").alias("identity")
                )
            )
        )
        unassigned = materialize(
            unassigned.join(assignments[-1], ["kind", "identity"], "left_anti")
        )
        if unassigned.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].drop("identity"))
    raise RuntimeError(
        f"Nearly all possible values of kind {unassigned.first()['kind']} are in use."
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Extract person ``names`` and PII ``mentions`` for each distinct text, dropping texts with no mentions."""
    with_names = texts.withColumn(
        "names", evaluate_once(extract_person_names(F.col("text")))
    )
    mentions = F.regexp_extract_all("text", build_entity_pattern(F.col("names")), 0)
    text_mentions = with_names.select(
        "text_id", "names", evaluate_once(mentions).alias("mentions")
    )
    return text_mentions.where(F.size("mentions") > 0).distinct()


def _build_replacement_plans(text_mentions: DataFrame, key: str) -> DataFrame:
    """Return the ``names`` and ordered replacement ``entities`` for each text with mentions."""
    kind, mention = F.col("kind"), F.col("mention")
    mentions = (
        text_mentions.select(
            "text_id", F.posexplode("mentions").alias("place", "mention")
        )
        .withColumn("kind", evaluate_once(classify_mention(mention)))
        .withColumn("identity", normalize_mention(kind, mention))
    )
    formatted_surrogate = format_surrogate(F.col("surrogate"), kind, mention).alias(
        "surrogate"
    )
    sorted_entities = F.sort_array(
        F.collect_list(
            F.struct("place", F.struct(kind, formatted_surrogate).alias("entity"))
        )
    )
    replacements = (
        skew_join(mentions, assign_surrogates(mentions, key), ["kind", "identity"])
        .groupBy("text_id")
        .agg(sorted_entities["entity"].alias("entities"))
    )
    return text_mentions.join(replacements, "text_id").select(
        "text_id", F.struct("names", "entities")
    )


def _replace_mentions(text: Column, names: Column, surrogates: Column) -> Column:
    segments = F.split(text, build_entity_pattern(names))
    return F.array_join(
        F.zip_with(
            segments,
            surrogates,
            lambda segment, surrogate: F.concat_ws("", segment, surrogate),
        ),
        "",
    )
