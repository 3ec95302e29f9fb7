"""Bitmap-based detection of duplicate and unmatched keys, for non-null integer keys.

Keys are packed 32 per bitmap word. Sequential IDs share words, so the aggregation and its
shuffle are up to 32 times smaller than grouping by key. Sparse IDs cost no more than grouping by key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BITS = 32


def find_candidate_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return all duplicate keys, with possible false positives.

    If a key occurs three or more times, every key present in its bitmap word is returned.
    """
    bitmaps = (
        _keys_to_bitmaps(df, key)
        .groupBy("word")
        .agg(
            F.count("*").alias("rows"),
            F.bit_or("bit").alias("seen"),
            F.try_sum("bit").alias("total"),
        )
    )
    # The sum minus the bitwise OR gives the duplicate keys' bits, unless adding those bits caused a carry.
    duplicate_count = F.col("rows") - F.bit_count("seen")
    excess_bits = F.col("total") - F.col("seen")
    candidate_bits = F.when(
        F.bit_count(excess_bits) == duplicate_count, excess_bits
    ).otherwise(F.col("seen"))
    return _bitmaps_to_keys(bitmaps.where(duplicate_count > 0), candidate_bits, key)


def find_unmatched_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in ``left`` but not in ``right``."""
    combined = (
        _keys_to_bitmaps(left, key)
        .selectExpr("word", "bit AS on_left", "0L AS on_right")
        .union(_keys_to_bitmaps(right, key).selectExpr("word", "0L", "bit"))
    )
    bitmaps = combined.groupBy("word").agg(
        F.expr("bit_or(on_left) & ~bit_or(on_right) AS only_left")
    )
    return _bitmaps_to_keys(bitmaps.where("only_left != 0"), F.col("only_left"), key)


def _keys_to_bitmaps(df: DataFrame, key: str) -> DataFrame:
    bit_position = f"pmod({key}, {_WORD_BITS})"
    return df.selectExpr(
        f"{key} - {bit_position} AS word", f"shiftleft(1L, int({bit_position})) AS bit"
    )


def _bitmaps_to_keys(bitmaps: DataFrame, bits: Column, key: str) -> DataFrame:
    bit_positions = F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))).alias(
        "place"
    )
    return (
        bitmaps.select("word", bits.alias("bits"), bit_positions)
        .where("bit_get(bits, place) = 1")
        .selectExpr(f"word + place AS {key}")
    )
