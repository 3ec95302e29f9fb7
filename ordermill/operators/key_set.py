"""Key-based filtering of a large table to the rows affected by a batch of changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize

MAX_BROADCAST_KEYS = 2_000_000

_WORD_SHIFT = 6


class KeySet:
    """The distinct values of an integer key column, materialized once and used to filter tables.

    Up to ``MAX_BROADCAST_KEYS`` keys are broadcast to avoid shuffling the table. Larger sets are packed
    into a bitmap with 64 consecutive keys per word, which is broadcast if its word count is within the
    same limit. Otherwise, filtering falls back to a regular join on the keys.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        keys = materialize(df.select(key).distinct())
        key_count, min_key, max_key = keys.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        self.key = key
        self._distinct = keys
        self._keys = F.broadcast(keys) if key_count <= MAX_BROADCAST_KEYS else keys
        self._in_range = F.col(key).between(min_key, max_key)
        self._words = None
        if key_count > MAX_BROADCAST_KEYS:
            word_index = F.shiftright(key, _WORD_SHIFT)
            bit_mask = F.expr(f"shiftleft(1L, int(pmod({key}, {1 << _WORD_SHIFT})))")
            bitmap = materialize(
                keys.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bit_mask).alias("_bits")
                )
            )
            if bitmap.count() <= MAX_BROADCAST_KEYS:
                self._words = F.broadcast(bitmap), [
                    word_index == F.col("_word"),
                    bit_mask.bitwiseAND(F.col("_bits")) != 0,
                ]

    def select(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set. The scan skips row groups outside the set's min/max range."""
        return self._filter(df.where(self._in_range), "left_semi")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        return self._filter(df, "left_anti")

    def distinct_values(self, key_expr: Column) -> list:
        """Collect the distinct values of a low-cardinality expression over the keys, such as a partition ID."""
        return self._distinct.agg(F.collect_set(key_expr)).first()[0]

    def _filter(self, df: DataFrame, how: str) -> DataFrame:
        return (
            df.join(*self._words, how)
            if self._words
            else skew_join(df, self._keys, self.key, how)
        )
