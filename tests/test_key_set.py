"""Tests for filtering a table by a key set that exceeds the broadcast key limit."""

from ordermill.operators.key_set import KeySet
from tests.support import assert_same_rows, make_df


def test_large_dense_key_set_filters_without_shuffle(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("ordermill.operators.key_set.MAX_BROADCAST_KEYS", 20)
    matched = [(key,) for key in (*range(-300, 300, 3), -(2**63), 2**63 - 1)]
    unmatched = [
        (key,) for key in (*range(-400, 400), None, 2**63 - 2) if (key,) not in matched
    ]
    df = make_df(spark, "key long", 2 * matched + unmatched)
    keys = KeySet(make_df(spark, "key long", [*matched, (None,)]), "key")
    for filtered, expected in (
        (keys.select(df), 2 * matched),
        (keys.exclude(df), unmatched),
    ):
        assert_same_rows(filtered, expected)
        assert (
            "hashpartitioning"
            not in filtered._jdf.queryExecution().executedPlan().toString()
        )
