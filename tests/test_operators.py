"""Tests comparing the generic operators with brute-force results on multi-partition input."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.operators import key_set
from ordermill.operators.asof import asof_join
from ordermill.operators.counted import (
    ROW_WEIGHT,
    weighted_count,
    left_join_weighted,
    weighted_sum,
)
from ordermill.operators.graphs import connected_components, page_rank
from ordermill.operators.itemsets import frequent_itemsets
from ordermill.operators.joins import (
    fan_out_join,
    skew_join,
    suffix_conflicting_columns,
)
from ordermill.operators.key_bitmaps import (
    find_candidate_duplicate_keys,
    find_unmatched_keys,
)
from ordermill.operators.key_ranges import build_range_partitioning
from ordermill.operators.quantiles import approx_quantiles, exact_quantiles
from ordermill.operators.regression import fit_linear_regression
from tests.support import assert_same_rows, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")

GROUPS = ["hot", "hot", "hot", None, "a", "b", "c", "zz"]


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def sides(spark, draw):
    left = [(draw.choice([1, 1, 2, 3, 4]), draw.randint(0, 9)) for _ in range(60)]
    right = [
        (draw.choice([1, 1, 2, 5]), draw.choice(["x", "y", None])) for _ in range(20)
    ]
    return make_df(spark, "key long, amount long", left), make_df(
        spark, "key long, label string", right
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(sides, how):
    left, right = sides
    assert_same_rows(
        skew_join(left, right, "key", how), collect_tuples(left.join(right, "key", how))
    )


def test_fan_out_join_matches_left_join(sides):
    left, right = sides
    assert_same_rows(
        fan_out_join(left, right, "key"),
        collect_tuples(left.join(right, "key", "left")),
    )


def test_key_bitmaps(spark, draw):
    boundary_keys = [-(2**63), -33, -1, 0, 31, 2**63 - 1]
    left = [
        *range(1000, 2000),
        1001,
        1002,
        1100,
        *[1500] * 3,
        *[1600] * 4000,
        *boundary_keys,
        *boundary_keys[::2],
    ]
    right = draw.sample(left, 700)
    left_df, right_df = (
        make_df(spark, "key long", zip(keys)) for keys in (left, right)
    )
    assert_same_rows(
        find_unmatched_keys(left_df, right_df, "key"), list(zip(set(left) - set(right)))
    )
    hot_bucket_keys = {*range(1472, 1504), *range(1600, 1632)}
    duplicate_keys = {key for key, count in Counter(left).items() if count > 1}
    assert_same_rows(
        find_candidate_duplicate_keys(left_df, "key"),
        list(zip(duplicate_keys | hot_bucket_keys)),
    )


def test_weighted_join_aggregates_match_standard_join(sides):
    left, right = sides
    expected = (
        left.join(right, "key", "left")
        .groupBy("label")
        .agg(F.count("*"), F.sum("amount"))
    )
    actual = (
        left_join_weighted(left, right, "key")
        .groupBy("label")
        .agg(weighted_count(), weighted_sum("amount"))
    )
    assert_same_rows(actual, collect_tuples(expected))


def test_suffix_conflicting_columns_avoids_name_collisions(spark):
    left = make_df(spark, "key long, a long, b long, b_r long", [])
    right = make_df(spark, "key long, A long, b long, c long", [])
    assert suffix_conflicting_columns(right, left, "key", "_r").columns == [
        "key",
        "A_r",
        "b_r_r",
        "c",
    ]


@pytest.mark.parametrize("limit", [0, 100], ids=["joined", "broadcast"])
def test_key_set_selects_and_excludes_matching_rows(sides, monkeypatch, limit):
    monkeypatch.setattr(key_set, "MAX_BROADCAST_KEYS", limit)
    left, right = sides
    keys = key_set.KeySet(right, "key")
    assert_same_rows(
        keys.select(left), [row for row in collect_tuples(left) if row[0] in (1, 2)]
    )
    assert_same_rows(
        keys.exclude(left), [row for row in collect_tuples(left) if row[0] in (3, 4)]
    )


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join(spark, draw, strict):
    events = {
        (draw.choice(GROUPS), draw.randint(0, 60)): draw.choice([None, *range(9)])
        for _ in range(40)
    }
    rows = [(draw.choice(GROUPS), draw.randint(0, 60)) for _ in range(300)]

    def get_value_as_of(group, time):
        times = [
            ts
            for key, ts in events
            if key == group and (ts < time if strict else ts <= time)
        ]
        return events[group, max(times)] if times else None

    events_df = make_df(
        spark,
        "group string, time long, value long",
        [(*key, value) for key, value in events.items()],
    )
    joined = asof_join(
        make_df(spark, "group string, time long", rows),
        events_df,
        ["group"],
        "time",
        strict,
    )
    assert_same_rows(joined, [(*row, get_value_as_of(*row)) for row in rows])


@pytest.fixture
def counted_values(spark, draw):
    """Return a weighted DataFrame and each group's sorted non-null values, repeated by weight."""
    rows = [
        (draw.choice(GROUPS), draw.randint(0, 9999), draw.choice([1, 1, 1, 2, 40]))
        for _ in range(30_000)
    ]
    rows += [
        ("single", 5, 1),
        ("pair", 1, 1),
        ("pair", 2, 1),
        ("pair", None, 9),
        ("void", None, 1),
    ]
    values_by_group = defaultdict(list)
    for group, value, weight in rows:
        if value is not None:
            values_by_group[group] += [value] * weight
    df = make_df(spark, f"group string, value long, {ROW_WEIGHT} long", rows)
    return df, {group: sorted(values) for group, values in values_by_group.items()}


def test_exact_quantiles(counted_values):
    df, values_by_group = counted_values
    expected = [
        (
            group,
            len(values),
            *(
                values[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in (50, 99)
            ),
        )
        for group, values in values_by_group.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["group"], "value", {"p50": 50, "p99": 99}), expected
    )


def test_approx_quantiles_are_within_rank_error_tolerance(counted_values):
    df, values_by_group = counted_values
    result = collect_tuples(
        approx_quantiles(df, ["group"], "value", {"p50": 50, "p99": 99})
    )
    assert {group: count for group, count, *_ in result} == {
        key: len(vals) for key, vals in values_by_group.items()
    }
    for group, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.99), estimates):
            low = max(math.floor((quantile - 0.001) * count), 1)
            high = math.ceil((quantile + 0.001) * count)
            assert (
                values_by_group[group][low - 1]
                <= estimate
                <= values_by_group[group][high - 1]
            )


def test_fit_linear_regression(spark, draw):
    points = [
        (x := 1e6 + draw.random(), 2 * x + draw.random(), draw.randint(1, 4))
        for _ in range(200)
    ]
    rows = [("sloped", *point) for point in points]
    rows += [
        ("flat", 1.0, 0.1, 1),
        ("flat", 2.0, 0.1, 3),
        ("upright", 0.1, 1.0, 3),
        ("upright", 0.1, 2.0, 1),
    ]
    xs, ys = zip(*((x, y) for x, y, weight in points for _ in range(weight)))
    df = make_df(spark, f"group string, x double, y double, {ROW_WEIGHT} long", rows)
    fits = {
        group: stats
        for group, *stats in collect_tuples(
            fit_linear_regression(df, ["group"], "x", "y")
        )
    }
    assert fits["sloped"] == pytest.approx(
        [len(xs), *np.polyfit(xs, ys, 1), np.corrcoef(xs, ys)[0, 1] ** 2]
    )
    assert fits["flat"] == fits["upright"] == [4, None, None, None]


@pytest.fixture
def baskets(draw):
    sizes = [
        60,
        60,
        45,
        30,
        30,
        30,
        20,
        12,
        9,
        *(draw.randint(1, 6) for _ in range(80)),
    ]
    return [
        sorted({0, *draw.sample(range(60 if size > 6 else 12), size)}) for size in sizes
    ]


def make_basket_items_df(spark, baskets):
    return make_df(
        spark,
        "basket long, item long",
        [(i, item) for i, items in enumerate(baskets) for item in items],
    )


def test_frequent_itemsets(spark, baskets):
    expected = [
        (list(items), count)
        for size in range(2, 13)
        for items in combinations(range(12), size)
        if (count := sum(set(items) <= set(basket) for basket in baskets)) >= 10
    ]
    assert max(len(items) for items, _ in expected) >= 3
    assert_same_rows(
        frequent_itemsets(make_basket_items_df(spark, baskets), 10), expected
    )


def test_frequent_itemsets_avoids_combinatorial_explosion_on_large_basket(spark):
    full_basket = spark.range(30_000).selectExpr("-1L AS basket", "id AS item")
    repeated_items = full_basket.selectExpr(
        "item", "explode(sequence(0, 18)) AS repeat"
    )
    itemsets = frequent_itemsets(
        full_basket.union(
            repeated_items.selectExpr("item div 3 * 19 + repeat", "item")
        ),
        20,
    )
    assert_same_rows(
        itemsets.groupBy(F.size("items"), "basket_count").count(),
        [(2, 20, 30_000), (3, 20, 10_000)],
    )


@pytest.mark.parametrize(
    ("key", "fewest", "most"),
    [
        ("id + 5000000000", 25, 40),
        ("if(id % 3 = 0, 7, id)", 15, 45),
        ("if(id % 9 = 0, xxhash64(id), id)", 25, 1024),
    ],
    ids=["dense", "hot", "strays"],
)
def test_range_partitioning_adapts_to_key_distribution(spark, key, fewest, most):
    keys = spark.range(1_000_000).selectExpr(f"{key} AS key")
    assert (
        fewest
        <= keys.selectExpr(build_range_partitioning(keys, "key", "folder").expression)
        .distinct()
        .count()
        <= most
    )


def test_connected_components_of_chains_stars_and_cycles(spark, draw):
    shuffled = draw.sample(range(100, 160), 60)
    edges = [(node, node + 1) for node in range(50)] + list(zip(shuffled, shuffled[1:]))
    edges += [(999, leaf) for leaf in range(200, 300)] + [
        (301, 302),
        (302, 303),
        (303, 301),
        (301, 302),
        (7, 7),
    ]
    components = [range(51), range(100, 160), [*range(200, 300), 999], range(301, 304)]
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    assert_same_rows(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


def test_page_rank_matches_power_iteration(spark, draw):
    edges = [
        (a, b, draw.randint(1, 9))
        for a, b in combinations(range(15), 2)
        if a == 0 or draw.random() < 0.2
    ]
    weights = np.zeros((15, 15))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(15, 1 / 15)
    for _ in range(10):
        scores = 0.15 / 15 + 0.85 * weights @ (scores / weights.sum(axis=0))
    expected = zip(range(15), (weights > 0).sum(axis=0), weights.sum(axis=0), scores)
    assert_same_rows(
        page_rank(make_df(spark, "a long, b long, weight long", edges)), expected
    )
