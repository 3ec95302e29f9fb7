"""Test that price elasticities are fitted without per-product aggregation state."""

import re

from ordermill.plans.pricing.prices import price_elasticity
from tests.support import assert_matches_sql


def test_aggregates_by_category_not_by_product(
    spark, like_a_cluster, awkward_dir, written_plans
):
    assert_matches_sql(
        price_elasticity(spark, awkward_dir), awkward_dir, "price_elasticity"
    )
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=.*covar_pop", written_plans[0]
    )
    assert grouping_keys
    assert not any("ProductID" in keys for keys in grouping_keys)
