"""Product affinity analysis. A basket is the set of distinct products purchased in an order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.model.layouts import LINES
from ordermill.model.sales import SalesData
from ordermill.operators.graphs import page_rank
from ordermill.operators.itemsets import frequent_itemsets
from ordermill.operators.pairs import frequent_pairs
from ordermill.sources.scratch import materialize


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Materialize the distinct ``(basket, item)`` rows from order lines with a positive quantity."""
    purchases = lines.where("OrderQty > 0").selectExpr(
        "SalesOrderID AS basket", "ProductID AS item"
    )
    return materialize(purchases.distinct())


def compute_pair_statistics(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_orders`` baskets."""
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    pair_orders = F.col("pair_count")
    orders_a = F.col("count_a")
    orders_b = F.col("count_b")
    return frequent_pairs(basket_items, min_orders).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_orders.alias("pair_orders"),
        orders_a.alias("orders_a"),
        orders_b.alias("orders_b"),
        (pair_orders / orders_a).alias("confidence_a_to_b"),
        (pair_orders / orders_b).alias("confidence_b_to_a"),
        (pair_orders / orders_a * total_baskets / orders_b).alias("lift"),
    )


def find_frequent_itemsets(
    basket_items: DataFrame, min_orders: int, one_in: int
) -> DataFrame:
    """Find itemsets that occur in at least ``min_orders`` baskets and have support of at least ``1 / one_in``."""
    total_baskets = basket_items.select("basket").distinct().count()
    min_support_count = max(min_orders, (total_baskets + one_in - 1) // one_in)
    return frequent_itemsets(basket_items, min_support_count).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("basket_count").alias("order_count"),
        (F.col("basket_count") / total_baskets).alias("support"),
    )


def compute_product_pagerank(basket_items: DataFrame, min_orders: int) -> DataFrame:
    """Compute PageRank on the graph of frequent pairs, with edges weighted by basket count."""
    edges = frequent_pairs(basket_items, min_orders).selectExpr(
        "item_a AS a", "item_b AS b", "pair_count AS weight"
    )
    return page_rank(edges).withColumnsRenamed(
        {"node": "ProductID", "degree": "neighbor_count"}
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find the pairs of products that are ordered together, with confidence and lift."""
    return compute_pair_statistics(
        get_basket_items(SalesData(spark, data_dir).stored(LINES)), min_orders
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 20, one_in: int = 1000
) -> DataFrame:
    """Find all sets of products that are often ordered together, as candidates for bundles."""
    return find_frequent_itemsets(
        get_basket_items(SalesData(spark, data_dir).stored(LINES)), min_orders, one_in
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return compute_product_pagerank(
        get_basket_items(SalesData(spark, data_dir).stored(LINES)), min_orders
    )
