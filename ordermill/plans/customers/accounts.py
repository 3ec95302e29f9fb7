"""Entity resolution for customer IDs that belong to the same billing party."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.model.layouts import HEADERS
from ordermill.model.sales import SalesData
from ordermill.operators.graphs import connected_components
from ordermill.operators.joins import skew_join
from ordermill.sources.scratch import materialize


def group_customers_by_account(headers: DataFrame) -> DataFrame:
    """Group customers into connected components based on shared account numbers.

    Each customer is linked only to the account's holder (its lowest customer ID), so there is at most
    one edge per customer-account pair. Accounts are counted by holder to avoid double counting.
    """
    customer_accounts = materialize(
        headers.select("CustomerID", "AccountNumber").distinct()
    )
    non_null_accounts = customer_accounts.where(F.isnotnull("AccountNumber"))
    holders = non_null_accounts.groupBy("AccountNumber").agg(
        F.min("CustomerID").alias("holder")
    )
    edges = skew_join(non_null_accounts, holders, "AccountNumber").selectExpr(
        "CustomerID AS a", "holder AS b"
    )
    components = connected_components(edges).toDF("CustomerID", "group_id")

    account_counts = holders.groupBy(F.col("holder").alias("CustomerID")).agg(
        F.count("*").alias("accounts")
    )
    customers = materialize(
        customer_accounts.select("CustomerID")
        .distinct()
        .join(components, "CustomerID", "left")
        .join(account_counts, "CustomerID", "left")
        .withColumn("group_id", F.coalesce("group_id", "CustomerID"))
    )
    group_stats = customers.groupBy("group_id").agg(
        *alias_columns(
            group_size=F.count("*"), group_accounts=F.zeroifnull(F.sum("accounts"))
        )
    )
    return skew_join(customers.drop("accounts"), group_stats, "group_id")


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that are linked, directly or transitively, by a shared account number."""
    return group_customers_by_account(SalesData(spark, data_dir).stored(HEADERS))
