"""Export published order lines for downstream systems that only read CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.columns import alias_columns
from ordermill.functions.money import sum_money
from ordermill.model.publish import LEAD_TIME, EXTENDED_PRICE
from ordermill.model.sales import SalesData
from ordermill.sources.csv_files import write_csv
from ordermill.sources.warehouse import Warehouse

ORDER_EXPORT = "orders_csv"


def export_by_year(orders: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files partitioned by order year and return the rows read back."""
    return write_csv(
        orders.withColumn("order_year", F.year("OrderDate")), path, ["order_year"]
    )


def export_orders_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all published order lines as CSV by order year and return control totals from the files."""
    path = Warehouse(spark, output_dir).path(ORDER_EXPORT)
    exported = export_by_year(SalesData(spark, data_dir).orders(), path)
    return exported.groupBy("order_year").agg(
        *alias_columns(
            row_count=F.count("*"),
            revenue=sum_money(EXTENDED_PRICE),
            null_lead_times=F.count_if(F.isnull(LEAD_TIME)),
            account_count=F.count_distinct("AccountNumber"),
            note_chars=F.zeroifnull(F.sum(F.length("OrderNote"))),
        )
    )
