"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int = 1,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_column`` if given.

    For ``n`` under 1,000, Spark also applies the limit before the shuffle (``WindowGroupLimit``
    in the plan), so each input task shuffles at most ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("_rank", rank).where(F.col("_rank") <= n)
    return (
        top_rows.withColumnRenamed("_rank", rank_column)
        if rank_column
        else top_rows.drop("_rank")
    )
