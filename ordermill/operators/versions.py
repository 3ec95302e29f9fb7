"""Resolve the latest version of each key in a table or change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import top_n_per_group


def get_latest_rows(
    df: DataFrame, key: str, modified_column: str = "ModifiedDate"
) -> DataFrame:
    """Deduplicate by key, keeping the most recently modified row. Null timestamps count as oldest.

    Ties are broken by the remaining columns, descending, so the result does not depend on input order.
    """
    tie_breakers = [name for name in df.columns if name not in (key, modified_column)]
    order_by = [
        column(name).desc_nulls_last() for name in (modified_column, *tie_breakers)
    ]
    return top_n_per_group(df, [key], order_by)


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``ChangeID`` for each key."""
    return top_n_per_group(changes, [key], [F.desc("ChangeID")])


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Apply a feed of full-row upserts and deletes, tolerating out-of-order and duplicate changes.

    The latest change for a key replaces all rows with that key, or deletes them if ``IsDeleted`` is true.
    """
    unchanged_rows = skew_join(df, changes.select(key).distinct(), key, "left_anti")
    upserts = get_latest_changes(changes, key).where(~F.col("IsDeleted"))
    return unchanged_rows.unionByName(upserts.select(*map(column, df.columns)))
