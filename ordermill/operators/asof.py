"""As-of join that matches each row to the latest event for its key at that time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.running import scan_groups


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    strict: bool = False,
) -> DataFrame:
    """Join each row to its key's latest event at or before its time (strictly before if ``strict``).

    Event columns are null if there is no match. ``events`` must have at most one row per key and
    time, and null times sort first. The inputs are unioned into one timeline, which avoids
    comparing all row-event pairs and spreads a hot key across tasks.
    """
    payload_columns = [
        name for name in events.columns if name not in (*keys, time_column)
    ]
    event_structs = events.select(
        *keys, time_column, F.struct(*payload_columns).alias("event")
    )
    timeline = df.unionByName(event_structs, allowMissingColumns=True)
    tiebreaker = F.isnotnull("event") if strict else F.isnull("event")
    forward_filled = scan_groups(
        timeline, keys, [time_column, tiebreaker], lasts=["event"]
    )
    return forward_filled.where(F.isnull("event")).select(*df.columns, "event_before.*")
