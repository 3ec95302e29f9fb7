"""Bound task sizes so that larger inputs produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. Sales rows are narrow and compress so well that a
default-sized task holds many millions of them, which take gigabytes of memory to sort or aggregate.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK = 250_000

_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 << 20,
}


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Limit the task size of actions in this block, assuming they shuffle about ``rows`` rows.

    Session settings that already give smaller tasks are kept. Overridden settings are restored on exit.
    """
    original_conf = {
        name: spark.conf.get(name, None)
        for name in (*_BYTE_LIMITS, *_PARTITION_COUNT_SETTINGS)
    }
    overrides = {
        name: limit
        for name, limit in _BYTE_LIMITS.items()
        if _parse_bytes(original_conf[name]) > limit
    }
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    overrides |= {
        name: num_partitions
        for name in _PARTITION_COUNT_SETTINGS
        if int(spark.conf.get(name) or num_partitions) < num_partitions
    }
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            if original_conf[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_conf[name])


def _parse_bytes(setting: str | None) -> float:
    """Parse a size such as ``64m`` or ``1GB`` into bytes. Return infinity if it is unset."""
    if setting is None:
        return math.inf
    size = setting.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
