"""Helpers for naming and reshaping columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from a file header."""
    return F.col("`" + name.replace("`", "``") + "`")


def alias_columns(**exprs: Column) -> list[Column]:
    """Alias each expression to its keyword name."""
    return [expr.alias(name) for name, expr in exprs.items()]


def struct_of(**fields: Column) -> Column:
    """Build a struct with the keywords as field names."""
    return F.struct(*alias_columns(**fields))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so downstream filters cannot inline and re-evaluate it."""
    return F.explode(F.array(expr))


def evaluate_all_once(**exprs: Column) -> Column:
    """Like ``evaluate_once``, but for several named expressions. Use it in a ``select``."""
    return F.inline(F.array(struct_of(**exprs)))


def array_where(entries: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array of the values from the ``(condition, value)`` entries whose condition is true.

    Unlike ``F.array_compact``, this stays inside whole-stage code generation.
    """
    return F.concat(
        *(
            F.when(condition, F.array(value)).otherwise(F.array())
            for condition, value in entries
        )
    )
