"""Parsers that convert exported strings to numbers and booleans.

Each value is parsed independently, and invalid input returns null regardless of the session's ANSI
mode. Spark's casts accept more than the exports allow (``NaN``, ``1d``, non-ASCII digits), so a
regex validates the value and the cast only converts it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.money import MONEY

# Strings that represent a missing value in the exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_EXPONENT_PATTERN = r"(?:[eE][+-]?[0-9]++)"
_ZERO_PATTERN = rf"[+-]?(?:0++(?:\.0*+)?|\.0++){_EXPONENT_PATTERN}?"
_WIDE_DECIMAL_TYPE = "decimal(38,18)"

INTEGER_PATTERN = "[+-]?[0-9]++"
NUMBER_PATTERN = f"{_DECIMAL_PATTERN}{_EXPONENT_PATTERN}?"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches a regex, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_money(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to four decimal places."""
    # Fast path: most discounts are exactly "0", so skip the regex match and cast for them.
    return F.when(text == "0", F.lit(0).cast(MONEY)).otherwise(
        _parse_decimal(text, MONEY)
    )


def parse_double(text: Column) -> Column:
    """Parse a finite floating-point number."""
    value = text.try_cast("double")
    return F.when(
        matches_pattern(text, NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def parse_integer(text: Column) -> Column:
    """Parse a number as a 64-bit integer, truncating toward zero: ``7.0`` is 7 and ``-1.5`` is -1."""
    return F.when(
        matches_pattern(text, INTEGER_PATTERN + r"(?:\.[0-9]*+)?"),
        _parse_integer_part(text),
    ).otherwise(_parse_decimal(text, _WIDE_DECIMAL_TYPE).try_cast("long"))


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms like ``612.0``. A nonzero fractional part returns null."""
    value = _parse_decimal(text, _WIDE_DECIMAL_TYPE)
    is_scientific_int = (
        matches_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN)
        & (value != 0)
        & (value % 1 == 0)
    )
    return (
        F.when(
            matches_pattern(text, INTEGER_PATTERN + r"(?:\.0*+)?"),
            _parse_integer_part(text),
        )
        .when(matches_pattern(text, _ZERO_PATTERN), 0)
        .when(is_scientific_int, value.try_cast("long"))
    )


def parse_flag(text: Column) -> Column:
    """Parse a boolean: false for ``false``, ``f``, ``no``, ``n`` or zero; true otherwise, including for null."""
    return F.coalesce(
        ~matches_pattern(text, f"(?i:false|f|no|n)|{_ZERO_PATTERN}"), F.lit(True)
    )


def _parse_integer_part(text: Column) -> Column:
    return F.substring_index(text, ".", 1).try_cast("long")


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    value = text.try_cast(decimal_type)
    # The cast would expand every digit of 1e-999999999, so handle extreme magnitudes first.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = F.when(magnitude < 1e-20, F.lit(0).cast(decimal_type)).when(
        magnitude < 1e20, value
    )
    return F.when(matches_pattern(text, _DECIMAL_PATTERN), value).when(
        matches_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN), scientific_value
    )
