"""Exact money arithmetic. Amounts are decimals, so sums and ties don't depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"
MONEY_TOTAL = "decimal(38,4)"

_MONEY_SCALE_FACTOR = 10_000


def extended_price(
    quantity: Column, unit_price: Column, unit_discount: Column
) -> Column:
    """Compute the total for an order line. The discount is an amount per unit, not a rate."""
    return F.try_multiply(quantity, unit_price - unit_discount).cast(MONEY_TOTAL)


def coalesce_money(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce_money(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null where ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def price_ratio(price: Column, base_price: Column) -> Column:
    """Like ``safe_divide``, but scales to integer ten-thousandths first so equal ratios give identical doubles."""
    return safe_divide(
        *(
            F.rint(amount.cast("double") * _MONEY_SCALE_FACTOR)
            for amount in (price, base_price)
        )
    )


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight``, truncated toward zero to four decimal places.

    Decimal division would lose precision before truncation, so the quotient is computed in integer
    ten-thousandths. ``amount * weight`` must stay below 10^30.
    """
    dividend = _to_scaled_integer(amount) * _to_scaled_integer(weight)
    divisor = _to_scaled_integer(total_weight)
    long_quotient = F.call_function(
        "div", dividend.try_cast("long"), divisor.try_cast("long")
    )
    quotient = F.coalesce(
        long_quotient, ((dividend - dividend % divisor) / divisor).cast("decimal(20,0)")
    )
    return (quotient * F.lit(1 / Decimal(_MONEY_SCALE_FACTOR))).cast(MONEY)


def _to_scaled_integer(amount: Column) -> Column:
    return (amount * _MONEY_SCALE_FACTOR).cast("decimal(38,0)")
