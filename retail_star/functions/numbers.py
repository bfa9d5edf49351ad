"""Strict number parsing and exact money arithmetic.

Spark's casts also accept Persian digits, ``NaN`` and suffixes such as ``12d``, so text is validated against an
ASCII pattern first. Monetary values use decimal types, which makes sums independent of row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    regexp_substr,
    trim,
    when,
)

PRICE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_WHOLE_CENTS = r"\A[^.]*+(?:\..{0,2}0*+)?\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column | str) -> Column:
    """Parse a 64-bit integer, returning null for invalid input."""
    return regexp_substr(text, lit(_INTEGER)).try_cast("bigint")


def parse_double(text: Column | str) -> Column:
    """Parse a decimal number with optional sign and exponent as a double, returning null if invalid or not finite."""
    number = regexp_substr(text, lit(_NUMBER)).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_plain_double(text: Column | str) -> Column:
    """Parse like :func:`parse_double`, but return null for scientific notation."""
    return parse_double(regexp_substr(text, lit(_DECIMAL)))


def parse_exact_money(text: Column | str) -> Column:
    """Parse a total in plain decimal notation, returning null if it has an exponent or would require rounding."""
    return regexp_substr(
        regexp_substr(text, lit(_DECIMAL)), lit(_WHOLE_CENTS)
    ).try_cast(TOTAL_TYPE)


def parse_money(text: Column | str, decimal_type: str = TOTAL_TYPE) -> Column:
    """Parse an amount, rounding half away from zero to two decimal places.

    Returns null if the input is not numeric or overflows ``decimal_type``.
    """
    number = regexp_substr(text, lit(_NUMBER))
    # Short-circuit tiny values: rescaling something like 1e-999999999 as a decimal would stall a task for hours.
    rounds_to_zero = F.abs(number.try_cast("double")) < 0.001
    return when(rounds_to_zero, lit(0).cast(decimal_type)).otherwise(
        number.try_cast(decimal_type)
    )


def parse_price(raw: Column | str) -> Column:
    """Parse a feed price, ignoring surrounding spaces and returning null for non-numeric input."""
    return parse_money(trim(raw), PRICE_TYPE)


def coerce_price(raw: Column | str) -> Column:
    """Convert a feed price to a catalog price: null stays null and an invalid price becomes 0."""
    return when(isnotnull(raw), coalesce(parse_price(raw), lit(0).cast(PRICE_TYPE)))


def line_amount(price: str = "price", quantity: str = "quantity") -> Column:
    """Multiply unit price by quantity, without tax, discount or rounding. Returns null if either is null."""
    return col(price) * col(quantity)


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls and returning 0 for empty or all-null input."""
    return money_or_zero(F.sum(amount))


def sum_integers(column: Column | str) -> Column:
    """Sum integers, ignoring nulls and returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
