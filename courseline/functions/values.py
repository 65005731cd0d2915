"""Conversions between readings, their stored text and exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courseline.schemas import ENTRY_NUMBER, LOG_NUMBER

# Spark's cast also accepts full-width and Arabic digits, which the log treats as free text.
_PLAIN_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)\s*+\z"
_SCIENTIFIC_DECIMAL = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d++\s*+\z"


def value_text(number: Column, string: Column) -> Column:
    """Format a reading as its number without trailing zeros, or its string without apostrophes."""
    # Unlike cast, try_cast produces plain notation whether or not the session is in ANSI mode.
    padded = number.cast(ENTRY_NUMBER).try_cast("string")
    number_text = F.rtrim(F.rtrim(padded, F.lit("0")), F.lit("."))
    return F.coalesce(number_text, F.replace(string, F.lit("'")))


def numeric_value(text: Column) -> Column:
    """Parse stored text as decimal(18,6); return null unless it is an in-range ASCII decimal."""
    number = text.try_cast(LOG_NUMBER)
    # Rescaling a decimal takes time proportional to its exponent, so handle extreme values first.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-7, F.lit(0).cast(LOG_NUMBER)).when(
        magnitude < 1e13, number
    )
    return F.when(text.rlike(_PLAIN_DECIMAL), number).when(
        text.rlike(_SCIENTIFIC_DECIMAL), scientific
    )


def percentage_text(part: Column, total: Column) -> Column:
    """Format 100 * part / total with two decimal places, or return null if total is zero.

    Decimal division rounds its quotient, and rounding that again would turn 21.88 / 100.39 into
    21.80 instead of 21.79. Subtracting the remainder first makes the division exact, so the result
    is rounded only once, half away from zero.
    """
    dividend = F.abs(part) * 20_000 + F.abs(total)
    divisor = F.abs(total) * 2
    hundredths = F.try_divide(dividend - F.try_mod(dividend, divisor), divisor)
    magnitude = (hundredths / 100).cast("decimal(38,2)")
    return (
        F.when((part < 0) != (total < 0), -magnitude)
        .otherwise(magnitude)
        .cast("string")
    )


def exceeds_midpoint_distance(
    number: Column, low: Column, high: Column, limit: int
) -> Column:
    """Check whether an entry's number is more than `limit` from the midpoint of `low` and `high`.

    Adding decimal(38,18) values loses precision. Operands are therefore cast to a narrower type to
    leave room for carries, and only those that overflow it are compared as doubles.
    """

    def exceeds_limit(data_type: str) -> Column:
        value = number.try_cast(data_type)
        doubled_distance = (value - low.try_cast(data_type)) + (
            value - high.try_cast(data_type)
        )
        return F.abs(doubled_distance) > 2 * limit

    return F.coalesce(exceeds_limit("decimal(36,18)"), exceeds_limit("double"))
