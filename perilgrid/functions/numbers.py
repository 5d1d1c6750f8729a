"""Numeric parsing and formatting expressions that never raise on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "NaN", "1.5d" and hexadecimal.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it passes any lower bound."""
    return F.when(~F.isnan(number), number)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def is_non_negative(number: Column) -> Column:
    """Check that a value is at least 0. Sources encode missing data as null, NaN or negative."""
    return (number >= 0) & ~F.isnan(number)


def clip_upper(number: Column, limit: float) -> Column:
    """Cap a number at ``limit``. Unlike ``least``, this preserves nulls."""
    return F.when(number > limit, float(limit)).otherwise(number)


def or_zero(number: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(number, F.lit(0))


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null for anything else."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column, cut_fraction: bool = False) -> Column:
    """Parse an exact bigint. Non-integers return null, or are truncated if ``cut_fraction``."""
    decimal_value = F.when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,18)")
    )
    integer_value = decimal_value.try_cast("bigint")
    return (
        integer_value
        if cut_fraction
        else F.when(integer_value == decimal_value, integer_value)
    )


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest fixed-point string, with at least one decimal place."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.regexp_replace(text, r"[-.]|0*E.*", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.concat(
        sign, F.left(padded, exponent + 1), F.lit("."), F.substr(padded, exponent + 2)
    )
    return F.when(~text.contains("E"), text).when(exponent < 0, small).otherwise(large)
