"""Parse typed values from text cells. Unparseable cells become null.

Spark's built-in casts are too permissive (``5d`` and ``inf`` as numbers, ``2025`` as a date), so every
parser validates the format with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    regexp_replace,
    rpad,
    split,
    transform,
    when,
)

from stockflow.schema import MONEY_TYPE, TIMESTAMP_TYPE

# Tokens that represent null in order files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER = r"^ *+[+-]?\d++ *+\z"
_PRICE = r"^ *+[+-]?\d{1,8}(\.\d{1,2})? *+\z"
_TIME = r"^ *+(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *+\z"
# Capture groups: sign, integer part, fraction and exponent.
_DECIMAL = r"^ *+([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))? *+\z"
_SHORT_DECIMAL = r"^-?\d{1,19}(\.\d{1,3})?\z"

# Three decimal places are enough to round to cents, and twenty digits hold any 64-bit integer.
_SCALE = 3
_PRECISION = 20 + _SCALE


def null_if_missing(cell: Column) -> Column:
    return when(~cell.isin(*MISSING_TOKENS), cell)


def is_decimal_literal(cell: Column) -> Column:
    return cell.rlike(_DECIMAL)


def strict_integer(cell: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return when(cell.rlike(_INTEGER), cell.try_cast("bigint"))


def strict_money(cell: Column) -> Column:
    """Parse an amount with at most eight integer digits and two decimal places, so nothing is rounded."""
    return when(cell.rlike(_PRICE), cell.try_cast(MONEY_TYPE))


def strict_time(cell: Column) -> Column:
    """Parse a valid ISO date, optionally with a time of day in whole seconds."""
    return when(cell.rlike(_TIME), cell.try_cast(TIMESTAMP_TYPE))


def _parse_truncated_decimal(cell: Column) -> Column:
    """Parse any decimal literal, truncating it to three decimal places."""
    parts = split(regexp_replace(cell, _DECIMAL, "$1,$2,$3,$4"), ",")
    # Using a lambda evaluates the regex only once and keeps this rare case out of the generated code.
    normalized = transform(array(parts), _to_thousandths)[0]
    return (
        when(cell.rlike(_SHORT_DECIMAL), cell)
        .when(is_decimal_literal(cell), normalized)
        .cast(f"decimal({_PRECISION},{_SCALE})")
    )


def _to_thousandths(parts: Column) -> Column:
    """Rewrite a literal as whole thousandths, truncating the rest. A cast would round 0.99...9 up to 1."""
    sign, integer_part, fraction, exponent = (parts[group] for group in range(4))
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    num_digits = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
        + _SCALE
    )
    unscaled = when((digits == "") | (num_digits <= 0), "0").when(
        num_digits <= _PRECISION, rpad(digits, num_digits.cast("int"), "0")
    )
    return concat(sign, unscaled, lit(f"e-{_SCALE}"))


def lenient_integer(cell: Column) -> Column:
    """Parse any decimal literal, truncating toward zero: ``-5.7`` gives -5 and ``1e3`` gives 1000."""
    return _parse_truncated_decimal(cell).try_cast("bigint")


def lenient_money(cell: Column) -> Column:
    """Parse any decimal literal, rounding to cents with ties away from zero."""
    return _parse_truncated_decimal(cell).try_cast(MONEY_TYPE)
