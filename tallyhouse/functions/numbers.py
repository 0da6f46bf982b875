"""Parse numbers and monetary amounts, and compute exact ratios. Invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once, string_map_literal
from tallyhouse.functions.text import SPACE

LAKH = 100_000
CRORE = 10_000_000

# Indian numbering units and their values in rupees.
MONEY_UNITS = {
    "crore": CRORE,
    "crores": CRORE,
    "cr": CRORE,
    "lakh": LAKH,
    "lakhs": LAKH,
    "lac": LAKH,
    "lacs": LAKH,
}

# Capture groups: full number, sign, integer digits, fractional digits, exponent.
_NUMBER_PATTERN = (
    rf"\A{SPACE}*+(([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?){SPACE}*+\z"
)
# Capture groups: signed integer digits, fractional digits, unit.
_AMOUNT_PATTERN = rf"\A(?:rs\.?+)?+(-?\d++)(?:\.(\d++))?({'|'.join(MONEY_UNITS)})?\+?\z"


def _extract_groups(text: Column, pattern: str, num_groups: int) -> list[Column]:
    return [
        F.regexp_extract(text, pattern, group) for group in range(1, num_groups + 1)
    ]


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(number: Column) -> Column:
    return F.nanvl(number, F.lit(None))


def to_double(text: Column) -> Column:
    """Parse a signed ASCII decimal with an optional exponent; ``1,000``, ``1d`` and ``inf`` return null."""
    return evaluate_once(
        F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double"), finite
    )


def _extract_integer_digits(text: Column) -> Column:
    """Extract the sign and integer digits after applying the exponent."""
    number, sign, integer_part, fraction, exponent = _extract_groups(
        text, _NUMBER_PATTERN, 5
    )
    magnitude = F.abs(number.try_cast("double"))
    decimal_position = F.length(integer_part) + F.when(exponent == "", 0).otherwise(
        exponent.try_cast("int")
    )
    digits = F.concat(
        sign,
        F.lit("0"),
        F.rpad(F.concat(integer_part, fraction), decimal_position, "0"),
    )
    return (
        F.when(number == "", None)
        .when(magnitude < 0.5, "0")
        .when(magnitude < 1e19, digits)
    )


def to_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse like ``to_double``, truncating toward zero. Uses the digit string to keep full 64-bit precision."""
    digits = F.when(text.rlike(r"\A-?\d++\z"), text).otherwise(
        evaluate_once(text, _extract_integer_digits)
    )
    return digits.try_cast(data_type)


def to_boolean(text: Column) -> Column:
    lowercased = F.lower(text)
    return F.when(lowercased == "true", True).when(lowercased == "false", False)


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse a raw string column as the given data type."""
    if data_type == "string":
        return text
    if data_type == "boolean":
        return to_boolean(text)
    return to_double(text) if data_type == "double" else to_integer(text, data_type)


def _extract_rupee_digits(amount: Column) -> Column:
    integer_part, fraction, unit = _extract_groups(amount, _AMOUNT_PATTERN, 3)
    zeros = string_map_literal(
        {name: str(value).removeprefix("1") for name, value in MONEY_UNITS.items()}
        | {"": ""}
    )
    return F.concat(
        integer_part, F.rpad(fraction, F.length(F.element_at(zeros, unit)), "0")
    )


def rupees(text: Column) -> Column:
    """Whole rupees of a declared amount, such as ``1.5 Crore`` or ``Rs 1,23,456 ~ 1 Lacs+``.

    What follows ``~`` is a rough hint and is ignored. A unit moves the decimal point, which is exact.
    """
    stripped = F.regexp_replace(F.substring_index(text, "~", 1), f"[,{SPACE}]+", "")
    return evaluate_once(F.lower(stripped), _extract_rupee_digits).try_cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column, per: int = 100) -> Column:
    """Return ``per * numerator / denominator`` for integer columns, or null if the denominator is 0.

    Rounds to 2 decimals, half away from zero. The quotient is first truncated to exact thousandths, because
    floating-point error could round a tie the wrong way.
    """
    dividend = numerator.cast("decimal(30, 0)") * (per * 1000)
    divisor = F.nullif(denominator, F.lit(0)).cast("decimal(30, 0)")
    thousandths = (dividend - dividend % divisor) / divisor
    return F.round(thousandths / 1000, 2).cast("double")


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` without rounding, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation as an aggregate; null if either column is constant, where ``corr`` would fail."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
