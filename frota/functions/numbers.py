"""Parse numeric strings. Invalid input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_brl(amount: Column) -> Column:
    """Parse a price like ``R$ 72.350,90``. Only digits and commas are kept, so any sign is lost."""
    return _parse_decimal_comma(F.regexp_replace(amount, r"[^\d,]+", ""))


def parse_decimal_br(number: Column, strict: bool = False) -> Column:
    """Parse a signed pt-BR number like ``-1.234,5 %``. Dots separate thousands: ``1.25`` is 125.

    With ``strict``, non-null input that cannot be parsed fails the job.
    """
    value = _parse_decimal_comma(F.regexp_replace(number, r"[^\d,-]+", ""))
    if not strict:
        return value
    parse_error = F.raise_error(F.concat(F.lit("not a pt-BR number: "), number))
    return F.when(number.isNotNull(), F.coalesce(value, parse_error))


def _parse_decimal_comma(digits: Column) -> Column:
    return F.replace(digits, F.lit(","), F.lit(".")).try_cast("double")


def parse_whole_number(number: Column) -> Column:
    """Parse an integer, including one exported as a float such as ``2020.0``."""
    return F.regexp_replace(number, r"(?<=\d)\.0*\s*\z", "").try_cast("bigint")


def parse_plain_decimal(number: Column) -> Column:
    """Parse a dot-decimal number with an optional exponent, rejecting ``NaN`` and ``1d``."""
    is_number = number.rlike(r"\A\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*\z")
    return F.when(is_number, number.try_cast("double"))


def split_year_fuel(code: Column) -> Column:
    """Split ``2020-1`` into a struct of ``model_year`` and ``fuel_code``, or null if malformed."""
    year_fuel = F.struct(
        F.substring_index(code, "-", 1).try_cast("int").alias("model_year"),
        F.substring_index(code, "-", -1).try_cast("int").alias("fuel_code"),
    )
    return F.when(code.rlike(r"\A\d{1,9}-\d{1,9}\z"), year_fuel)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def drop_decimal_point(value: Column) -> Column:
    """Reproduce formatting a number and reparsing it as pt-BR: 1.25 becomes 125."""
    digits = F.regexp_replace(value.cast("string"), r"(\.0)?E.*|\.", "")
    return F.when(F.rint(value) == value, value).otherwise(digits.try_cast("double"))


def tolerant_sort_key(value: Column, tolerance: float = 1e-9) -> Column:
    """Build a sort key that treats values differing only by floating-point error as equal."""
    return F.rint(value / tolerance)
