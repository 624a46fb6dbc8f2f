"""Parse, divide, round and format numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions import danish
from fleetgauge.functions.categories import ordinal_to_label, recode
from fleetgauge.functions.columns import ColumnOrName, as_column


def parse_count(text: ColumnOrName) -> Column:
    """Parse one to nine digits as an integer, ignoring surrounding spaces; null if invalid."""
    digits = F.trim(text)
    return F.when(digits.rlike(r"^[0-9]{1,9}\z"), digits.try_cast("bigint"))


def count_or_zero(text: ColumnOrName) -> Column:
    """Like :func:`parse_count`, but return 0 for a blank or invalid count."""
    return F.zeroifnull(parse_count(text))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse an unsigned number with an optional fractional part as a double; null if invalid."""
    text = as_column(text)
    return F.when(text.rlike(r"^[0-9]+(?:\.[0-9]+)?\z"), text.try_cast("double"))


def parse_local_number(text: ColumnOrName) -> Column:
    """Parse Danish notation, with a dot thousands separator and a decimal comma: ``23.400,5``."""
    return parse_decimal(F.translate(text, ",.", "."))


def format_local_number(value: ColumnOrName, digits: int = 0) -> Column:
    """Write Danish notation with a fixed number of decimals: ``1.234.567,89``."""
    return F.translate(F.format_number(value, digits), ",.", ".,")


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def round_even(value: ColumnOrName, digits: int = 0) -> Column:
    """Round the decimal representation half to even: 73.45 gives 73.4 and 71.55 gives 71.6."""
    return F.bround(value, digits)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int | None = None
) -> Column:
    """Divide, returning null for a zero denominator and optionally rounding half to even.

    The numerator is scaled before a single division. For integers (below 2**52 after scaling),
    the quotient then ends in .5 only when the exact fraction does, so ties are detected exactly.
    """
    numerator = as_column(numerator).cast("double")
    if digits is None:
        return F.try_divide(numerator, denominator)
    scale = 10.0**digits
    # A tiny negative quotient rounds to -0.0; adding zero normalizes it to 0.0.
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale + 0.0


def percent(
    part: ColumnOrName, whole: ColumnOrName, digits: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``whole``, with the semantics of :func:`ratio`."""
    return ratio(as_column(part) * 100.0, whole, digits)


def scale_unit(peak: ColumnOrName) -> Column:
    """Return the display unit (1, 1000 or 1000000) for a series whose maximum is ``peak``."""
    peak = as_column(peak)
    return F.greatest(
        F.lit(1), *(F.when(peak >= unit, unit) for unit in danish.UNIT_LABELS)
    )


def unit_label(unit: ColumnOrName) -> Column:
    """Return the abbreviation for a :func:`scale_unit`, or null if the unit is 1."""
    return recode(unit, danish.UNIT_LABELS)


def change_direction(change: ColumnOrName) -> Column:
    """Return the Danish verb for an increase or decrease. Zero counts as an increase."""
    change = as_column(change)
    return F.when(change >= 0, danish.INCREASED).when(change < 0, danish.DECREASED)


def spell_number(number: ColumnOrName) -> Column:
    """Return the Danish word for a number from 0 to 12, or null if out of range."""
    return ordinal_to_label(as_column(number) + 1, danish.NUMBER_WORDS)
