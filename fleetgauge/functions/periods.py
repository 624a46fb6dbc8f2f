"""Parse periods from codes, headers and file names, and format them as Danish labels.

A period is represented by its start date. Labels are derived last and never used as sort or join
keys. Nothing here converts through a zoned timestamp, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.categories import ordinal_to_label, label_to_ordinal
from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.danish import MONTH_ABBREVIATIONS, MONTHS
from fleetgauge.functions.numbers import parse_decimal, ratio

# A month code is a four-digit year followed by one of these suffixes, e.g. 2024M05.
MONTH_CODE_SUFFIXES = ",".join(f"M{month:02d}" for month in range(1, 13))

# Other period formats: 31-05-2024 or 31.05.2024, 05 2024, maj 2024, 2. kvartal 2024.
FILENAME_DATE_PATTERN = r"([0-9]{2})[-.]([0-9]{2})[-.]([0-9]{4})"
FILENAME_MONTH_PATTERN = r"([0-9]{2}) ([0-9]{4})"
MONTH_NAME_PATTERN = rf"({'|'.join(MONTHS)}) ([0-9]{{4}})"
QUARTER_HEADER_PATTERN = r"^([1-4])\. kvartal ([0-9]{4})\z"

SERIAL_DAYS_TO_YEAR_10000 = 2_958_466


def parse_month_code(code: ColumnOrName) -> tuple[Column, Column]:
    """Parse a code like ``2024M05`` into (year, month). The month is null for a malformed code."""
    year_str = F.substring(code, 1, 4)
    year = year_str.try_cast("int")
    month = F.find_in_set(F.substr(code, F.lit(5)), F.lit(MONTH_CODE_SUFFIXES))
    # This runs on every cube row. Four characters that cast to 1000 or more must all be digits,
    # so the check short-circuits before the regex for nearly all rows.
    has_year = (year >= 1000) | year_str.rlike("[0-9]{4}")
    return year, F.when(has_year, F.nullifzero(month))


def is_period_code(code: ColumnOrName) -> Column:
    """Check whether a string is a valid month code with no padding."""
    _, month = parse_month_code(code)
    return month.isNotNull()


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    return F.make_date(year, month, F.lit(1))


def parse_period(code: ColumnOrName) -> Column:
    """Parse a month code into the first day of that month; null if malformed."""
    return month_start(*parse_month_code(code))


def format_period(day: ColumnOrName) -> Column:
    """Format a date as a month code."""
    year = F.year(day).cast("string")
    month = F.month(day).cast("string")
    padded_year = F.when(F.year(day) < 1000, F.lpad(year, 4, "0")).otherwise(year)
    return F.concat(padded_year, F.lit("M"), F.lpad(month, 2, "0"))


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def decimal_year(day: ColumnOrName, digits: int | None = 3) -> Column:
    """Return the start of a date's month as a fractional year: May 2024 is 2024.333."""
    return ratio(month_index(day), F.lit(12), digits)


def previous_december(day: ColumnOrName) -> Column:
    """Return 1 December of the year before the given date."""
    return F.add_months(F.trunc(day, "year"), -1)


def calendar_parts(day: ColumnOrName) -> dict[str, Column]:
    """Return a date's month end, quarter start and next month code, keyed by column name."""
    return {
        "month_end": F.last_day(day),
        "quarter_start": F.trunc(day, "quarter"),
        "next_tid": format_period(F.add_months(day, 1)),
    }


def in_recent_years(
    year: ColumnOrName, latest_year: ColumnOrName, num_years: int
) -> Column:
    """Check whether ``year`` is in the last ``num_years`` years through ``latest_year``."""
    return (as_column(latest_year) - as_column(year)).isin(*range(num_years))


def quarter_is_complete(quarter: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Check whether the quarter starting on ``quarter`` ends on or before ``as_of``."""
    return F.last_day(F.add_months(quarter, 2)) <= as_column(as_of)


def _parse_iso_date(iso_text: Column) -> Column:
    """Parse an ISO date, returning null for year 0000.

    Spark reads year 0000 as 1 BC, but in a file name it is always a placeholder.
    """
    return F.regexp_replace(iso_text, "^0000", "?").try_cast("date")


def extract_date_range(name: ColumnOrName) -> tuple[Column, Column]:
    """Extract the first two day-month-year dates in a name; each is null if missing or invalid."""
    matches = F.regexp_extract_all(name, F.lit(FILENAME_DATE_PATTERN), 0)
    start_date, end_date = (
        _parse_iso_date(
            F.regexp_replace(F.get(matches, i), FILENAME_DATE_PATTERN, "$3-$2-$1")
        )
        for i in (0, 1)
    )
    return start_date, end_date


def extract_month_end(name: ColumnOrName) -> Column:
    """Return the month end of the first ``mm yyyy`` in a name; null if missing or invalid."""
    match = F.regexp_extract(name, FILENAME_MONTH_PATTERN, 0)
    return F.last_day(
        _parse_iso_date(F.regexp_replace(match, FILENAME_MONTH_PATTERN, "$2-$1-01"))
    )


def extract_named_month(name: ColumnOrName) -> Column:
    """Parse the first month name and year in a name such as ``Driftstal for maj 2025.pdf``."""
    year = F.regexp_extract(name, MONTH_NAME_PATTERN, 2).try_cast("int")
    return month_start(
        year, label_to_ordinal(F.regexp_extract(name, MONTH_NAME_PATTERN, 1), MONTHS)
    )


def parse_serial_time(text: ColumnOrName) -> Column:
    """Parse a spreadsheet serial date (days since 30 December 1899) to the nearest second.

    Spreadsheets store a missing date as day 0, so it returns null.
    """
    days = parse_decimal(text)
    is_date = (days >= 1) & (days < SERIAL_DAYS_TO_YEAR_10000)
    seconds = F.when(is_date, F.rint(days * 86_400).cast("bigint"))
    return F.timestamp_add("SECOND", seconds, F.lit("1899-12-30").cast("timestamp_ntz"))


def parse_quarter(header: ColumnOrName) -> Column:
    """The first day of a quarter written like ``3. kvartal 2024``; otherwise null."""
    quarter, year = (
        F.regexp_extract(header, QUARTER_HEADER_PATTERN, g).try_cast("int")
        for g in (1, 2)
    )
    return month_start(year, quarter * 3 - 2)


def parse_month_name(abbreviation: ColumnOrName) -> Column:
    """Map ``jan`` through ``dec`` to month numbers 1 through 12; null if unrecognized."""
    return label_to_ordinal(abbreviation, MONTH_ABBREVIATIONS)


def month_abbreviation(day: ColumnOrName) -> Column:
    """Return a date's Danish month abbreviation, e.g. ``maj`` or ``okt``."""
    return ordinal_to_label(F.month(day), MONTH_ABBREVIATIONS)


def year_label(day: ColumnOrName) -> Column:
    """Return a date's year as a string, e.g. ``2024``."""
    return F.year(day).cast("string")


def _format_with_year(label: Column, day: ColumnOrName, year_first: bool) -> Column:
    if year_first:
        return F.concat(year_label(day), F.lit(" ("), label, F.lit(")"))
    return F.concat(label, F.lit(" "), year_label(day))


def month_label(day: ColumnOrName, year_first: bool = False) -> Column:
    """Format a date as ``maj 2024``, or as ``2024 (maj)`` with ``year_first``."""
    return _format_with_year(ordinal_to_label(F.month(day), MONTHS), day, year_first)


def quarter_label(day: ColumnOrName, year_first: bool = False) -> Column:
    """Format a date as ``2. kvt 2024``, or as ``2024 (2. Kvt)`` with ``year_first``."""
    quarter = F.concat(
        F.quarter(day).cast("string"), F.lit(". Kvt" if year_first else ". kvt")
    )
    return _format_with_year(quarter, day, year_first)


def snapshot_label(
    day: ColumnOrName, year_first: bool = False, opening: bool = False
) -> Column:
    """Return the year label for a December snapshot and the month label otherwise.

    With ``opening``, a December snapshot is labeled with the following year, as its opening stock.
    """
    december_label = year_label(F.add_months(day, 1) if opening else day)
    return F.when(F.month(day) == 12, december_label).otherwise(
        month_label(day, year_first)
    )


def mark_ytd(day: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return the year label, with an asterisk (``2025*``) if its data ends before December."""
    is_partial_year = (F.year(day) == F.year(as_of)) & (F.month(as_of) < 12)
    return F.concat(year_label(day), F.when(is_partial_year, "*").otherwise(""))
