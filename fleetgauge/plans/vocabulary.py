"""Codes and fuel names shared across subject areas."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.categories import extract_or_keep, recode

# Cube dimension codes for vehicle type (biltype), usage (brug) and fuel (driv).
CARS = "4000101002"
VANS = "4000102000"
ALL_USES = "1000"
HOUSEHOLDS = "1100"
BUSINESS = "1200"
USAGES = (ALL_USES, HOUSEHOLDS, BUSINESS)
ALL_FUELS_CODE = "20200"
ELECTRIC_CODE = "20225"

# Fuel group labels used in report output.
PETROL = "Benzin"
DIESEL = "Diesel"
GAS = "Gas"
ELECTRIC = "El"
PLUG_IN_HYBRID = "Plug-in-hybrid"
FOSSIL = "Fossil"
OTHER_FUELS = "Øvrige drivmidler"
ALL_FUELS = "Drivmidler i alt"

# The label of a register workbook's total row, and the fuel value it maps to.
TOTAL_ROW_LABEL = "Total for rapport"
SHEET_TOTAL = "Total"

# Growth is measured from the base year, and yearly comparisons begin the year after.
BASE_YEAR = 2019
FIRST_REPORT_YEAR = 2020

# Number of years in a "recent years" figure, including the current year.
RECENT_YEARS = 6


def is_electric_code() -> Column:
    return F.col("driv") == ELECTRIC_CODE


def is_electric() -> Column:
    return F.col("fuel") == ELECTRIC


def is_fossil() -> Column:
    return F.col("fuel").isin(PETROL, DIESEL)


def map_register_fuel(label: Column, fuel_groups: Mapping[str, str]) -> Column:
    """Map a register workbook label to its fuel group.

    The register spells electric and plug-in fuels inconsistently, so a label containing ``PHEV``
    or ``El`` is normalized to the first match before the lookup. Labels not in ``fuel_groups``
    default to ``OTHER_FUELS``.
    """
    return recode(extract_or_keep(label, "PHEV|El"), fuel_groups, default=OTHER_FUELS)
