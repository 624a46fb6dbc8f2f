"""Clean the two charger exports and combine them into a single time series.

The main export is authoritative but arrives late; the supplement covers the more recent months.
A site can have several identical rows. All of them are counted, so they must not be deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import recode
from fleetgauge.functions.numbers import parse_count
from fleetgauge.operators.combine import splice_after_primary
from fleetgauge.operators.pick import quarantine_rows
from fleetgauge.sources.editions import publish
from fleetgauge.sources.tables import read_table

MAIN, SUPPLEMENT = "main", "supplement"

# Maps each power range in the exports to its power class.
NORMAL = "Normallader"
FAST = "Hurtiglader"
RAPID = "Lynlader"
UNKNOWN = "Uoplyst"
POWER_CLASSES = {
    "A 0-22kW": NORMAL,
    "B 23-49kW": FAST,
    "C 50-99kW": FAST,
    "D 100-149kW": RAPID,
    "E 150- kW": RAPID,
}


def parse_outlet_counts(exports_df: DataFrame) -> DataFrame:
    """Drop undated rows and add ``period``, ``power_class``, ``outlets`` and ``unreadable``."""
    outlet_count = parse_count("sum_af_outlets")
    return exports_df.filter(F.isnotnull("yearmonthshort")).withColumns(
        {
            "period": F.trunc(F.to_date("yearmonthshort"), "month"),
            "power_class": recode("pwr_range", POWER_CLASSES, default=UNKNOWN),
            "outlets": F.zeroifnull(outlet_count),
            "unreadable": outlet_count.isNull(),
        }
    )


def filter_known_exports(df: DataFrame) -> DataFrame:
    return df.filter(F.col("export_name").isin(MAIN, SUPPLEMENT))


def get_dated_outlets(exports_df: DataFrame) -> DataFrame:
    """Return the :func:`parse_outlet_counts` rows of the main export and the supplement."""
    return filter_known_exports(parse_outlet_counts(exports_df))


def get_undated_outlets(exports_df: DataFrame) -> DataFrame:
    """Return the rows to quarantine because their month is null."""
    return quarantine_rows(exports_df, F.isnull("yearmonthshort"), "no month")


def drop_supplement_overlap(df: DataFrame) -> DataFrame:
    """Drop supplement rows up to and including the main export's latest month."""
    return splice_after_primary(df, F.col("export_name") == MAIN, "period")


def get_combined_outlets(exports_df: DataFrame) -> DataFrame:
    """Parse the raw exports and return their dated rows with the overlap removed."""
    return drop_supplement_overlap(get_dated_outlets(exports_df))


def charger_splice(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish outlets by site, month and power class; write undated rows to ``quarantine``."""
    exports_df = read_table(spark, input_dir, "charger_outlets")
    grouped = get_combined_outlets(exports_df).groupBy(
        "site_id", "period", "power_class", "export_name"
    )
    site_totals_df = grouped.agg(
        F.sum("outlets").alias("outlets"), F.count_if("unreadable").alias("bad_counts")
    )
    return publish(
        spark,
        output_dir,
        "charger_splice",
        site_totals_df,
        quarantine=get_undated_outlets(exports_df),
    )
