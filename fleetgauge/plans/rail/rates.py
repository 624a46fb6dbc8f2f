"""Read the long-format rail rates table, aggregate it to one value per month, and export it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import rename_labels
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.periods import parse_month_name
from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.numbering import with_row_number
from fleetgauge.plans.rail.workbooks import PERIOD_HEADERS, month_rank
from fleetgauge.sources.delimited import SEMICOLON, scan_delimited
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.folders import exists
from fleetgauge.sources.tables import SCHEMAS, read_table, table_path

# The two datasets, the two punctuality metrics and the two main train series.
PUNCTUALITY, RELIABILITY = "punktlighed", "mdbf"
ACTUAL = "Kundepunktlighed"
TARGET = "Kontraktkrav"
LONG_DISTANCE = "fjern_og_regionaltog"
SUBURBAN = "s_tog"

# Maps legacy rolling stock names to their current names.
ROLLING_STOCK_RENAMES = {"IC1-vogne": "IC1"}


def read_rates(
    spark: SparkSession, input_dir: str, line_breaks: bool = True
) -> DataFrame:
    """The table ``rail_rates``, or else the headed semicolon files at ``rail_rates.csv``.

    Declare ``line_breaks=False`` if no field holds one; large files are then read in parallel.
    """
    if exists(spark, table_path(input_dir, "rail_rates")):
        return read_table(spark, input_dir, "rail_rates")
    dialect = replace(SEMICOLON, line_breaks=line_breaks)
    return scan_delimited(
        spark, f"{input_dir}/rail_rates.csv", SCHEMAS["rail_rates"], dialect
    )


def _get_dataset_values(rates_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's valid rows with ``month_no``, which is null for year-to-date rows."""
    is_valid = is_finite("vaerdi") & F.col("maaned").isin(*PERIOD_HEADERS.values())
    valid_df = rates_df.filter((F.col("dataset") == dataset) & is_valid)
    return valid_df.withColumn("month_no", parse_month_name("maaned"))


def _with_month_index(df: DataFrame) -> DataFrame:
    month_index = F.col("aar").cast("bigint") * 12 + F.col("month_no") - 1
    return df.withColumn("month_index", month_index)


def monthly_punctuality(rates_df: DataFrame) -> DataFrame:
    """Return the maximum ``pct`` and ``target_pct`` per operator, series and month.

    Uses a single aggregation, so it also works on a streaming DataFrame.
    """
    metric = F.col("type_navn")
    return _with_month_index(
        _get_dataset_values(rates_df, PUNCTUALITY)
        .filter(
            F.isnotnull("tog_type")
            & F.isnotnull("month_no")
            & metric.isin(ACTUAL, TARGET)
        )
        .groupBy("operator_id", "tog_type", "aar", "month_no")
        .agg(
            max_where("vaerdi", metric == ACTUAL).alias("pct"),
            max_where("vaerdi", metric == TARGET).alias("target_pct"),
        )
    )


def get_reliability_values(rates_df: DataFrame) -> DataFrame:
    """Return the maximum ``km`` per operator, ``stock_type`` and period (month or year to date)."""
    return _with_month_index(
        _get_dataset_values(rates_df, RELIABILITY)
        .withColumn("stock_type", rename_labels("type_navn", ROLLING_STOCK_RENAMES))
        .groupBy("operator_id", "stock_type", "aar", "month_no")
        .agg(F.max("vaerdi").alias("km"))
    )


def rail_rates_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all punctuality rows as sorted, semicolon-delimited text, numbered per operator."""
    export_cols = ["tog_type", "type_navn", "aar", "maaned", "vaerdi"]
    rates_df = read_rates(spark, input_dir).filter(F.col("dataset") == PUNCTUALITY)
    sort_keys = ["tog_type", "type_navn", "aar", "month_rank", "maaned", "vaerdi"]
    numbered_df = with_row_number(
        rates_df.select("operator_id", *export_cols, month_rank().alias("month_rank")),
        ["operator_id"],
        [F.asc_nulls_last(key) for key in sort_keys],
        "line_no",
    )
    export_df = numbered_df.select("operator_id", "line_no", *export_cols)
    with OutputFolder.for_job(
        spark, "rail_rates_export", output_dir
    ).new_edition() as edition:
        return edition.write_text(
            "punctuality", export_df, SEMICOLON, ["operator_id", "line_no"]
        )
