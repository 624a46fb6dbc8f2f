"""Data quality checks for the cubes: totals, gaps, month codes and cross-cube reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions import periods
from fleetgauge.operators.aggregates import max_where
from fleetgauge.operators.series import MonthlySeries, with_net_change
from fleetgauge.operators.yearfold import aggregate_months
from fleetgauge.plans.cubes.cells import (
    SERIES_KEY,
    get_cube_cells,
    pivot_cells_by_year,
    read_stock,
    scan_cube,
)
from fleetgauge.plans.vocabulary import ALL_FUELS_CODE, ALL_USES, USAGES
from fleetgauge.sources.editions import publish
from fleetgauge.sources.tables import read_table


def find_total_mismatches(cube: DataFrame) -> DataFrame:
    """Return the reported totals that differ from the sum of their detail rows."""

    def build_check(check_name: str, code_col: str, is_total: Column) -> Column:
        return F.struct(
            F.lit(check_name).alias("check_name"),
            F.col(code_col).alias("code"),
            is_total.alias("is_total"),
        )

    usage, is_total = F.col("brug"), F.col("is_total")
    # Each check classifies a cell as a total or a detail. An unknown usage is neither (null).
    checks = F.array(
        build_check("fuel", "brug", F.col("driv") == ALL_FUELS_CODE),
        build_check("usage", "driv", F.when(usage.isin(*USAGES), usage == ALL_USES)),
    )

    def build_aggregations(vehicles: Column) -> dict[str, Column]:
        detail_vehicles = F.when(~is_total, vehicles)
        return {
            "stated": max_where(vehicles, is_total),
            "summed": F.sum(detail_vehicles),
            "details": F.count(detail_vehicles).cast("int"),
        }

    # Packed rows are deduplicated, so these groups are small. Shuffle before inline doubles them.
    exploded_df = pivot_cells_by_year(cube, together=["distrikt", "biltype"]).select(
        "*", F.inline(checks)
    )
    return (
        aggregate_months(
            exploded_df,
            ["distrikt", "biltype", "check_name", "code"],
            build_aggregations,
        )
        .withColumn("difference", F.col("stated") - F.col("summed"))
        .filter(F.col("difference") != 0)
        .select(
            "distrikt",
            "biltype",
            periods.format_period("period").alias("tid"),
            "check_name",
            "code",
            "stated",
            "summed",
            "details",
            "difference",
        )
    )


def cube_total_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the stock cube's totals that do not match the sum of their fuels or usages."""
    mismatches = find_total_mismatches(read_table(spark, input_dir, "stock_cube"))
    return publish(spark, output_dir, "cube_total_check", mismatches)


def series_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each stock series: its date range, latest value, gaps and lag behind the cube."""
    cube, calendar = read_stock(spark, input_dir)
    series = MonthlySeries(SERIES_KEY)
    cells_with_gaps = get_cube_cells(cube, together=SERIES_KEY).withColumns(
        {
            "previous": series.previous_observed("period"),
            "gap": F.zeroifnull(
                series.index - series.previous_observed(series.index) - 1
            ),
        }
    )
    months_behind = periods.month_index(calendar.latest) - F.max(series.index)
    return cells_with_gaps.groupBy(*SERIES_KEY).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("latest_period"),
        F.max("previous").alias("previous_period"),
        F.max_by("vehicles", "period").alias("latest_value"),
        F.count("*").cast("int").alias("months"),
        F.sum("gap").cast("int").alias("missing_months"),
        F.max("gap").alias("longest_gap"),
        months_behind.alias("months_behind"),
    )


def period_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every month code in the cubes with its dates and labels, all null if it is invalid."""
    stock, registrations = (
        read_table(spark, input_dir, name).select("tid")
        for name in ("stock_cube", "registration_cube")
    )
    month_codes = (
        stock.union(registrations).groupBy("tid").agg(F.count("*").alias("row_count"))
    )
    return month_codes.withColumn("period", periods.parse_period("tid")).withColumns(
        {
            **periods.calendar_parts("period"),
            "decimal_year": periods.decimal_year("period"),
            "month_label": periods.month_label("period"),
            "quarter_label": periods.quarter_label("period"),
            "stock_label": periods.snapshot_label("period", year_first=True),
        }
    )


def stock_flow_balance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute net vehicle outflow as new registrations minus the change in stock.

    Months in which a district reported no registrations at all are excluded, since a missing row
    can only be treated as zero when the district did report.
    """
    series_cols = ["distrikt", "biltype", "driv"]
    stock, registrations = (
        scan_cube(spark, input_dir, name, brug=ALL_USES).withColumn(
            "is_stock", F.lit(flag)
        )
        for name, flag in (("stock_cube", True), ("registration_cube", False))
    )
    is_stock = F.col("is_stock")
    # A district has one packed row per series and year, and all three steps share one shuffle.
    stock_flow_df = aggregate_months(
        pivot_cells_by_year(
            stock.unionByName(registrations), "is_stock", together=["distrikt"]
        ),
        series_cols,
        lambda vehicles: {
            "stock": max_where(vehicles, is_stock),
            "registered": max_where(vehicles, ~is_stock),
        },
    )
    reported_count = F.count("registered").over(
        Window.partitionBy("distrikt", "period")
    )
    return (
        with_net_change(stock_flow_df, series_cols, "stock")
        .withColumn("district_reported", reported_count > 0)
        .filter(F.col("district_reported") & F.isnotnull("net_change"))
        .select(
            *series_cols,
            "period",
            "net_change",
            F.zeroifnull("registered").alias("registered")
        )
        .withColumn("net_outflow", F.col("registered") - F.col("net_change"))
    )
