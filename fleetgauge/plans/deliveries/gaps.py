"""Find the months for which a sender's register workbooks are missing or overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.sheets import FILE_KEY_COLUMNS
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.deliveries.inbox import (
    INBOX_TABLE,
    UNREADABLE,
    VERSION_KEY,
    Inbox,
)
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.folders import materialize
from fleetgauge.sources.tables import Inputs
from fleetgauge.sources.workbooks import decode_workbooks

SERIES_KEY = ["folder", "file_kind", "weight"]
MISSING, OVERLAP = "missing", "overlap"


def _truncate_to_month(date_col: str) -> Column:
    return F.trunc(date_col, "month")


def due_months(files: DataFrame) -> DataFrame:
    """Return the due months of each series, meaning those covered by at least one sender.

    ``place`` is the month's position in its series and ``places`` is the series length. For bus
    stock, only the last covered month of each year is due. Years have four digits, which bounds
    the number of months in a series.
    """
    date_ranges = files.select(
        *SERIES_KEY,
        _truncate_to_month("date_from").alias("first"),
        _truncate_to_month("as_of").alias("last"),
    )
    month_offsets = F.explode(
        F.sequence(F.lit(0), F.months_between("last", "first").cast("int"))
    )
    months = date_ranges.distinct().withColumn("step", month_offsets)
    period = F.add_months("first", "step")
    is_yearly = (F.col("folder") == catalog.BUS_FOLDER) & (
        F.col("file_kind") == catalog.STOCK
    )
    period_bucket = F.when(is_yearly, F.trunc(period, "year")).otherwise(period)
    due_periods = months.groupBy(*SERIES_KEY, period_bucket).agg(
        F.max(period).alias("period")
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    position = F.row_number().over(series_window.orderBy("period"))
    series_length = F.count("*").over(series_window)
    return due_periods.select(
        *SERIES_KEY, "period", position.alias("place"), series_length.alias("places")
    )


def find_gaps(files: DataFrame, due_periods: DataFrame) -> DataFrame:
    """Return each sender's ranges of consecutive due months covered by no file or by several.

    Coverage is a running sum of +1 at each file's start and -1 after its end. This avoids a cross
    join of senders and due months, so the cost scales with the file count, not the gap length.
    """

    def coverage_deltas(date_col: str, offset: int, delta: int) -> DataFrame:
        indexed_files = files.withColumn("period", _truncate_to_month(date_col)).join(
            due_periods, [*SERIES_KEY, "period"]
        )
        return indexed_files.withColumns(
            {"place": F.col("place") + offset, "change": F.lit(delta)}
        )

    def period_lookup(position_col: str, period_col: str) -> DataFrame:
        return due_periods.select(
            *SERIES_KEY,
            F.col("place").alias(position_col),
            F.col("period").alias(period_col),
        )

    series_starts = (
        files.select("sender_id", "folder")
        .distinct()
        .join(due_periods.filter("place = 1"), "folder")
    )
    deltas = union_by_name(
        coverage_deltas("date_from", 0, 1),
        coverage_deltas("as_of", 1, -1),
        series_starts,
    )
    sender_window = Window.partitionBy("sender_id", *SERIES_KEY).orderBy("place")
    coverage = F.zeroifnull(F.sum("change").over(sender_window))
    # Bus files are cumulative, so overlaps are expected and only missing months are reported.
    is_overlap = (coverage > 1) & (F.col("folder") != catalog.BUS_FOLDER)
    finding_ranges = (
        deltas.filter("place <= places")
        .groupBy("sender_id", *SERIES_KEY, "place", "places")
        .agg(F.sum("change").alias("change"))
        .withColumn("finding", F.when(coverage == 0, MISSING).when(is_overlap, OVERLAP))
        .withColumn("before", F.lag("finding").over(sender_window))
        .filter(~F.col("finding").eqNullSafe(F.col("before")))
        .withColumn(
            "last", F.coalesce(F.lead("place").over(sender_window) - 1, "places")
        )
        .filter(F.isnotnull("finding"))
        .join(period_lookup("place", "first_period"), [*SERIES_KEY, "place"])
        .join(period_lookup("last", "last_period"), [*SERIES_KEY, "last"])
    )
    return finding_ranges.select(
        "sender_id",
        *SERIES_KEY,
        "first_period",
        "last_period",
        "finding",
        (F.col("last") - F.col("place") + 1).cast("int").alias("months"),
        (F.col("last") == F.col("places")).alias("is_open"),
    )


def delivery_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the register workbooks for missing and overlapping months before publishing.

    The check uses the files that would exist after an inbox merge, with date ranges parsed from
    their names. A series is a folder, file kind and weight class, and a sender that delivers to a
    folder is expected to deliver all of its series. Each row is a range of consecutive due months
    with the same ``finding``; ``is_open`` is true if it includes the series' latest month. The
    ``unreadable`` deliveries and ``undated`` files often explain a gap, so they are published too.
    """
    inputs = Inputs(spark, input_dir)
    merged_edition = inputs.store(catalog.CELLS)
    decoded = decode_workbooks(
        Inbox(spark, input_dir, INBOX_TABLE, merged_edition).unseen_files()
    )
    incoming_versions = materialize(
        decoded.select(*VERSION_KEY, "reason").distinct(), "arrived-versions"
    )
    unreadable = incoming_versions.filter(F.isnotnull("reason"))
    if merged_edition:
        unreadable = unreadable.unionByName(UNREADABLE.read(merged_edition))
    readable = incoming_versions.filter(F.isnull("reason"))
    file_keys = catalog.read_file_keys(inputs).union(readable.select(*FILE_KEY_COLUMNS))
    files = catalog.describe_files(
        file_keys.filter(F.col("folder").isin(*catalog.REGISTER_FOLDERS))
    )
    files = materialize(
        files.filter(F.col("file_kind") != catalog.OTHER), "register-files"
    )
    has_valid_dates = F.coalesce(F.col("date_from") <= F.col("as_of"), F.lit(False))
    with OutputFolder.for_job(
        spark, "delivery_gaps", output_dir
    ).new_edition() as edition:
        due_periods = edition.write(
            "due_months", due_months(files.filter(has_valid_dates))
        )
        tables = {
            "delivery_gaps": find_gaps(files.filter(has_valid_dates), due_periods),
            "undated": files.filter(~has_valid_dates),
            "unreadable": unreadable,
        }
        return edition.write_all(tables)["delivery_gaps"]
