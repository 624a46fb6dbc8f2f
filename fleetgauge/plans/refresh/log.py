"""Maintain the report run log, stored as quoted, semicolon-delimited text in an output folder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.functions.periods import is_period_code
from fleetgauge.operators.combine import union_with_source
from fleetgauge.sources.delimited import QUOTED_SEMICOLON
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.tables import read_table

RUN_LOG_TABLE = "run_log"
ENTRY_KEY = ("distrikt", "rapport", "aarmd")
RUN_TIME_COLUMN = "koersels_dato"


def write_log(edition: Edition, entries_df: DataFrame) -> DataFrame:
    return edition.write_text(
        RUN_LOG_TABLE, entries_df.select(*ENTRY_KEY, RUN_TIME_COLUMN), QUOTED_SEMICOLON
    )


def merge_log_entries(input_log_df: DataFrame, log_folder: OutputFolder) -> DataFrame:
    """Union the input table's entries with those found only in the stored log."""
    if not log_folder.has_edition():
        return input_log_df
    return input_log_df.unionByName(
        log_folder.read(RUN_LOG_TABLE).subtract(input_log_df.distinct())
    )


def append_run_log(log_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Append runs and deduplicate by key. Logged keys keep their earliest time, even if null."""
    is_logged = F.col("origin") == "log"
    earliest_logged = F.min(F.when(is_logged, F.col(RUN_TIME_COLUMN)))
    run_time = F.when(F.bool_or(is_logged), earliest_logged).otherwise(
        F.min(RUN_TIME_COLUMN)
    )
    entries_df = union_with_source({"log": log_df, "run": runs_df}, "origin")
    return entries_df.groupBy(*ENTRY_KEY).agg(run_time.alias(RUN_TIME_COLUMN))


def compacted(log_df: DataFrame) -> DataFrame:
    """Return the earliest entry per key, with an entry count and a latest-month flag."""
    is_valid = is_period_code("aarmd")
    # Each malformed code gets its own partition, so window size is bounded by the number of months.
    report_window = Window.partitionBy(
        "distrikt", "rapport", F.when(~is_valid, F.col("aarmd"))
    )
    return (
        log_df.groupBy(*ENTRY_KEY)
        .agg(
            F.min(RUN_TIME_COLUMN).alias(RUN_TIME_COLUMN), F.count("*").alias("entries")
        )
        .withColumn(
            "is_latest",
            is_valid & (F.col("aarmd") == F.max("aarmd").over(report_window)),
        )
    )


def run_log_compact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the stored run log to the earliest entry per district, report and month.

    The input table's entries are first merged into the stored log. The compacted log is written as
    a separate edition, so the source log remains current until its replacement is complete.
    """
    log_folder = OutputFolder.for_job(spark, "run_log_compact", output_dir)
    with log_folder.new_edition() as edition:
        log_df = write_log(
            edition,
            merge_log_entries(read_table(spark, input_dir, RUN_LOG_TABLE), log_folder),
        )
    with log_folder.new_edition() as edition:
        summary_df = edition.write("compaction", compacted(log_df))
        write_log(edition, summary_df)
    return summary_df
