"""Merge each operator's yearly workbooks and latest report into long-format history tables.

The report text is usually a month ahead of the workbooks. When both cover a month, the workbook
takes precedence, because the text is extracted from a scan by OCR.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import rename_labels
from fleetgauge.functions.numbers import round_even
from fleetgauge.functions.text import clean_label, text_part, separators_to_underscores
from fleetgauge.operators.combine import union_with_source
from fleetgauge.operators.pick import dedupe_first
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.rail.documents import (
    extract_punctuality_lines,
    extract_reliability_lines,
)
from fleetgauge.plans.rail.rates import ACTUAL, PUNCTUALITY, RELIABILITY, TARGET
from fleetgauge.plans.rail.workbooks import (
    month_rank,
    extract_table_rows,
    unpivot_periods,
)
from fleetgauge.sources.delimited import SEMICOLON
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import Inputs

# The punctuality metric and its sheet used the legacy name before this year.
METRIC_RENAME_YEAR = 2017
LEGACY_METRIC_NAME = "Kunderettidighed"

# The new layout reports punctuality at several delay thresholds; the history tracks this one.
NEW_LAYOUT_START_YEAR = 2024
NEW_LAYOUT_ACTUAL_LABEL = "Kundepunktlighed (2:59)"

RELIABILITY_SHEET = "Km mellem hændelser"

# Matches the suffix to strip after the train type in titles such as "S-togstrafik".
TITLE_SUFFIX_PATTERN = r"(?<=tog)\p{L}+"

WORKBOOK, TEXT = "workbook", "text"


def _read_yearly_rows(tables: Inputs, *sheets: str) -> DataFrame:
    """Read table rows from ``sheets`` in each operator's latest workbook per year (``aar``)."""
    in_rail_folder = catalog.in_rail_folder()
    rail_df = tables(catalog.CELLS).filter(in_rail_folder)
    file_keys_df = catalog.read_file_keys(tables)
    files_df = catalog.get_latest_files_per_year(
        catalog.describe_files(file_keys_df.filter(in_rail_folder))
    )
    sheet_rows_df = catalog.get_rows_for_files(
        rail_df.filter(F.col("sheet").isin(*sheets)), files_df
    )
    return extract_table_rows(sheet_rows_df).withColumn("aar", F.year("as_of"))


def _is_new_layout() -> Column:
    return F.col("aar") >= NEW_LAYOUT_START_YEAR


def _merge_sources(
    workbook_df: DataFrame,
    text_df: DataFrame,
    series_cols: Sequence[str],
    value_col: str,
    *tiebreakers: Column
) -> DataFrame:
    combined_df = union_with_source({WORKBOOK: workbook_df, TEXT: text_df}, "source")
    order_by = [
        F.isnull(value_col),
        F.col("source") != WORKBOOK,
        F.desc(value_col),
        *tiebreakers,
    ]
    return dedupe_first(
        combined_df, ["sender_id", *series_cols, "aar", "maaned"], order_by
    )


def _extract_values(rows_df: DataFrame, output_col: str, digits: int) -> DataFrame:
    """Unpivot and round values. Unparseable ones are null in the old layout, dropped in the new."""
    values_df = unpivot_periods(rows_df).filter(
        ~_is_new_layout() | F.isnotnull("amount")
    )
    return values_df.withColumn(output_col, round_even("amount", digits))


def build_punctuality_history(tables: Inputs) -> DataFrame:
    """Return one ``pct`` and its ``source`` per operator, train series, metric and month."""
    label = F.col("label")
    expected_sheet = F.when(
        F.col("aar") < METRIC_RENAME_YEAR, LEGACY_METRIC_NAME
    ).otherwise(ACTUAL)
    is_tracked_metric = (label == NEW_LAYOUT_ACTUAL_LABEL) | label.contains(TARGET)
    # Strip years and footnote numbers from labels, plus punctuation in the new layout.
    metric = F.when(_is_new_layout(), clean_label(label, r"[0-9\p{P}]")).otherwise(
        clean_label(label, "[0-9]")
    )
    series_cols = {
        "tog_type": F.regexp_replace(
            separators_to_underscores(F.lower("title"), "- "), TITLE_SUFFIX_PATTERN, ""
        ),
        "type_navn": rename_labels(metric, {LEGACY_METRIC_NAME: ACTUAL}),
    }
    rows_df = (
        _read_yearly_rows(tables, LEGACY_METRIC_NAME, ACTUAL)
        .filter((F.col("sheet") == expected_sheet) & F.isnotnull("title"))
        .filter(~_is_new_layout() | is_tracked_metric)
        .withColumns(series_cols)
    )
    workbook_df = _extract_values(rows_df, "pct", digits=1).select(
        "sender_id", *series_cols, "aar", "maaned", "pct"
    )
    lines_df = extract_punctuality_lines(tables("report_pages"))
    latest_report_df = lines_df.filter("newest").withColumn("type_navn", F.lit(ACTUAL))
    return _merge_sources(
        workbook_df,
        latest_report_df.select(*workbook_df.columns),
        list(series_cols),
        "pct",
    )


def build_reliability_history(tables: Inputs) -> DataFrame:
    """Return one ``km`` between failures and its ``source`` per operator, stock type and month."""
    # The old layout has one table per train type, named on the second line of its corner cell.
    train_type = F.concat(
        F.lit("t_"),
        separators_to_underscores(F.lower(text_part("corner", "\n", 2)), "-,&. "),
    )
    rows_df = _read_yearly_rows(tables, RELIABILITY_SHEET).withColumns(
        {"type_navn": F.col("label"), "tog_type": F.when(~_is_new_layout(), train_type)}
    )
    common_cols = ["sender_id", "type_navn", "aar", "maaned", "km"]
    workbook_df = _extract_values(rows_df, "km", digits=0).select(
        *common_cols, "tog_type"
    )
    latest_report_df = (
        extract_reliability_lines(tables("report_pages"))
        .filter("newest")
        .select(*common_cols)
    )
    return _merge_sources(
        workbook_df, latest_report_df, ["type_navn"], "km", F.asc_nulls_last("tog_type")
    )


def build_rates_from_history(tables: Inputs) -> DataFrame:
    """Union the punctuality and reliability histories using the ``rail_rates`` column names."""
    histories = {
        PUNCTUALITY: build_punctuality_history(tables).withColumnRenamed(
            "pct", "vaerdi"
        ),
        RELIABILITY: build_reliability_history(tables).withColumnRenamed(
            "km", "vaerdi"
        ),
    }
    rates_df = union_with_source(histories, "dataset").drop("source")
    return rates_df.withColumnRenamed("sender_id", "operator_id")


def _publish_sorted(
    output: OutputFolder, name: str, history_df: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    with output.new_edition() as edition:
        sort_keys = ["sender_id", *series_cols, "aar", month_rank()]
        return edition.write_text(name, history_df, SEMICOLON, sort_keys)


def rail_punctuality_etl(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each operator's punctuality and targets as sorted, semicolon-delimited text."""
    tables = Inputs(spark, input_dir)
    output = OutputFolder.for_job(spark, "rail_punctuality_etl", output_dir)
    history_df = build_punctuality_history(tables)
    return _publish_sorted(output, "punctuality", history_df, ["tog_type", "type_navn"])


def rail_reliability_etl(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each operator's kilometres between failures as sorted, semicolon-delimited text."""
    tables = Inputs(spark, input_dir)
    output = OutputFolder.for_job(spark, "rail_reliability_etl", output_dir)
    return _publish_sorted(
        output, "reliability", build_reliability_history(tables), ["type_navn"]
    )
