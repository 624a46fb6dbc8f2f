"""Publish a download's sheets in one edition and read their fields back from the written files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fleetgauge.functions.categories import label_to_ordinal
from fleetgauge.functions.columns import ColumnOrName, as_column
from fleetgauge.functions.periods import month_label, year_label
from fleetgauge.operators.combine import union_with_source
from fleetgauge.operators.shares import LATEST_BUCKET
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.reports.layout import (
    FigureBuilder,
    Figures,
    build_unpublished_figures,
)
from fleetgauge.sources.delimited import SEMICOLON, line_order
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import Inputs

# Labels used in downloads for the forecast source and its edition.
FORECAST_SOURCE, FORECAST_EDITION = "KF", "KF25"


@dataclass(frozen=True)
class Sheet:
    """Export spec for a small national-level figure: rows, header-to-column map and sort order."""

    rows: DataFrame
    columns: Mapping[str, ColumnOrName]
    order: Sequence[ColumnOrName]

    def lines(self) -> DataFrame:
        sorted_rows = self.rows.coalesce(1).sortWithinPartitions(*self.order)
        return sorted_rows.select(
            *(
                as_column(column).alias(header)
                for header, column in self.columns.items()
            )
        )


def is_latest_bucket() -> Column:
    return F.col("kind") == LATEST_BUCKET


def is_forecast() -> Column:
    return F.col("kind") == "forecast"


def period_fuel_order(fuels: Sequence[str]) -> list[ColumnOrName]:
    """Return sort keys for ascending period, then fuel in the given order."""
    return ["period", label_to_ordinal("fuel", fuels)]


def format_point_title(actual_prefix: str = "") -> Column:
    """Format the title of a data point.

    For example, ``2024`` for last December, ``august 2025`` for the latest month, or
    ``Forventet 2025 (KF25)`` for a forecast.
    """
    year = year_label("period")
    actual_title = F.when(F.col("is_latest"), month_label("period")).otherwise(year)
    forecast_title = F.concat(
        F.lit("Forventet "), year, F.lit(f" ({FORECAST_EDITION})")
    )
    return F.when(is_forecast(), forecast_title).otherwise(
        F.concat(F.lit(actual_prefix), actual_title)
    )


def point_source_label(actual_source: str) -> Column:
    return F.when(is_forecast(), FORECAST_SOURCE).otherwise(actual_source)


def _collect_line_fields(lines: DataFrame) -> DataFrame:
    def build_field_struct(index: int, field: StructField) -> Column:
        value, null_value = lines[index], F.lit(None)
        is_numeric = isinstance(field.dataType, NumericType)
        return F.struct(
            F.lit(index + 1).alias("col_no"),
            F.lit(field.name).alias("header"),
            (null_value if is_numeric else value).cast("string").alias("label"),
            (value if is_numeric else null_value).cast("double").alias("amount"),
        )

    fields = F.array(
        *(build_field_struct(index, field) for index, field in enumerate(lines.schema))
    )
    return lines.select(line_order().alias("place"), fields.alias("fields"))


def publish_download(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    build_figures: FigureBuilder,
    build_sheets: Callable[[Figures], Mapping[str, Sheet]],
) -> DataFrame:
    """Build a report's figures and publish each sheet as a semicolon-delimited file.

    Return one row per field, with its ``sheet``, ``line_no`` and ``col_no`` (both 1-based) and
    ``header``. Numeric values go in ``amount`` and all others in ``label``; both are null for a
    missing value.
    """
    sheets = build_sheets(
        build_unpublished_figures(spark, build_figures, Inputs(spark, input_dir))
    )
    with OutputFolder.for_job(spark, "download", output_dir).new_edition() as edition:
        write_tasks = [
            partial(edition.write_text, name, sheet.lines(), SEMICOLON)
            for name, sheet in sheets.items()
        ]
        written_sheets = dict(
            zip(sheets, run_concurrently(spark, write_tasks), strict=True)
        )
    lines = union_with_source(
        {name: _collect_line_fields(df) for name, df in written_sheets.items()}, "sheet"
    )
    line_no = F.row_number().over(Window.partitionBy("sheet").orderBy("place"))
    return lines.withColumn("line_no", line_no).select(
        "sheet", "line_no", F.inline("fields")
    )
