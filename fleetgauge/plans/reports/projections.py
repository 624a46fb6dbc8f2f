"""The national projection report."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.projections.figures import (
    SALES,
    STOCK,
    compute_emissions_breakdown,
    compute_projection_totals,
    get_invalid_rows,
)
from fleetgauge.plans.reports.layout import union_figures
from fleetgauge.sources.editions import OutputFolder
from fleetgauge.sources.tables import read_table

FIGURE_SCHEMA = "panel string, series string, aar int, amount double"


def projection_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the projection report: national stock, sales and emissions per year."""
    projections = read_table(spark, input_dir, "projections")
    sector_totals, sector_sources = compute_emissions_breakdown(projections)
    figures = {
        STOCK: compute_projection_totals(projections, STOCK),
        SALES: compute_projection_totals(projections, SALES),
        "sektor_total": sector_totals,
        "sektor_type": sector_sources,
    }
    output = OutputFolder.for_job(spark, "projection_report", output_dir)
    stored = output.write_bundle(
        {**figures, "quarantine": get_invalid_rows(projections)}
    )
    return union_figures({name: stored[name] for name in figures}, FIGURE_SCHEMA)
