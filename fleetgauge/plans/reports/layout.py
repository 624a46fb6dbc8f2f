"""Shared report helpers: aggregate across senders and union figures into one long-format table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetgauge.operators.combine import union_with_source
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.folders import create_scratch_folder
from fleetgauge.sources.tables import Inputs

NOT_APPLICABLE = "-"

# A report's builder reads input tables by name, writes its output tables to an edition and
# returns the stored figure tables.
Figures = Mapping[str, DataFrame]
FigureBuilder = Callable[[Edition, Inputs], Figures]


def publish_figures(
    spark: SparkSession, input_dir: str, output_dir: str | None, builder: FigureBuilder
) -> Figures:
    """Build and publish a report from the tables in ``input_dir``."""
    with OutputFolder.for_job(
        spark, builder.__name__, output_dir
    ).new_edition() as edition:
        return builder(edition, Inputs(spark, input_dir))


def build_unpublished_figures(
    spark: SparkSession, builder: FigureBuilder, inputs: Inputs
) -> Figures:
    """Build a report's figures in a scratch folder for downstream use, without publishing them."""
    return builder(
        Edition(spark, f"{create_scratch_folder(spark, builder.__name__)}/tables", 0),
        inputs,
    )


def sum_over_senders(counts: DataFrame) -> DataFrame:
    """Sum ``vehicles`` across senders, grouping by all other columns."""
    grouped = counts.groupBy(*counts.drop("sender_id", "vehicles").columns)
    return grouped.agg(F.sum("vehicles").alias("vehicles"))


def union_figures(figures: Figures, schema: str) -> DataFrame:
    """Conform all figures to ``schema`` and union them, with the source name in ``figure``.

    Missing columns are filled with ``-`` for strings and null for other types.
    """
    target_schema = StructType.fromDDL(schema)

    def conform_column(figure: DataFrame, field: StructField) -> Column:
        fill_value = NOT_APPLICABLE if field.dataType == StringType() else None
        value = F.col(field.name) if field.name in figure.columns else F.lit(fill_value)
        return value.cast(field.dataType).alias(field.name)

    conformed = {
        name: df.select(*(conform_column(df, f) for f in target_schema))
        for name, df in figures.items()
    }
    return union_with_source(conformed, "figure").select("figure", *target_schema.names)
