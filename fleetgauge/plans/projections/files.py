"""Ingest the projection from its source CSV files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators.aggregates import sum_where
from fleetgauge.plans.projections.figures import CURRENT_EDITION_SUFFIX
from fleetgauge.sources.delimited import COMMA, MALFORMED_LINE, scan_datasets
from fleetgauge.sources.editions import OutputFolder

FILE_SCHEMA = (
    "distrikt bigint, sektor string, type_navn string, underkat string, drivmiddel string, "
    "aar int, vaerdi double"
)


def projection_files_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load the current edition's CSV files and return a summary per dataset and district.

    ``input_dir`` holds one file or folder per dataset, such as ``bestand_kf25.csv``. Records are
    written to the ``datasets`` table, partitioned by dataset. Malformed ones go to ``quarantine``.
    Pass ``line_breaks=False`` if no field is multiline, so large files can be read in parallel.
    """
    dialect = replace(COMMA, line_breaks=line_breaks)
    records = scan_datasets(
        spark, input_dir, CURRENT_EDITION_SUFFIX, FILE_SCHEMA, dialect
    )
    with OutputFolder.for_job(
        spark, "projection_files_load", output_dir
    ).new_edition() as edition:
        edition.write_split(
            "loaded",
            records,
            table=F.when(F.isnull(MALFORMED_LINE), "datasets").otherwise("quarantine"),
            columns={
                "datasets": records.drop(MALFORMED_LINE).columns,
                "quarantine": ["dataset", MALFORMED_LINE],
            },
            partition_by=["dataset"],
        )
    # An empty partition value is read back as null, so restore the empty dataset name.
    loaded = edition.read("datasets").fillna({"dataset": ""})
    return loaded.groupBy("dataset", "distrikt").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("aar")).alias("null_years"),
        F.count_distinct("drivmiddel").alias("fuels"),
        sum_where("vaerdi", is_finite("vaerdi")).alias("total"),
    )
