"""Incrementally update outlet totals from a stream of charger exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.series import with_net_change
from fleetgauge.plans.chargers.exports import get_dated_outlets, drop_supplement_overlap
from fleetgauge.plans.vocabulary import FIRST_REPORT_YEAR
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.streaming.drops import publish_batches


def start_charger_totals(
    exports: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Republish monthly outlet totals per municipality after every batch.

    The state is one total per municipality, month and export. The two exports are merged only at
    publish time, so supplementary figures are dropped once the main export reaches their month.
    """
    per_export = get_dated_outlets(exports).groupBy("omraade", "period", "export_name")
    totals = per_export.agg(F.sum("outlets").alias("outlets"))

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        merged = drop_supplement_overlap(edition.write("totals_by_export", batch_df))
        report_totals = merged.filter(F.year("period") >= FIRST_REPORT_YEAR)
        edition.write(
            "charger_totals", with_net_change(report_totals, ["omraade"], "outlets")
        )

    return publish_batches(totals, output_dir, "complete", write_batch, interval)


def read_charger_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return monthly outlet totals per municipality as of the latest batch."""
    return OutputFolder(spark, output_dir).read("charger_totals")
