"""Raise and clear punctuality alerts from a stream of rail rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.targets import is_breach
from fleetgauge.plans.rail.rates import monthly_punctuality
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.keyed import KeyedTable
from fleetgauge.streaming.drops import publish_batches

_ALERTS = KeyedTable(
    "alert_changes", keys=("operator_id", "tog_type", "aar", "month_no")
)


def start_breach_alerts(
    rates: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain alerts for months whose punctuality is below target.

    The state is the best actual and target so far for each month, so they can arrive in either
    order. A month is upserted once it has both, and a later value can raise or clear its alert.
    """
    punctuality = monthly_punctuality(rates).drop("month_index")

    def write_batch(batch_df: DataFrame, edition: Edition) -> None:
        matched = batch_df.dropna(subset=["pct", "target_pct"])
        alerts = matched.withColumn("active", is_breach("pct", "target_pct"))
        _ALERTS.upsert(edition, alerts)

    return publish_batches(punctuality, output_dir, "update", write_batch, interval)


def read_breach_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the months with an active breach alert."""
    return (
        _ALERTS.read(OutputFolder(spark, output_dir).current())
        .filter("active")
        .drop("active")
    )
