"""Used-car imports by fuel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.pick import latest
from fleetgauge.operators.series import MonthlySeries
from fleetgauge.operators.shares import annual_with_latest, share_of_total
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.headlines import compute_electric_headlines
from fleetgauge.plans.vocabulary import BASE_YEAR
from fleetgauge.sources.folders import checkpoint_to_shared_folder


def compute_import_mix(flow: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts and fuel shares per year and for the latest delivery across all senders."""
    bucket_keys = [*keys, "kind", "period"]
    totals = annual_with_latest(
        flow, [*keys, "fuel"], ["vehicles"], latest(flow, "period")
    )
    share = share_of_total("vehicles", bucket_keys, digits=1)
    return totals.select(*bucket_keys, "fuel", "vehicles", share.alias("share"))


def import_headlines(flow: DataFrame) -> DataFrame:
    """Sum imports per sender for this year, last year, the base year and the latest delivery."""
    return compute_electric_headlines(flow, ["sender_id"], BASE_YEAR)


def import_growth(flow: DataFrame) -> DataFrame:
    """Compute total imports and year-over-year growth per sender for each completed year."""
    year = F.trunc("period", "year").alias("period")
    yearly = flow.groupBy("sender_id", year).agg(F.sum("vehicles").alias("total"))
    yoy_growth = MonthlySeries(["sender_id"]).pct_change("total", 12)
    is_completed_year = F.add_months("period", 11) <= latest(flow, "period")
    return yearly.filter(is_completed_year).withColumn("growth_pct", yoy_growth)


def used_import_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute used-car imports and fuel shares per sender, by year and for the latest delivery."""
    flow = Registers.of(spark, input_dir).import_flow()
    return compute_import_mix(checkpoint_to_shared_folder(flow), ["sender_id"])


def used_import_headlines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute total and electric used-car imports per sender for the four headline periods."""
    return import_headlines(
        checkpoint_to_shared_folder(Registers.of(spark, input_dir).import_flow())
    )
