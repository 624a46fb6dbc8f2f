"""Monthly outlet totals, persisted between runs so that metrics need not scan site-level rows.

Export rows are never deduplicated, so partial sums are additive. Totals are stored per export
because a later main export moves the cutoff month between the main export and the supplement.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.chargers import exports
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.ledger import SOURCE_FILE_ID, fingerprint
from fleetgauge.sources.tables import Inputs, RawTable

# The merged outlets table, and the store that holds only the totals of the raw table.
OUTLETS = "charger_outlets"
OUTLET_TOTALS = "outlet_totals"
# Tables present in both stores.
TOTALS = "monthly_totals"
WITHOUT_MONTH = "without_month"


def sum_outlets(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Parse raw rows and sum ``outlets`` by ``keys``, export, month and power class."""
    grouped = exports.parse_outlet_counts(raw_df).groupBy(
        *keys, "export_name", "period", "power_class"
    )
    return grouped.agg(F.sum("outlets").alias("outlets"))


def merge_outlet_totals(output: OutputFolder, input_dir: str) -> Edition:
    """Incrementally update the per-file totals in ``output`` and return their edition.

    The outlets table itself is not copied. Each run reads only new and modified raw files, and
    removes the totals of deleted files. If nothing has changed, nothing is written.
    """
    edition = output.begin()
    raw_table = RawTable(output.spark, input_dir, OUTLETS, edition.previous)
    if edition.previous and not raw_table.changed_file:
        return edition.previous

    def merge_and_write(table_name: str, df: DataFrame) -> None:
        if edition.previous:
            df = df.unionByName(
                raw_table.without_gone(edition.previous.scan(table_name))
            )
        edition.write(table_name, df.hint("rebalance"))

    new_raw_df = raw_table.new_rows()
    tasks = [
        partial(raw_table.record, edition),
        partial(merge_and_write, TOTALS, sum_outlets(new_raw_df, SOURCE_FILE_ID)),
        partial(
            merge_and_write, WITHOUT_MONTH, exports.get_undated_outlets(new_raw_df)
        ),
    ]
    ledger, *_ = run_concurrently(output.spark, tasks)
    edition.notes["files"] = fingerprint(ledger)
    return output.publish(edition)


def get_outlet_totals_version(tables: Inputs) -> str:
    """Return the version of the files the totals were computed from, ignoring later arrivals."""
    totals_store = tables.store(OUTLET_TOTALS)
    return totals_store.notes["files"] if totals_store else tables.version(OUTLETS)


def read_district_outlets(tables: Inputs) -> DataFrame:
    """Read ``outlets`` with district, municipality, export, month and class; prefer stored totals."""
    merged_store = tables.store(OUTLETS)
    return (
        merged_store.read(TOTALS)
        if merged_store
        else exports.parse_outlet_counts(tables(OUTLETS))
    )


def read_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return :func:`read_district_outlets` for the main export and supplement, overlap included."""
    return exports.filter_known_exports(read_district_outlets(Inputs(spark, input_dir)))


def read_national_outlets(tables: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return national outlets without the overlap, and the undated rows; prefer stored totals."""
    if store := tables.store(OUTLET_TOTALS) or tables.store(OUTLETS):
        combined_df = exports.drop_supplement_overlap(
            exports.filter_known_exports(store.read(TOTALS))
        )
        return combined_df, store.read(WITHOUT_MONTH)
    raw_df = tables(OUTLETS)
    return exports.get_combined_outlets(raw_df), exports.get_undated_outlets(raw_df)
