"""Ingest charger exports delivered as workbooks and merge them into the outlets table.

Every raw row is stored once with its source file ID: in the outlets table, or in ``displaced``
while an export overrides it. ``sites`` maps each site to the districts it appears in. Each raw file
is therefore read by only one run, and later runs read only the partitions their changes affect.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import recode
from fleetgauge.functions.periods import parse_serial_time
from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.pick import quarantine_rows
from fleetgauge.operators.sheets import (
    FILE_KEY_COLUMNS,
    cell_at,
    find_column_number,
    promote_header,
    group_cells_into_rows,
)
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.chargers.exports import MAIN, SUPPLEMENT, get_undated_outlets
from fleetgauge.plans.chargers.totals import OUTLETS, TOTALS, WITHOUT_MONTH, sum_outlets
from fleetgauge.plans.deliveries.inbox import (
    VERSION_KEY,
    Inbox,
    select_newer_versions,
    union_missing_versions,
)
from fleetgauge.sources.divided import PartitionedTable, hash_partition_expr
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.folders import drop_materialized, materialize
from fleetgauge.sources.ledger import SOURCE_FILE_ID
from fleetgauge.sources.tables import ExternalMerge, RawTable

# An export's sender is its district, so these tables are all co-partitioned.
_EXPORTS_TABLE = PartitionedTable("exports", hash_partition_expr(["sender_id"]))
_OUTLETS, _DISPLACED, _WITHOUT_SITE, _SITES, _TOTALS, _WITHOUT_MONTH = (
    PartitionedTable(name, hash_partition_expr(["distrikt"]))
    for name in (OUTLETS, "displaced", "without_site", "sites", TOTALS, WITHOUT_MONTH)
)
_SKIPPED = PartitionedTable("skipped")
_UNDATED = PartitionedTable("undated")

# Maps each workbook file name to its export name.
EXPORT_FILES = {
    "kommuner_ladeeffekt.xlsx": MAIN,
    "kommuner_ladeeffekt_prew.xlsx": SUPPLEMENT,
}

# Maps each output column to its normalised workbook header.
COLUMN_HEADERS = {
    "site_id": "SITE_ID",
    "yearmonthshort": "YEARMONTHSHORT",
    "region_navn": "REGION",
    "omraade": "KOMMUNE",
    "pwr_range": "PWR_RANGE",
    "sum_af_outlets": "SUM_AF_OUTLETS",
}


def parse_outlet_cells(cells_df: DataFrame) -> DataFrame:
    """Parse decoded cells into rows with the file version key and the ``charger_outlets`` columns.

    Only the first sheet is read. Its header is the first row containing the month column name, and
    it must also contain the outlet count column. Other columns may be in any position, and are null
    if missing. The sender ID is used as the district.
    """
    export_cells_df = cells_df.filter(
        (F.col("sheet_no") == 1) & F.col("file_name").isin(*EXPORT_FILES)
    )
    # Treat each version of a file as a separate sheet.
    rows_df = group_cells_into_rows(
        export_cells_df.withColumn("sheet", F.col("modified_at").cast("string"))
    )
    is_header = F.exists(
        F.map_values("cells"), lambda c: F.upper(c) == COLUMN_HEADERS["yearmonthshort"]
    )
    column_positions = {
        name: find_column_number("cells", header)
        for name, header in COLUMN_HEADERS.items()
    }
    data_rows_df = promote_header(rows_df, is_header, **column_positions)
    return data_rows_df.filter(F.isnotnull("sum_af_outlets")).select(
        *VERSION_KEY,
        cell_at("site_id").try_cast("bigint").alias("site_id"),
        recode("file_name", EXPORT_FILES).alias("export_name"),
        parse_serial_time(cell_at("yearmonthshort")).alias("yearmonthshort"),
        cell_at("region_navn").alias("region_navn"),
        cell_at("omraade").alias("omraade"),
        F.col("sender_id").alias("distrikt"),
        cell_at("pwr_range").alias("pwr_range"),
        cell_at("sum_af_outlets").alias("sum_af_outlets"),
    )


def _find_skipped_sheets(
    cells_df: DataFrame, valid_versions_df: DataFrame
) -> DataFrame:
    reason = (
        F.when(~F.col("file_name").isin(*EXPORT_FILES), "not the name of an export")
        .when(F.col("sheet_no") > 1, "not the first sheet")
        .otherwise("no header, or no dated row below it")
    )
    valid_sheets_df = valid_versions_df.withColumn("sheet_no", F.lit(1))
    sheets_df = cells_df.select(*valid_sheets_df.columns, "sheet").distinct()
    return sheets_df.join(
        valid_sheets_df, valid_sheets_df.columns, "left_anti"
    ).withColumn("reason", reason)


def _extract_valid_rows(
    edition: Edition, cells_df: DataFrame, parsed_df: DataFrame
) -> DataFrame:
    """Return the valid rows of newly decoded exports; append rejects to ``skipped`` or ``undated``."""
    dated_df = parsed_df.filter(F.isnotnull("yearmonthshort"))
    rejects_by_table = {
        _SKIPPED: _find_skipped_sheets(
            cells_df, dated_df.select(*VERSION_KEY).distinct()
        ),
        _UNDATED: quarantine_rows(parsed_df, F.isnull("yearmonthshort"), "no month"),
    }
    run_concurrently(
        edition.spark,
        [partial(table.append, edition, df) for table, df in rejects_by_table.items()],
    )
    return dated_df


def _upsert_exports(edition: Edition, incoming_df: DataFrame) -> DataFrame:
    """Upsert new or newer export versions, and return the inserted and deleted rows."""
    previous_edition = edition.previous
    join_keys = list(FILE_KEY_COLUMNS)
    files_df = incoming_df.select(*FILE_KEY_COLUMNS).distinct()
    existing_df = (
        _EXPORTS_TABLE.lookup(previous_edition, files_df, FILE_KEY_COLUMNS)
        if previous_edition
        else incoming_df.limit(0)
    )
    accepted_df = edition.write(
        "accepted", select_newer_versions(incoming_df, existing_df)
    )
    inserted_df = incoming_df.join(accepted_df, list(VERSION_KEY), "left_semi")
    partitions = _EXPORTS_TABLE.divisions_of(accepted_df)
    _EXPORTS_TABLE.replace(
        edition,
        inserted_df,
        partitions,
        lambda old_df: old_df.join(accepted_df, join_keys, "left_anti"),
    )
    return inserted_df.unionByName(
        existing_df.join(accepted_df, join_keys, "left_semi")
    )


def _filter_by_overlap(
    df: DataFrame, other_df: DataFrame, place: str, join_type: str
) -> DataFrame:
    """Semi- or anti-join ``df`` to ``other_df`` on ``place`` (site or district), export and month."""
    month = F.trunc(F.to_date("yearmonthshort"), "month")
    join_keys = [place, "export_name", "month"]
    other_keys_df = other_df.withColumn("month", month).select(*join_keys).distinct()
    return (
        df.withColumn("month", month)
        .join(other_keys_df, join_keys, join_type)
        .select(*df.columns)
    )


def _find_site_districts(edition: Edition, df: DataFrame, is_raw: bool) -> DataFrame:
    """Look up the districts of the sites in ``df``, in the raw table if ``is_raw``, else the exports.

    The raw table may list a site under a different district from the one that exports it.
    """
    sites_df = _SITES.read(edition).filter(F.col("is_raw") == is_raw)
    return sites_df.join(df.select("site_id").distinct(), "site_id", "left_semi")


def _read_stored_raw_rows(edition: Edition, partitions: Collection[str]) -> DataFrame:
    active_raw_df = _OUTLETS.read(edition, partitions).filter(
        F.isnotnull(SOURCE_FILE_ID)
    )
    return active_raw_df.unionByName(_DISPLACED.read(edition, partitions))


def _write_outlet_totals(edition: Edition, partitions: Collection[str]) -> None:
    """Pre-aggregate the rebuilt partitions so that metrics need not scan their outlet rows."""
    outlets_df = _OUTLETS.read(edition, partitions)
    totals_df = sum_outlets(outlets_df, "distrikt", "omraade")
    undated_df = get_undated_outlets(outlets_df)
    tasks = [
        partial(_TOTALS.replace, edition, totals_df, partitions),
        partial(_WITHOUT_MONTH.replace, edition, undated_df, partitions),
    ]
    run_concurrently(edition.spark, tasks)


def _rebuild_outlet_partitions(
    edition: Edition, raw: RawTable, changed_df: DataFrame
) -> None:
    """Rebuild the partitions affected by the export rows in ``changed_df`` or by raw file changes."""
    previous_edition = edition.previous
    new_raw_df = raw.new_rows()
    affected_dfs = [changed_df, new_raw_df]
    raw_df = new_raw_df
    if previous_edition:
        affected_dfs.append(
            _find_site_districts(previous_edition, changed_df, is_raw=True)
        )
    districts_df = union_by_name(*(df.select("distrikt") for df in affected_dfs))
    partitions = _OUTLETS.divisions_of(districts_df) | raw.gone_divisions
    if previous_edition:
        raw_df = raw_df.unionByName(
            raw.without_gone(_read_stored_raw_rows(previous_edition, partitions))
        )

    exports_df = _EXPORTS_TABLE.read(edition, partitions).drop(*VERSION_KEY)
    with_site_df = exports_df.filter(F.isnotnull("site_id"))
    without_site_df = exports_df.filter(F.isnull("site_id"))
    sites_df = union_by_name(raw_df, with_site_df).withColumn(
        "is_raw", F.isnotnull(SOURCE_FILE_ID)
    )
    _SITES.replace(
        edition, sites_df.select("site_id", "distrikt", "is_raw").distinct(), partitions
    )
    sender_districts_df = _find_site_districts(
        edition, _SITES.read(edition, partitions).filter("is_raw"), is_raw=False
    )
    overrides_df = _EXPORTS_TABLE.read(
        edition, _SITES.divisions_of(sender_districts_df)
    )

    dfs_by_table = {
        _OUTLETS: union_by_name(
            _filter_by_overlap(raw_df, overrides_df, "site_id", "left_anti"),
            with_site_df,
            _filter_by_overlap(without_site_df, raw_df, "distrikt", "left_anti"),
        ),
        _DISPLACED: _filter_by_overlap(raw_df, overrides_df, "site_id", "left_semi"),
        _WITHOUT_SITE: _filter_by_overlap(
            without_site_df, raw_df, "distrikt", "left_semi"
        ),
    }
    tasks = [
        partial(table.replace, edition, df, partitions)
        for table, df in dfs_by_table.items()
    ]
    tasks.append(
        partial(
            raw.record,
            edition,
            new_raw_df.select(SOURCE_FILE_ID, _OUTLETS.division_of_row()),
        )
    )
    run_concurrently(edition.spark, tasks)
    _write_outlet_totals(edition, partitions)


def merge_exports(output: OutputFolder, input_dir: str) -> Edition:
    """Incrementally merge the input folder into the outlets in ``output``; return their edition."""
    spark, edition = output.spark, output.begin()
    raw = RawTable(spark, input_dir, OUTLETS, edition.previous)
    inbox = Inbox(spark, input_dir, "charger_workbooks", edition.previous)
    external_merge = ExternalMerge(edition, input_dir, OUTLETS, _EXPORTS_TABLE.name)
    if edition.previous and not (
        external_merge.new_parts or inbox.has_changed() or raw.changed_file
    ):
        return edition.previous
    cells_df = inbox.take_in(edition)
    parsed_df = materialize(parse_outlet_cells(cells_df), "export-rows")
    incoming_df = _extract_valid_rows(edition, cells_df, parsed_df)
    if external_merge.new_parts:
        incoming_df = union_missing_versions(incoming_df, external_merge.new_rows())
    _rebuild_outlet_partitions(edition, raw, _upsert_exports(edition, incoming_df))
    drop_materialized(parsed_df)
    return output.publish(edition)


def charger_workbook_extracts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the charger workbooks and return the dated rows of each export's latest version.

    In the published ``charger_outlets``, these rows replace only the raw rows with the same site,
    export and month. A row without a site ID could duplicate a raw row with the same district,
    export and month; if such a raw row exists, the export row goes to ``without_site`` instead.

    Unreadable files go to ``quarantine``, invalid sheets to ``skipped`` and rows without a month,
    such as totals, to ``undated``. None of these replaces an export. Each version is decoded once,
    unchanged raw files are not re-read, and only the partitions of changed districts are
    rewritten. ``monthly_totals`` holds the per-district aggregates used by the charger metrics.
    """
    output = OutputFolder.for_job(spark, "charger_workbook_extracts", output_dir)
    return _EXPORTS_TABLE.read(merge_exports(output, input_dir)).drop(*VERSION_KEY)
