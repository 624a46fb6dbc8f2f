"""Normalized counts from the register workbooks: used-car imports, trucks and buses.

Normalization has two steps. The first transforms each file independently and is expensive, so a
merged store persists its result for every file. The second selects which files to use and runs on
every read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.combine import union_by_name
from fleetgauge.operators.sheets import FILE_KEY_COLUMNS
from fleetgauge.plans.buses import extracts as buses
from fleetgauge.plans.deliveries import catalog
from fleetgauge.plans.imports import extracts as imports
from fleetgauge.plans.trucks import extracts as trucks
from fleetgauge.sources.tables import Inputs

_SKIPPED_SHEET_FINDERS = {
    catalog.IMPORT_FOLDER: imports.skipped_import_sheets,
    catalog.TRUCK_FOLDER: trucks.skipped_truck_sheets,
    catalog.BUS_FOLDER: buses.skipped_bus_sheets,
}

# First-step transforms by output table. Each takes the cells of any set of complete files.
PER_FILE_TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "import_rows": imports.import_rows,
    "truck_rows": trucks.truck_rows,
    "bus_stock_rows": buses.stock_rows,
    "bus_registration_rows": buses.registration_rows,
    "skipped_sheets": lambda cells: union_by_name(
        *(finder(cells) for finder in _SKIPPED_SHEET_FINDERS.values())
    ),
}


class Registers:
    """Reader for an input folder's register counts. Avoids reading cells if a merged store exists."""

    def __init__(self, inputs: Inputs):
        self._store = inputs.store(catalog.CELLS)
        self._cells = None if self._store else inputs(catalog.CELLS)

    @classmethod
    def of(cls, spark: SparkSession, input_dir: str) -> "Registers":
        return cls(Inputs(spark, input_dir))

    def _per_file(self, table_name: str) -> DataFrame:
        return (
            self._store.read(table_name)
            if self._store
            else PER_FILE_TRANSFORMS[table_name](self._cells)
        )

    def _chosen_buses(
        self, table_name: str, select_files: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        selected_files = select_files(self._store.read(catalog.FILES))
        return buses.aggregate_by_sender(
            self._store.read(table_name).join(
                selected_files, list(FILE_KEY_COLUMNS), "left_semi"
            )
        )

    def import_counts(self) -> DataFrame:
        return imports.import_counts(self._per_file("import_rows"))

    def import_flow(self) -> DataFrame:
        return imports.import_flow(self._per_file("import_rows"))

    def truck_counts(self) -> DataFrame:
        return self._per_file("truck_rows").drop("folder", "file_name")

    def bus_stock(self) -> DataFrame:
        if self._store:
            return self._chosen_buses("bus_stock_rows", buses.yearly_stock_files)
        return buses.bus_stock(self._cells)

    def bus_registrations(self) -> DataFrame:
        if self._store:
            return self._chosen_buses(
                "bus_registration_rows", buses.newest_registration_files
            )
        return buses.bus_registrations(self._cells)

    def skipped(self, folder: str) -> DataFrame:
        """Return the unusable sheets of a delivery folder, with the reason each was skipped."""
        if self._store:
            return self._store.read("skipped_sheets").filter(F.col("folder") == folder)
        return _SKIPPED_SHEET_FINDERS[folder](self._cells)
