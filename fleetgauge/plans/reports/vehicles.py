"""The national car and van reports.

Each report first aggregates its large inputs to national monthly counts and stages them in the
edition. The figures are then computed from these small tables, so no input is aggregated twice. A
cube is not scanned at all if its national totals are persisted between runs.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.aggregates import known_sum
from fleetgauge.operators.shares import YEAR_BUCKET
from fleetgauge.operators.targets import actual_vs_forecast
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans import vocabulary as words
from fleetgauge.plans.cubes.cells import (
    CubeCalendar,
    aggregate_slice,
    slice_cube,
    with_fuel_group,
)
from fleetgauge.plans.cubes.totals import read_stored_rejects, read_national_cube
from fleetgauge.plans.deliveries.catalog import IMPORT_FOLDER, TRUCK_FOLDER
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.imports.figures import compute_import_mix
from fleetgauge.plans.registrations.mix import compute_fuel_mix
from fleetgauge.plans.registrations.sales import compute_total_sales_mix
from fleetgauge.plans.reports.layout import (
    Figures,
    sum_over_senders,
    publish_figures,
    union_figures,
)
from fleetgauge.plans.reports.summaries import (
    PROJECTED_STOCK,
    build_projection_summary,
    summaries,
)
from fleetgauge.plans.stock.changes import change_since_december, seasonal_additions
from fleetgauge.plans.stock.forecasts import PROJECTED_TYPES
from fleetgauge.plans.stock.snapshots import year_end_mix
from fleetgauge.plans.trucks.figures import new_electric_light_trucks
from fleetgauge.sources.editions import Edition
from fleetgauge.sources.tables import Inputs

FIGURE_SCHEMA = (
    "kind string, period date, fuel string, label string, vehicles double, share double, "
    "net_change bigint, gap double"
)


@dataclass(frozen=True)
class _AggregatedCube:
    """Staged national counts for a cube slice, with the full cube's calendar and rejected rows."""

    counts: DataFrame
    calendar: CubeCalendar
    rejected: DataFrame


@dataclass(frozen=True)
class _NationalFleet:
    """The inputs for one vehicle type's figures, and the edition the figures are written to."""

    edition: Edition
    stock: _AggregatedCube
    registrations: _AggregatedCube
    tables: Mapping[str, DataFrame]
    codebook: DataFrame

    def registration_mix(self, keys: Sequence[str]) -> DataFrame:
        latest = self.registrations.calendar.latest
        return compute_fuel_mix(self.registrations.counts, self.codebook, keys, latest)

    def stock_figures(self, year_end_keys: Sequence[str]) -> dict[str, DataFrame]:
        stock = self.stock.counts
        calendar = self.stock.calendar
        all_uses = slice_cube(stock, brug=words.ALL_USES)
        return {
            "year_end_stock": year_end_mix(
                stock, self.codebook, year_end_keys, calendar
            ),
            "stock_vs_forecast": actual_vs_forecast(
                all_uses.filter(words.is_electric_code()),
                self.tables[PROJECTED_STOCK],
                keys=[],
                value="vehicles",
                latest_period=calendar.latest,
                december_day=1,
            ).withColumn("is_latest", F.col("period") == calendar.latest),
            "stock_ytd_change": change_since_december(
                all_uses, self.codebook, [], calendar
            ),
            "seasonal_profile": seasonal_additions(
                all_uses, self.codebook, [], calendar
            ),
        }

    def write(self, figures: Figures) -> Figures:
        """Write the figures and the cubes' rejected rows, and return the stored figures."""
        rejected = {
            "quarantined_stock": self.stock.rejected,
            "quarantined_registrations": self.registrations.rejected,
        }
        stored = self.edition.write_all({**figures, **rejected})
        return {name: stored[name] for name in figures}


def _stage_national_fleet(
    edition: Edition,
    read: Inputs,
    vehicle_type: str,
    usages: Sequence[str],
    **extra_tables: DataFrame,
) -> _NationalFleet:
    """Write the national counts of both cubes and ``extra_tables`` concurrently."""
    in_slice = (F.col("biltype") == vehicle_type) & F.col("brug").isin(*usages)

    def stage_cube(cube_name: str, table_name: str) -> _AggregatedCube:
        cube = read_national_cube(read, cube_name)
        rejected = read_stored_rejects(read, cube_name)
        counts = edition.write(
            table_name, aggregate_slice(cube, in_slice, ["brug", "driv"])
        )
        calendar = CubeCalendar.of_counts(counts)
        if rejected is None:
            rejected = calendar.undated_rows(cube)
        return _AggregatedCube(counts.filter(F.isnotnull("brug")), calendar, rejected)

    def stage_summaries() -> dict[str, DataFrame]:
        forecast = build_projection_summary(
            edition, read, PROJECTED_TYPES[vehicle_type]
        )
        return edition.write_all(extra_tables | forecast)

    stock, registrations, tables, codebook = run_concurrently(
        edition.spark,
        [
            partial(stage_cube, "stock_cube", "monthly_stock"),
            partial(stage_cube, "registration_cube", "monthly_registrations"),
            stage_summaries,
            partial(read, "codebook"),
        ],
    )
    return _NationalFleet(edition, stock, registrations, tables, codebook)


def car_figures(edition: Edition, read: Inputs) -> Figures:
    def summarize_imports() -> Figures:
        registers = Registers(read)
        return {
            "used_imports": sum_over_senders(registers.import_flow()),
            "skipped_imports": registers.skipped(IMPORT_FOLDER),
        }

    workbook_tables = summaries(edition, IMPORT_FOLDER, summarize_imports)
    cars = _stage_national_fleet(
        edition, read, words.CARS, [words.ALL_USES], **workbook_tables
    )
    new_cars = with_fuel_group(cars.registrations.counts, cars.codebook)
    return cars.write(
        {
            "registration_mix": cars.registration_mix([]),
            "used_import_mix": compute_import_mix(cars.tables["used_imports"], []),
            "car_total_sales_mix": compute_total_sales_mix(
                new_cars, cars.tables["used_imports"]
            ),
            **cars.stock_figures([]),
        }
    )


def _build_van_figures(vans: _NationalFleet) -> dict[str, DataFrame]:
    in_report_period = F.year("period") >= words.FIRST_REPORT_YEAR
    new_vans = vans.registration_mix(["brug"]).filter(in_report_period)
    return {"registration_mix": new_vans, **vans.stock_figures(["brug"])}


def van_cube_figures(edition: Edition, read: Inputs) -> Figures:
    """Build and write the van figures that do not depend on workbooks."""
    vans = _stage_national_fleet(edition, read, words.VANS, words.USAGES)
    return vans.write(_build_van_figures(vans))


def van_figures(edition: Edition, read: Inputs) -> Figures:
    def summarize_light_trucks() -> Figures:
        return {
            "yearly_light_trucks": new_electric_light_trucks(
                Registers(read).truck_counts()
            )
        }

    workbook_tables = summaries(edition, TRUCK_FOLDER, summarize_light_trucks)
    vans = _stage_national_fleet(
        edition, read, words.VANS, words.USAGES, **workbook_tables
    )
    calendar = vans.registrations.calendar
    ytd_light_trucks = vans.tables["yearly_light_trucks"].agg(
        F.lit(YEAR_BUCKET).alias("kind"),
        F.trunc(calendar.latest, "year").alias("period"),
        F.lit(words.ELECTRIC).alias("fuel"),
        known_sum("vehicles", F.col("aar") == calendar.year).alias("vehicles"),
    )
    return vans.write(_build_van_figures(vans) | {"light_trucks": ytd_light_trucks})


def car_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the car report: new cars, used imports, stock, forecast and seasonal changes."""
    return union_figures(
        publish_figures(spark, input_dir, output_dir, car_figures), FIGURE_SCHEMA
    )


def van_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the van report: new vans and stock by usage, forecast, changes and light trucks.

    An electric van's battery can make it heavy enough to be registered as a light truck, so the
    current year's electric light trucks are reported alongside the vans.
    """
    figures = publish_figures(spark, input_dir, output_dir, van_figures)
    return union_figures(figures, f"brug string, {FIGURE_SCHEMA}")
