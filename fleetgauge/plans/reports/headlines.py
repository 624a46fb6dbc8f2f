"""The national numbers that the vehicle reports quote in their text.

Records, rankings and shares cannot be added up from those of the districts. So the inputs are first
pooled into a single district that is the whole country, and the district jobs are run on that.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.periods import format_period, month_start
from fleetgauge.parallel import run_concurrently
from fleetgauge.plans.buses.figures import bus_stock_headlines, new_bus_headlines
from fleetgauge.plans.cubes.cells import aggregate_counts
from fleetgauge.plans.cubes.totals import read_national_cube
from fleetgauge.plans.deliveries.registers import Registers
from fleetgauge.plans.imports.figures import import_growth, import_headlines
from fleetgauge.plans.registrations.mix import registration_headlines
from fleetgauge.plans.registrations.sales import best_sales_year
from fleetgauge.plans.registrations.shares import (
    record_electric_month,
    van_usage_shares,
)
from fleetgauge.plans.reports.layout import sum_over_senders, union_figures
from fleetgauge.plans.stock import changes
from fleetgauge.plans.stock.snapshots import stock_growth_since_base, van_stock_shares
from fleetgauge.plans.trucks import figures as trucks
from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.tables import Inputs, read_table, table_path

# The district number and area code that stand for the whole country.
COUNTRY, COUNTRY_CODE = 0, "000"

CUBE_JOBS = (
    registration_headlines,
    record_electric_month,
    stock_growth_since_base,
    van_stock_shares,
    changes.fastest_growth_year,
    changes.months_below_prior_year,
    changes.stock_change_records,
)

# Each figure's quoted columns, with the column that dates the number, if any.
_ELECTRIC_MEASURES = dict.fromkeys(["total", "electric", "electric_share"])
_ELECTRIC_STOCK_MEASURES = dict.fromkeys(_ELECTRIC_MEASURES, "as_of")
HEADLINE_MEASURES: dict[str, Mapping[str, str | None]] = {
    "registration_headlines": {**_ELECTRIC_MEASURES, "fossil_share": None},
    "record_electric_month": {"share": "period"},
    "stock_growth_since_base": dict.fromkeys(
        ["base_vehicles", "latest_vehicles", "growth_pct", "electric_share"]
    ),
    "fastest_growth_year": dict.fromkeys(["fastest_year", "fastest_change"]),
    "months_below_prior_year": dict.fromkeys(["months_compared", "months_below"]),
    "stock_change_records": {
        "lowest_change": "lowest_period",
        "highest_change": "highest_period",
    },
    "peak_sales_year": dict.fromkeys(["peak_year", "peak_total", "last_year_total"]),
    "used_imports": _ELECTRIC_MEASURES,
    "used_import_growth": dict.fromkeys(["total", "growth_pct"], "period"),
    "van_usage_shares": dict.fromkeys(
        [
            "business",
            "business_share",
            "household_electric_share",
            "business_electric_share",
        ],
        "period",
    ),
    "van_stock_shares": dict.fromkeys(
        ["usage_share", "electric_share", "fossil_share"], "period"
    ),
    "trucks": {
        **dict.fromkeys(
            ["stock", "electric", "electric_share", "light_share"], "as_of"
        ),
        **dict.fromkeys(
            ["electric_change", "new_total", "new_electric", "new_electric_last_year"]
        ),
    },
    "new_trucks": _ELECTRIC_MEASURES,
    "truck_stock": {**_ELECTRIC_STOCK_MEASURES, "share_of_electric": "as_of"},
    "new_buses": _ELECTRIC_MEASURES,
    "bus_stock": _ELECTRIC_STOCK_MEASURES,
}

FACT_SCHEMA = (
    "biltype string, brug string, segment string, fuel string, scope string, measure string, "
    "period date, value double"
)


def aggregate_to_national(cube: DataFrame) -> DataFrame:
    """A cube of the same shape with one district, the sum of all."""
    codes = ["biltype", "brug", "driv"]
    return aggregate_counts(cube, codes).select(
        F.lit(COUNTRY).cast("bigint").alias("distrikt"),
        F.lit(COUNTRY_CODE).alias("omraade"),
        *codes,
        format_period("period").alias("tid"),
        F.col("vehicles").alias("indhold"),
        F.lit(None).cast("timestamp_ntz").alias("hentet"),
    )


def _stage_national_inputs(
    edition: Edition, input_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    """Store the pooled inputs, and return what computes each figure from them."""
    spark = edition.spark
    country_dir = f"{edition.path}/country"
    read = Inputs(spark, input_dir)
    stock, registrations = (
        read_national_cube(read, n) for n in ("stock_cube", "registration_cube")
    )
    codebook = read("codebook")
    registers = Registers(read)
    stored = edition.write_all(
        {
            table_path("country", "stock_cube"): aggregate_to_national(stock),
            table_path("country", "registration_cube"): aggregate_to_national(
                registrations
            ),
            table_path("country", "codebook"): codebook,
            "country/imports": sum_over_senders(registers.import_flow()),
            "country/trucks": sum_over_senders(registers.truck_counts()),
            "country/new_buses": sum_over_senders(registers.bus_registrations()),
            "country/buses": sum_over_senders(registers.bus_stock()),
        }
    )

    def sent(name: str) -> DataFrame:
        return stored[f"country/{name}"].withColumn("sender_id", F.lit(COUNTRY))

    new_cars = read_table(spark, country_dir, "registration_cube")
    return {
        **{job.__name__: partial(job, spark, country_dir) for job in CUBE_JOBS},
        "peak_sales_year": partial(best_sales_year, new_cars, sent("imports")),
        "used_imports": partial(import_headlines, sent("imports")),
        "used_import_growth": partial(import_growth, sent("imports")),
        "van_usage_shares": lambda: van_usage_shares(spark, country_dir).withColumn(
            "period", month_start("aar", F.lit(1))
        ),
        "trucks": partial(trucks.truck_key_figures, sent("trucks")),
        "new_trucks": partial(trucks.new_truck_headlines, sent("trucks")),
        "truck_stock": partial(trucks.truck_stock_headlines, sent("trucks")),
        "new_buses": partial(new_bus_headlines, sent("new_buses")),
        "bus_stock": partial(bus_stock_headlines, sent("buses")),
    }


def _unpivot_to_facts(
    figure: DataFrame, measures: Mapping[str, str | None]
) -> DataFrame:
    facts = (
        F.struct(
            F.lit(measure).alias("measure"),
            (F.col(dated_by) if dated_by else F.lit(None).cast("date")).alias("period"),
            F.col(measure).cast("double").alias("value"),
        )
        for measure, dated_by in measures.items()
    )
    return figure.select(*figure.drop("period").columns, F.inline(F.array(*facts)))


def national_headlines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the country's headline numbers on cars, vans, trucks and buses, one per row."""
    with OutputFolder.for_job(
        spark, "national_headlines", output_dir
    ).new_edition() as edition:
        figures = _stage_national_inputs(edition, input_dir)

        def facts(name: str) -> DataFrame:
            return _unpivot_to_facts(
                edition.write(name, figures[name]()), HEADLINE_MEASURES[name]
            )

        found = run_concurrently(
            spark, [partial(facts, name) for name in HEADLINE_MEASURES]
        )
    return union_figures(dict(zip(HEADLINE_MEASURES, found, strict=True)), FACT_SCHEMA)
