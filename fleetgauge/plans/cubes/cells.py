"""Transform a raw cube into deduplicated monthly counts.

A cell is keyed by district, vehicle type, usage, fuel and month. Rows with the same key are
duplicates. Metrics include only cells with a valid month code and an unsuppressed count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.categories import collapse_to_other
from fleetgauge.functions.periods import (
    parse_month_code,
    format_period,
    is_period_code,
    month_start,
    parse_period,
)
from fleetgauge.operators.combine import decode_labels
from fleetgauge.operators.pick import quarantine_rows
from fleetgauge.operators.yearfold import (
    pack_years,
    estimate_pack_tasks,
    sum_packed,
    unpack_years,
)
from fleetgauge.plans import vocabulary as words
from fleetgauge.sources.tables import Inputs, read_table

SERIES_KEY = ("distrikt", "biltype", "brug", "driv")
CELL_KEY = (*SERIES_KEY, "tid")
# Metadata key under which a merged cube lists the month codes that have a non-null count.
COUNTED_MONTHS = "counted_months"


def slice_cube(cube: DataFrame, **codes: str | Sequence[str]) -> DataFrame:
    """Filter each dimension to the given codes, dropping its column if given a single string."""
    for dimension, selected_codes in codes.items():
        if isinstance(selected_codes, str):
            cube = cube.filter(F.col(dimension) == selected_codes).drop(dimension)
        else:
            cube = cube.filter(F.col(dimension).isin(*selected_codes))
    return cube


def scan_cube(
    spark: SparkSession, input_dir: str, name: str, **codes: str | Sequence[str]
) -> DataFrame:
    """Read a slice of a cube; the code filters are pushed down to the scan."""
    return slice_cube(read_table(spark, input_dir, name), **codes)


def filter_all_cars(cube: DataFrame) -> DataFrame:
    """Slice the cube to cars, using the total across all usages."""
    return slice_cube(cube, biltype=words.CARS, brug=words.ALL_USES)


def electric_cars(cube: DataFrame) -> DataFrame:
    """Slice the cube to electric cars, using the total across all usages."""
    return slice_cube(filter_all_cars(cube), driv=words.ELECTRIC_CODE)


def drop_fuel_total(df: DataFrame) -> DataFrame:
    """Drop the source's all-fuels total so the remaining rows sum without double counting."""
    return df.filter(F.col("driv") != words.ALL_FUELS_CODE)


def filter_from_month(cube: DataFrame, year: Column | int, month: int = 1) -> DataFrame:
    """Keep rows from the given month on. Codes sort chronologically, so the filter pushes down."""
    return cube.filter(
        F.col("tid") >= format_period(month_start(F.lit(year), F.lit(month)))
    )


def filter_dated_rows(cube: DataFrame) -> DataFrame:
    """Return rows with a valid month code, including duplicates."""
    return cube.filter(is_period_code("tid"))


def undated_rows(cube: DataFrame) -> DataFrame:
    """Return the rows to quarantine because their month code is invalid."""
    return quarantine_rows(cube, ~is_period_code("tid"), "invalid month code")


def filter_unsuppressed_rows(cube: DataFrame) -> DataFrame:
    """Return rows with a valid month code and an unsuppressed count, including duplicates."""
    return filter_dated_rows(cube).filter(F.isnotnull("indhold"))


def _filter_suppressed(cube: DataFrame, keep_suppressed: bool) -> DataFrame:
    return cube if keep_suppressed else cube.filter(F.isnotnull("indhold"))


@dataclass(frozen=True)
class CubeCalendar:
    """The months in which a cube has a count, as sorted (year, month) pairs.

    It is collected before a query is planned, so month filters are literals that let the scan skip
    files and row groups. Its size is bounded because years have four digits.
    """

    months: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, cube: DataFrame, keep_suppressed: bool = False) -> "CubeCalendar":
        month_codes = _filter_suppressed(cube, keep_suppressed).select("tid").distinct()
        return cls._gather(month_codes, *parse_month_code("tid"))

    @classmethod
    def of_counts(cls, counts: DataFrame) -> "CubeCalendar":
        """Build a calendar from the ``period`` column of ``counts``."""
        return cls._gather(
            counts.select("period").distinct(), F.year("period"), F.month("period")
        )

    @classmethod
    def _gather(
        cls, distinct_months: DataFrame, year: Column, month: Column
    ) -> "CubeCalendar":
        # With collect_set, Catalyst would drop the distinct and parse the month of every row.
        valid_months = F.collect_list(F.when(month.isNotNull(), F.array(year, month)))
        (sorted_months,) = distinct_months.agg(F.sort_array(valid_months)).first()
        return cls(tuple(map(tuple, sorted_months)))

    @property
    def year_ends(self) -> list[tuple[int, int]]:
        """The last available month of each year."""
        return list(dict(self.months).items())

    @property
    def has_code(self) -> Column:
        """A pushdown-friendly predicate for whether ``tid`` is one of the calendar's months."""
        return F.col("tid").isin(
            [f"{year:04d}M{month:02d}" for year, month in self.months]
        )

    def undated_rows(self, cube: DataFrame) -> DataFrame:
        """Like :func:`undated_rows`, but Parquet can skip row groups with only the known months."""
        return undated_rows(cube.filter(~self.has_code | F.isnull("tid")))

    @property
    def year(self) -> Column:
        """The latest month's year; null for an empty cube."""
        return F.lit(self.year_ends[-1][0] if self.year_ends else None).cast("int")

    @property
    def month(self) -> Column:
        """The latest month's number; null for an empty cube."""
        return F.lit(self.year_ends[-1][1] if self.year_ends else None).cast("int")

    @property
    def latest(self) -> Column:
        """The latest month's first day; null for an empty cube."""
        return month_start(self.year, self.month)

    def year_ends_from(self, first_year: int) -> list[Column]:
        """Return the first day of each year's last available month, from ``first_year`` on."""
        return [
            month_start(F.lit(y), F.lit(m))
            for y, m in self.year_ends
            if y >= first_year
        ]


def read_stock(spark: SparkSession, input_dir: str) -> tuple[DataFrame, CubeCalendar]:
    """Read the stock cube and its calendar. A merged cube's calendar comes from metadata alone."""
    inputs = Inputs(spark, input_dir)
    cube = inputs("stock_cube")
    merged_store = inputs.store("stock_cube")
    if not merged_store:
        return cube, CubeCalendar.of(cube)
    month_codes = merged_store.notes[COUNTED_MONTHS]
    return cube, CubeCalendar(
        tuple((int(code[:4]), int(code[5:])) for code in month_codes)
    )


def _get_series_columns(cube: DataFrame, attributes: Sequence[str]) -> list[str]:
    return [
        column
        for column in cube.columns
        if column in SERIES_KEY or column in attributes
    ]


def get_snapshot_cells(
    cube: DataFrame, months: Sequence[Column], *attributes: str
) -> DataFrame:
    """Return deduplicated cells for ``months``: series key, attributes, period and vehicles."""
    snapshot_df = cube.filter(
        F.col("tid").isin(*map(format_period, months)) & F.isnotnull("indhold")
    )
    series_cols = _get_series_columns(cube, attributes)
    cells = snapshot_df.groupBy(*series_cols, "tid").agg(
        F.max("indhold").alias("vehicles")
    )
    return cells.select(*series_cols, parse_period("tid").alias("period"), "vehicles")


def pivot_cells_by_year(
    cube: DataFrame,
    *attributes: str,
    keep_suppressed: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Pack the cells into one row per series and year; see ``operators.yearfold``."""
    df = _filter_suppressed(cube, keep_suppressed)
    series_cols = _get_series_columns(cube, attributes)
    num_tasks = estimate_pack_tasks(cube)
    return pack_years(
        df,
        series_cols,
        *parse_month_code("tid"),
        "indhold",
        tasks=num_tasks,
        together=together,
    )


def get_cube_cells(cube: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """Return all deduplicated cells with their series key, ``period`` and ``vehicles``.

    Cells are partitioned by the ``together`` columns before unpacking, which avoids a shuffle in
    later windows and aggregations on those columns. Packing removes duplicates, so a task holds
    only one row per series and year, even for the largest district.
    """
    return unpack_years(pivot_cells_by_year(cube, together=together), "vehicles")


def aggregate_counts(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``vehicles`` by ``keys`` and ``period``, aggregating districts on the map side."""
    return unpack_years(sum_packed(pivot_cells_by_year(cube, *keys), keys), "vehicles")


def aggregate_slice(
    cube: DataFrame, in_slice: Column, keys: Sequence[str]
) -> DataFrame:
    """Return :func:`aggregate_counts` for a slice, plus a null-key row per month of the other rows.

    This gives both the slice's counts and the calendar of the whole cube in a single pass.
    """
    series_cols = _get_series_columns(cube, keys)
    num_tasks = estimate_pack_tasks(cube.filter(in_slice))
    # When repartitioning, rows outside the slice keep their district to avoid skew.
    cols_to_mask = [
        col for col in series_cols if col in keys or col != "distrikt" or not num_tasks
    ]
    masked_cols = {col: F.when(in_slice, F.col(col)) for col in cols_to_mask}
    count = F.when(in_slice, F.col("indhold")).otherwise(0)
    masked_df = cube.filter(F.isnotnull("indhold")).withColumns(
        masked_cols | {"indhold": count}
    )
    packed_df = pack_years(
        masked_df, series_cols, *parse_month_code("tid"), "indhold", tasks=num_tasks
    )
    return unpack_years(sum_packed(packed_df, keys), "vehicles")


def map_fuel_group(label_col: str, keep_total: bool) -> Column:
    """Map a codebook label to its fuel group. Unlisted and null labels map to "other"."""
    known_fuels = [
        words.PETROL,
        words.DIESEL,
        words.ELECTRIC,
        *([words.ALL_FUELS] if keep_total else []),
    ]
    return F.when(F.col(label_col).contains("hybrid"), words.PLUG_IN_HYBRID).otherwise(
        collapse_to_other(label_col, known_fuels, words.OTHER_FUELS)
    )


def with_fuel_group(
    df: DataFrame, codebook: DataFrame, keep_total: bool = False
) -> DataFrame:
    """Add the ``fuel`` group of ``driv``. Drop the all-fuels total unless ``keep_total`` is set."""
    df = df if keep_total else drop_fuel_total(df)
    labelled_df = decode_labels(df, codebook, {"driv": "fuel"})
    return labelled_df.withColumn("fuel", map_fuel_group("fuel", keep_total))
