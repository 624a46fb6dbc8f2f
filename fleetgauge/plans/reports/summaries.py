"""National summary tables, aggregated once per source version and reused across editions.

A report is rebuilt whenever any of its sources changes. The cubes change monthly, but the
projection changes only once a year, and a delivery folder only when new workbooks arrive.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.plans.projections.figures import get_projected_electric_stock
from fleetgauge.sources.editions import Edition
from fleetgauge.sources.tables import Inputs

PROJECTIONS = "projections"
PROJECTED_STOCK = "projected_stock"

# Keys in an edition's notes, recording each source's version and the names of its derived tables.
SOURCES, _SUMMARIES = "sources", "summaries"


def summaries(
    edition: Edition, source: str, compute: Callable[[], Mapping[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Return the tables that ``compute`` derives solely from ``source``, for ``edition`` to store.

    If the previous edition was built from the same source version, its tables are reused and
    ``compute`` is not called. An edition with no recorded versions always recomputes them.
    """
    prev_notes = edition.previous.notes if edition.previous else {}
    version, prev_version = (
        n.get(SOURCES, {}).get(source) for n in (edition.notes, prev_notes)
    )
    if version and version == prev_version and source in prev_notes.get(_SUMMARIES, {}):
        tables = {
            name: edition.previous.read(name) for name in prev_notes[_SUMMARIES][source]
        }
    else:
        tables = dict(compute())
    edition.notes.setdefault(_SUMMARIES, {})[source] = list(tables)
    return tables


def build_projection_summary(
    edition: Edition, read: Inputs, vehicle_type: str
) -> dict[str, DataFrame]:
    """Return the national projected electric ``vehicles`` of one type per year (``aar``)."""

    def compute() -> dict[str, DataFrame]:
        by_year = get_projected_electric_stock(read(PROJECTIONS), vehicle_type).groupBy(
            "aar"
        )
        return {PROJECTED_STOCK: by_year.agg(F.sum("vehicles").alias("vehicles"))}

    return summaries(edition, PROJECTIONS, compute)
