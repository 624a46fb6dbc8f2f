"""Build small DataFrames and input directories from in-memory rows."""

import os
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources.tables import SCHEMAS

CARS, VANS = "4000101002", "4000102000"
TOTAL = "20200"
PETROL = "20201"
DIESEL = "20202"
ELECTRIC = "20225"

CODEBOOK = [
    ("omraade", "001", "Østby"),
    ("omraade", "002", 'Vest; "by"'),
    ("omraade", "20225", "A place that shares a fuel's code"),
    ("biltype", CARS, "Personbiler i alt"),
    ("brug", "1000", "I alt"),
    ("brug", "1100", "I husholdninger"),
    ("driv", TOTAL, "Drivmidler i alt"),
    ("driv", PETROL, "Benzin"),
    ("driv", DIESEL, "Diesel"),
    ("driv", ELECTRIC, "El"),
    ("driv", "20241", "Ladehybrid, benzin"),
    ("driv", "20242", "Ladehybrid, diesel"),
    ("driv", "20254", "Hybridforsøg"),
]


def cube_row(
    tid: str,
    count: int | None,
    driv: str = ELECTRIC,
    distrikt: int = 1,
    fetched: datetime = datetime(2025, 1, 1),
) -> tuple:
    """Build a cube row for cars across all usage types in municipality 001."""
    return distrikt, "001", CARS, "1000", driv, tid, count, fetched


def sheet(
    folder: str,
    file_name: str,
    rows: dict[int, Sequence],
    sender: int = 1,
    name="Rapport",
):
    """Build ``sheet_cells`` rows from a mapping of row number to cell values, skipping ``None``."""
    return [
        (sender, folder, file_name, name, row_no, col_no, text)
        for row_no, texts in rows.items()
        for col_no, text in enumerate(texts, start=1)
        if text is not None
    ]


def make_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession,
    func: Callable[[str], Column],
    values: Sequence,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and collect the results."""
    input_df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return [result for (result,) in input_df.select(func("value")).collect()]


def write_file(path: Path, table_name: str, rows: Sequence[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), path)


def make_unreadable(*paths: Path) -> None:
    """Zero-fill files, preserving size and timestamps so that only jobs that read them fail."""
    assert paths
    for path in paths:
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to ``folder``. Omitted tables are empty, except the default codebook."""
    tables.setdefault("codebook", CODEBOOK)
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
