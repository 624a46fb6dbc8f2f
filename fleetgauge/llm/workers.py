"""Run a model on the executors, one Arrow batch at a time."""

import io
import weakref
import zipfile
from collections.abc import Callable, Sequence
from importlib import resources
from threading import Lock
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.sources import folders

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: an operator's intermediate arrays are many times larger than its input.
BATCH_BYTES = "2m"

_PACKAGE = __name__.partition(".")[0]
_shipped, _shipping = weakref.WeakSet(), Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    pending = [(_PACKAGE, resources.files(_PACKAGE))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _shipping:
        if spark.sparkContext not in _shipped:
            path = (
                f"{folders.create_scratch_folder(spark, 'code')}/{_PACKAGE}-workers.zip"
            )
            folders.write_bytes_atomic(spark, path, _zip_package())
            spark.sparkContext.addPyFile(quote(path, safe=":/@"))
            _shipped.add(spark.sparkContext)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model)


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns of ``schema`` to ``df``, replacing existing columns of the same name.

    ``batch_fn`` maps a batch of ``input_col`` values to one sequence per output column. Only
    ``input_col`` leaves the JVM, and no shuffle is required.
    """
    broadcast_fn = share(df.sparkSession, batch_fn)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def process_batch(values: pa.Array) -> pa.Array:
        columns = [
            column if isinstance(column, pa.Array) else pa.array(column, field.type)
            for column, field in zip(broadcast_fn.value(values), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    result = process_batch(input_col)
    return df.withColumns({name: result[name] for name in result_type.names})


class WordCache(dict):
    """Memoizes a model's ``method`` for short words, clearing the cache when it is full.

    The model is weakly referenced, so it and its cache are freed as soon as a worker releases it.
    """

    LONGEST_WORD = 48

    def __init__(self, method: Callable[[str], Any], capacity: int = 2_000_000):
        super().__init__()
        self.method = weakref.WeakMethod(method)
        self.capacity = capacity

    def __missing__(self, word: str) -> Any:
        result = self.method()(word)
        if len(word) <= self.LONGEST_WORD:
            if len(self) >= self.capacity:
                self.clear()
            self[word] = result
        return result
