"""Helpers for Hadoop-compatible file systems and the cluster's shared working folder."""

import re
import tempfile
import uuid
from itertools import accumulate
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each materialized DataFrame to its scratch folder.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_hadoop_class(spark: SparkSession, name: str):
    """Look up a Hadoop class by its full name, avoiding a JVM round trip per package level."""
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def literal_pattern(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths that match a glob pattern, including hidden ones."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Check if the input files of ``df`` total more than ``max_bytes``, without opening them."""
    files = (_resolve_path(df.sparkSession, unquote(path)) for path in df.inputFiles())
    sizes = (fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in files)
    return any(total_bytes > max_bytes for total_bytes in accumulate(sizes))


def path_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return a cheap, best-effort fingerprint of the files at ``path`` for cache invalidation."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    mtime = fs.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified at {mtime}"


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path, e.g. 2 for ``s3a://bucket/a/b``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path).decode()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomic(spark, path, text.encode())


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured working folder, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


def new_working_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    path = new_working_path(spark, prefix)
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch folder as Parquet and read it back.

    Unlike :func:`checkpoint_to_shared_folder`, this gives Spark size statistics and column pruning.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, prefix)
    df.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialize`. They must not be read again."""
    for df in dfs:
        fs, hadoop_path = _resolve_path(df.sparkSession, _materialized_paths.pop(df))
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)
