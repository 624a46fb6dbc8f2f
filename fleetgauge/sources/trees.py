"""List, read and copy files inside Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, so
those are read through PyArrow's file systems instead: local or mounted folders, HDFS, S3, GCS and
Azure. This module imports nothing from the package, so it can be pickled by value for executors.
"""

import os
import re
import shutil
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

ENTRY = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "modified_at": pa.timestamp("us")}
)


def open_filesystem(root: str) -> fs.FileSystem:
    """Return a PyArrow file system rooted at a Spark-style path or URI."""
    root = re.sub("^file:(//)?", "", root)
    if "://" not in root:
        return fs.SubTreeFileSystem(os.path.abspath(root), fs.LocalFileSystem())
    file_system, path = fs.FileSystem.from_uri(
        root.replace("s3a://", "s3://").replace(" ", "%20")
    )
    return fs.SubTreeFileSystem(path, file_system)


def list_folders(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``path``. Paths are relative to ``root``; times are UTC."""
    file_system = open_filesystem(root)
    for batch in batches:
        for folder in batch["path"].to_pylist():
            entries = file_system.get_file_info(fs.FileSelector(folder))
            columns = [
                [entry.path for entry in entries],
                [entry.type == fs.FileType.Directory for entry in entries],
                [entry.mtime_ns and entry.mtime_ns // 1000 for entry in entries],
            ]
            yield pa.record_batch(columns, schema=ENTRY)


def read_files(
    root: str, signature: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each ``path`` into ``file_bytes``, stopping at the header if it isn't ``signature``."""
    file_system = open_filesystem(root)
    for batch in batches:
        for row_index, path in enumerate(batch["path"].to_pylist()):
            with file_system.open_input_stream(path, compression=None) as stream:
                if (content := stream.read(len(signature))) == signature:
                    content += stream.read()
            yield batch.slice(row_index, 1).append_column(
                "file_bytes", pa.array([content])
            )


def copy_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each ``source`` file to its ``copy`` path. The destination folder must exist."""
    for batch in batches:
        for paths in zip(
            batch["source"].to_pylist(), batch["copy"].to_pylist(), strict=True
        ):
            (src_dir, _, src_name), (dst_dir, _, dst_name) = (
                path.rpartition("/") for path in paths
            )
            try:
                with (
                    open_filesystem(src_dir).open_input_stream(
                        src_name, compression=None
                    ) as src,
                    open_filesystem(dst_dir).open_output_stream(
                        dst_name, compression=None
                    ) as dst,
                ):
                    shutil.copyfileobj(src, dst)
            except (OSError, pa.ArrowException) as error:
                raise OSError(
                    f"cannot read {paths[0]}, whose name hides it from Spark"
                ) from error
        yield batch
