"""Stream files from a landing folder and publish micro-batches to an output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.sources.editions import Edition, OutputFolder
from fleetgauge.sources.tables import SCHEMAS

# Store the checkpoint (offsets and state) next to the editions so they are kept or moved together.
PROGRESS_FOLDER = "progress"

# State never expires and would outgrow the executor heap, so RocksDB keeps it on disk, and each
# batch uploads only its changelog. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the schema of ``table``.

    ``batch_bytes`` splits a backlog into batches of approximately that size.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_dir)


def publish_batches(
    stream_df: DataFrame,
    output_dir: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, Edition], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` to write one edition per micro-batch.

    The query polls for new files every ``interval`` (such as ``"10 minutes"``). Without an
    interval it processes the available files and stops; a restart resumes from the checkpoint.
    """
    last_edition: Edition | None = None

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_edition
        output = OutputFolder(batch_df.sparkSession, output_dir)
        # Only the first batch of each run has to list the output folder.
        edition = output.draft(
            batch_id, last_edition or next(output.editions(before=batch_id), None)
        )
        write_batch(batch_df, edition)
        last_edition = output.seal(edition)

    conf = stream_df.sparkSession.conf
    for name, value in STATE_SETTINGS.items():
        conf.set(name, conf.get(name, None) or value)
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{output_dir}/{PROGRESS_FOLDER}"
    )
