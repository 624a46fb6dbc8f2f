"""Exact near-duplicate search among embeddings by PCA-ordered, tiled comparison.

The distinct vectors of each label are ordered along the first principal axis and partitioned into
tiles. Each tile is compared with itself and with the tiles whose bounding boxes on the leading axes
are close enough. For cross-tile comparisons, tiles are written once to the shared folder and only
their keys are shuffled: a task keeps one tile in memory and streams a subset of its partner tiles.
Tasks emit edge counts and a spanning forest, never the full list of pairs.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.components import label_components, merge_roots
from fleetgauge.llm.cosine_tiles import TOLERANCE, Tile, find_similar_pairs
from fleetgauge.llm.tables import lookup, materialize_with_row_ids
from fleetgauge.llm.workers import with_batch_columns, prepare_workers, share
from fleetgauge.sources.folders import (
    drop_materialized,
    create_scratch_folder,
    materialize,
)
from fleetgauge.sources.trees import open_filesystem

# Number of histogram bins per label along the first axis, which ranges from -1 to 1.
BINS = 1024
# Only this many dimensions are rotated, capping the axes matrix at 8 MB. All are still compared.
MAX_AXES = 1024
# Approximate size limit for a tile, so tiles of high-dimensional vectors have fewer rows.
TILE_BYTES = 16 << 20
BOX_AXES = 4
PARTNERS_PER_TASK = 8

_LINKS = "node long, links long, other long"


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of each group of equal-length vectors."""
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, vectors.take(rows).flatten().to_numpy().reshape(-1, length)


def principal_axes(points: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix.

    The eigenvectors are the columns of the result, in descending order of eigenvalue.
    """
    median_length = points.agg(F.percentile_approx(F.size("vector"), 0.5)).first()[0]
    n_axes = min(median_length or 1, MAX_AXES)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_axes, n_axes))
        identity = np.eye(n_axes)
        for batch in batches:
            for _, matrix in _group_by_length(batch["vector"]):
                unit_vectors = Tile(matrix, identity).rotated[:, :n_axes]
                total += unit_vectors.T @ unit_vectors
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    prepare_workers(points.sparkSession)
    moments = points.select("vector").mapInArrow(
        sum_moments, "cell long, moment double"
    )
    moments = moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    matrix = np.zeros(n_axes * n_axes)
    matrix[moments["cell"].to_numpy()] = moments["moment"].to_numpy()
    return np.linalg.eigh(matrix.reshape(n_axes, n_axes)).eigenvectors[:, ::-1].copy()


def _leading_coordinates(axes: np.ndarray, vectors: pa.Array) -> list[np.ndarray]:
    coordinates = np.zeros((BOX_AXES, len(vectors)))
    for rows, matrix in _group_by_length(vectors):
        leading = Tile(matrix, axes).rotated[:, : axes.shape[1]]
        coordinates[: axes.shape[1], rows] = leading.T
    return list(coordinates)


def _assign_tiles(
    points: DataFrame, axes: np.ndarray, distance: float, tile_rows: int
) -> DataFrame:
    """Add each point's coordinates ``x0``, ``x1``..., ``tile`` and the ``last`` tile in range."""
    schema = ", ".join(f"x{axis} double" for axis in range(BOX_AXES))
    project = partial(_leading_coordinates, axes[:, :BOX_AXES])
    projected = with_batch_columns(
        points.drop("digest"), F.col("vector"), project, schema
    )
    binned = materialize(
        projected.withColumn("bin", F.floor(F.col("x0") * BINS / 2)), "binned-vectors"
    )
    bin_window = Window.partitionBy("block").orderBy("bin")

    def running_count(offset: int) -> Column:
        frame = bin_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum("count").over(frame), F.lit(0))

    ranks = {
        "before": running_count(-1),
        "in_reach": running_count(math.ceil(distance * BINS / 2)),
    }
    bins = materialize(
        binned.groupBy("block", "bin").count().withColumns(ranks), "vector-bins"
    )
    # Use a hash instead of sorting within a bin. This also splits bins larger than a tile.
    rank = F.col("before") + F.pmod(F.xxhash64("node"), "count")
    tile_size = F.least(F.lit(tile_rows), F.ceil(TILE_BYTES / 8 / F.size("vector")))
    tile_cols = {
        "tile": F.floor(rank / tile_size),
        "last": F.floor((F.col("in_reach") - 1) / tile_size),
    }
    return lookup(binned, bins, ["block", "bin"], "node", "inner").withColumns(
        tile_cols
    )


def _tile_key(tile: str) -> Column:
    return F.sha1(F.concat_ws(":", tile, "block"))


def _candidate_tile_pairs(tiled: DataFrame, distance: float) -> DataFrame:
    """Return the tile pairs (``name``, ``partner``) with bounding boxes within ``distance``."""
    low, high = (
        F.array(*(agg_fn(f"x{n}") for n in range(BOX_AXES)))
        for agg_fn in (F.min, F.max)
    )
    boxes = tiled.groupBy("block", "tile")
    boxes = boxes.agg(low.alias("low"), high.alias("high"), F.max("last").alias("last"))
    boxes = materialize(boxes, "tile-boxes")
    other_tile = F.explode(F.sequence(F.col("tile") + 1, "last")).alias("other")
    other_boxes = boxes.selectExpr(
        "block", "tile AS other", "low AS other_low", "high AS other_high"
    )
    gaps = (
        F.expr(f"greatest(other_low[{n}] - high[{n}], low[{n}] - other_high[{n}], 0)")
        for n in range(BOX_AXES)
    )
    pairs = (
        boxes.filter("last > tile")
        .select("*", other_tile)
        .join(other_boxes, ["block", "other"])
    )
    return pairs.filter(sum(gap**2 for gap in gaps) <= distance**2).select(
        _tile_key("tile").alias("name"),
        _tile_key("other").alias("partner"),
        F.floor(F.col("other") / PARTNERS_PER_TASK).alias("turn"),
    )


class _Points:
    """The node ids, duplicate counts and rotated vectors of one tile."""

    def __init__(self, rows: pa.Table, axes: np.ndarray):
        self.nodes = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        ((_, matrix),) = _group_by_length(rows["vector"].combine_chunks())
        self.tile = Tile(matrix, axes)

    def links_to(self, other: "_Points", threshold: float) -> pa.Table:
        """Return the degree (``links``) and local root of each point matched between the tiles."""
        nodes = np.append(self.nodes, other.nodes)
        copies = np.append(self.copies, other.copies)
        degrees = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for a, b in find_similar_pairs(self.tile, other.tile, threshold):
            a, b = (a[a < b], b[a < b]) if other is self else (a, b + len(self.nodes))
            np.add.at(degrees, a, copies[b])
            np.add.at(degrees, b, copies[a])
            roots = merge_roots(roots, a, b)
        return pa.table(
            {"node": nodes, "links": degrees, "other": nodes[roots]}
        ).filter(degrees > 0)


def _find_similarity_edges(
    points: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    spark = points.sparkSession
    axes = principal_axes(points)
    distance = math.sqrt(2 - 2 * (threshold - TOLERANCE))
    tiled = _assign_tiles(points, axes, distance, tile_rows)
    shared_axes = share(spark, axes)
    rows = tiled.select(_tile_key("tile").alias("name"), "node", "copies", "vector")

    def compare_within_tile(tile: pa.Table) -> pa.Table:
        tile_points = _Points(tile, shared_axes.value)
        return tile_points.links_to(tile_points, threshold)

    intra_tile_edges = rows.groupBy("name").applyInArrow(compare_within_tile, _LINKS)
    pairs = materialize(_candidate_tile_pairs(tiled, distance), "tile-pairs")
    tasks = pairs.groupBy("name", "turn").agg(
        F.collect_list("partner").alias("partners")
    )
    if not (n_tasks := tasks.count()):
        return intra_tile_edges

    folder = f"{create_scratch_folder(spark, 'vector-tiles')}/tiles"
    paired_tiles = pairs.select(
        F.explode(F.array("name", "partner")).alias("name")
    ).distinct()
    rows.repartition("name").join(paired_tiles, "name").write.partitionBy(
        "name"
    ).parquet(folder)

    def load_tile(name: str) -> _Points:
        tile = pq.read_table(
            f"name={name}", filesystem=open_filesystem(folder), use_threads=False
        )
        return _Points(tile, shared_axes.value)

    def compare_across_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task in (task for batch in batches for task in batch.to_pylist()):
            tile_points = load_tile(task["name"])
            for partner in task["partners"]:
                yield from tile_points.links_to(
                    load_tile(partner), threshold
                ).to_batches()

    return intra_tile_edges.union(
        tasks.repartition(n_tasks).mapInArrow(compare_across_tiles, _LINKS)
    )


def dedupe_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    tile_rows: int = 32_768,
) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least ``threshold``.

    Each output row has its id, ``n_links`` (the number of other rows it matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own). The
    threshold is inclusive. If ``label_col`` is None, all vectors are compared.

    A row matches nothing if its label is null or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors may have any length, but different lengths never match.
    Duplicate rows are preserved and match each other. A row with a null id can match but is never
    kept. Other columns are ignored, and empty input gives empty output.

    ``tile_rows`` affects performance only. A vector is shuffled at most three times, however many
    rows share its label. When a label spans several tiles, PyArrow reads them from the shared
    folder.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    vector, label = F.col("vector"), F.col("label")
    rows = vectors.select(
        F.col(id_col).alias("id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
    )
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    block_key = F.concat_ws(":", F.size(vector), label.cast("string"))
    digest = F.unhex(F.sha2(F.concat(block_key, vector.cast("string")), 256))

    # Collapse exact duplicates into a single point with a count.
    grouped = rows.filter(is_valid).groupBy(
        block_key.alias("block"), digest.alias("digest"), "vector"
    )
    points = materialize_with_row_ids(
        grouped.agg(F.count("*").alias("copies")), "distinct-vectors", "node"
    )
    edges = materialize(
        _find_similarity_edges(points, threshold, tile_rows), "vector-links"
    )

    degrees = points.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    degrees = materialize(
        degrees.select("digest", "node", n_links.alias("n_links")), "vector-degrees"
    )
    drop_materialized(points)
    members = materialize_with_row_ids(
        rows.select("id", F.when(is_valid, digest).alias("digest")), "vector-rows"
    )
    members = materialize(
        lookup(members, degrees, ["digest"], "row").drop("digest"), "vector-members"
    )
    return label_components(members, edges.filter("node != other")).select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
