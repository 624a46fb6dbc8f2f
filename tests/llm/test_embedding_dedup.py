import math

import duckdb
import numpy as np
import pytest

from fleetgauge.llm import embedding_dedup, queries, sql
from fleetgauge.llm.cosine_tiles import Tile, find_similar_pairs
from fleetgauge.llm.embedding_dedup import dedupe_embeddings, principal_axes
from tests.llm.corpus import (
    count_rows,
    collect_sorted,
    reference_connected_components,
    without_broadcasts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(n, dimensions):
    """Generate clustered vectors in which many pairs have a cosine similarity near 0.98."""
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(n // 8, dimensions)) / np.sqrt(
        1 + np.arange(dimensions)
    )
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    noise = rng.normal(size=(n, dimensions)) * 0.14 / math.sqrt(dimensions)
    return centroids[rng.integers(0, len(centroids), n)] + noise


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize(
    ("width", "threshold"), [(40, 0.98), (40, 0.1), (64, 0.98), (5, 0.98)]
)
def test_early_termination_finds_all_similar_pairs(width, threshold):
    vectors = make_clustered_vectors(1200, 40)
    tile = Tile(
        vectors, np.linalg.qr(np.random.default_rng(1).normal(size=(width, width))).Q
    )
    actual = np.hstack(
        [np.vstack(pairs) for pairs in find_similar_pairs(tile, tile, threshold)]
    )
    assert np.array_equal(
        actual, np.nonzero(cosine_similarity_matrix(vectors) >= threshold)
    )


def test_principal_axes_are_ordered_by_eigenvalue(spark):
    vectors = [[0.0, 0.0, 5.0]] * 3 + [[1.0, 0.0, 0.0]] * 2 + [[0.0, -9.0, 0.0]]
    axes = principal_axes(
        spark.createDataFrame([(v,) for v in vectors], "vector array<double>")
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [2, 0, 1]


@pytest.mark.parametrize(("tile_rows", "label_col"), [(16, "label"), (4096, None)])
def test_tiled_dedup_matches_brute_force(spark, tile_rows, label_col):
    vectors = make_clustered_vectors(400, 24)
    vectors = np.vstack([vectors, vectors[:40], np.tile(vectors[0], (200, 1))])
    labels = np.arange(len(vectors)) % 5 // 4
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        (labels[:, None] == labels) | (label_col is None)
    )
    components = reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    with without_broadcasts(spark):
        df = spark.createDataFrame(rows, SCHEMA)
        actual = collect_sorted(
            dedupe_embeddings(df, label_col=label_col, tile_rows=tile_rows)
        )
    assert [tuple(row) for row in actual] == [
        (n, adjacency[n].sum() - 1, root_id, n == root_id)
        for n, root_id in components.items()
    ]


def test_higher_dimensional_tiles_have_fewer_rows(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_BYTES", 8 * 1000)
    rows = [(str(dim), n, 1, [1.0] * dim) for dim in (2, 50) for n in range(100)]
    points_df = spark.createDataFrame(rows, ["block", "node", "copies", "vector"])
    tiled_df = embedding_dedup._assign_tiles(
        points_df, np.eye(2), distance=0.2, tile_rows=50
    )
    tile_ids_df = tiled_df.select("block", "tile").distinct()
    assert tiled_df.count() == 200
    assert dict(tile_ids_df.groupBy("block").count().collect()) == {"2": 2, "50": 5}


def test_prunes_tile_pairs_distant_on_any_leading_axis(spark):
    coords = [(0.0, 0.0), (0.1, 0.9), (0.1, 0.15), (0.15, 0.0)]
    rows = [("b", tile, 3, x0, 0.0, x2, 0.0) for tile, (x0, x2) in enumerate(coords)]
    tiled_df = spark.createDataFrame(
        rows, ["block", "tile", "last", "x0", "x1", "x2", "x3"]
    )
    assert embedding_dedup._candidate_tile_pairs(tiled_df, distance=0.2).count() == 3


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(100 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(120, [1.0, 0.0], None), (121, [1.0, 0.0], None), (122, [1.0, 0.0], 2)]
    rows += [(123, [1.0, 0.0, 0.0], 1), (124, [-1.0, 0.0], 1)]
    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id, _, _ in rows}
    rows += [(1, [1e300, 0.0], 1), (2, [1e-300, 0.0], 1), (None, [3.0, 4.0], 1)]
    rows += [(5, [1.0] * 5000, 1), (5, [1.0] * 5000, 1), (4, [2.0] * 5000, 1)]
    at_threshold = {(1, 2, 1, True): 1, (2, 2, 1, False): 1, (None, 2, 1, False): 1}
    duplicate_ids = {(5, 2, 4, False): 2, (4, 2, 4, True): 1}
    result_df = dedupe_embeddings(spark.createDataFrame(rows, SCHEMA), threshold=0.6)
    assert count_rows(result_df) == singletons | at_threshold | duplicate_ids


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    base_df = queries.read_input(spark, small_dir, "embeddings")
    similar_rows = [
        (-1 - n, vector, n % 2)
        for n, vector in enumerate(make_clustered_vectors(160, 64).tolist())
    ]
    edge_cases = [
        (-200, None, 1),
        (-201, [0.0] * 64, 1),
        (-202, [None, 1.0], 1),
        (-203, [1.0], None),
    ]
    path = f"{tmp_path}/embeddings.parquet"
    base_df.union(
        spark.createDataFrame(similar_rows + edge_cases, base_df.schema)
    ).write.parquet(path)
    conn = duckdb.connect()
    conn.read_parquet(f"{path}/*.parquet").create_view("embeddings")
    rows = collect_sorted(queries.embedding_duplicates(spark, str(tmp_path)))
    assert [tuple(row) for row in rows] == sorted(
        conn.sql(sql.EMBEDDING_DUPLICATES).fetchall()
    )
    assert not all(row.kept for row in rows)
