"""Distributed connected components of an edge list, without collecting the graph on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.tables import lookup
from fleetgauge.llm.workers import prepare_workers
from fleetgauge.sources.folders import drop_materialized, materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each index's union-find root after merging ``left[i]`` and ``right[i]`` for all i."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["others"]
        sources = np.repeat(
            batch["node"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, endpoints = np.unique(
            [sources, neighbours.flatten().to_numpy()], return_inverse=True
        )
        roots = nodes[merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def reduce_to_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Reduce each batch of adjacency lists (``node``, ``others``) to a spanning forest's edges."""
    prepare_workers(adjacency.sparkSession)
    return adjacency.mapInArrow(_build_spanning_forests, "node long, other long")


def _relabel(
    edges: DataFrame, node_col: str, salt_col: str, labels: DataFrame
) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup(edges, labels.toDF(node_col, "relabelled"), [node_col], salt_col)
    return labelled.withColumn(node_col, F.coalesce("relabelled", node_col)).select(
        *edges.columns
    )


def _assign_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node that has the lowest seeded hash within two hops of it."""
    cols = ("node", "other")
    arcs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a in cols
        for b in cols
    ]
    neighbours = edges.select(F.inline(F.array(*arcs)))
    min_hash_node = F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("label")
    one_hop_leaders = materialize(
        neighbours.groupBy("node").agg(min_hash_node), "leaders"
    )
    two_hop_candidates = _relabel(neighbours, "other", "node", one_hop_leaders)
    leaders = materialize(
        two_hop_candidates.groupBy("node").agg(min_hash_node), "leaders"
    )
    drop_materialized(one_hop_leaders)
    return leaders


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``label`` for every node in ``edges`` (``node``, ``other``; both long).

    The label is a representative node of the component. Each round contracts the nodes that share
    a leader and drops the resulting self-loops, until no edges remain. This takes a logarithmic
    number of rounds, and a finished component adds no further cost (Lacki, Mirrokni and
    Wlodarczyk, 2018).
    """
    rounds = []
    edges = materialize(edges.select("node", "other"), "links")
    while not edges.isEmpty():
        rounds.append(leaders := _assign_leaders(edges, seed=len(rounds)))
        contracted = _relabel(edges, "node", "other", leaders)
        contracted = _relabel(contracted, "other", "node", leaders).filter(
            "node != other"
        )
        canonical = contracted.select(
            F.greatest("node", "other"), F.least("node", "other")
        )
        stale = edges
        edges = materialize(canonical.toDF("node", "other").distinct(), "links")
        drop_materialized(stale)
    labels = rounds.pop() if rounds else edges.toDF("node", "label")
    for mapping in reversed(rounds):
        stale = labels
        labels = materialize(_relabel(mapping, "label", "node", labels), "labels")
        drop_materialized(stale, mapping)
    return labels


def label_components(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` and ``component_id`` to materialized rows of ``row``, ``id`` and ``node``.

    Rows share a component if their nodes are equal or connected. ``component`` is a representative
    node and ``component_id`` is the minimum id in the component. A row with a null node is a
    singleton.
    """
    labelled = lookup(rows, connected_components(edges), ["node"], "row")
    labelled = labelled.withColumn("component", F.coalesce("label", "node")).drop(
        "label"
    )
    groups = labelled.groupBy("component").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    min_ids = materialize(groups.filter("n > 1").drop("n"), "components")
    joined = lookup(labelled, min_ids, ["component"], "row")
    return joined.withColumn("component_id", F.coalesce("first", "id")).drop("first")
