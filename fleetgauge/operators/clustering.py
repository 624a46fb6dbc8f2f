"""Deterministic k-means implemented as iterative Spark aggregations."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.numbering import with_row_number

Centres = dict[int, tuple[float, ...]]


@dataclass(frozen=True)
class KMeans:
    """Lloyd's algorithm, initialised from equal-sized quantile buckets of the first feature.

    No iteration increases the cost, so the result is never worse than the initial buckets. There
    is no random initialisation, and centroids are summed as decimals, so the result is independent
    of partitioning. Iteration stops when no centroid moves more than ``tolerance``; an
    ``ArithmeticError`` is raised if that takes more than ``max_steps``.
    """

    features: Sequence[str]
    clusters: int
    tolerance: float
    max_steps: int = 500

    def assign(self, points: DataFrame, identity: str) -> DataFrame:
        """Add a 0-based ``cluster``. Each iteration scans ``points``, so materialise it first."""
        ranked = with_row_number(points, [], [self.features[0], identity], "_place")
        initial_cluster = F.expr(
            f"{self.clusters} * (_place - 1) div {max(points.count(), 1)}"
        )
        centroids = self._means(ranked, initial_cluster)
        if not centroids:
            return points.withColumn("cluster", F.lit(0))
        for _ in range(self.max_steps):
            previous, centroids = centroids, self._means(
                points, self._nearest(centroids)
            )
            if all(
                dist(centroid, previous[n]) <= self.tolerance
                for n, centroid in centroids.items()
            ):
                return points.withColumn("cluster", self._nearest(centroids))
        raise ArithmeticError(f"k-means did not converge in {self.max_steps} steps")

    def _means(self, points: DataFrame, cluster: Column) -> Centres:
        means = (
            F.avg(F.col(feature).cast("decimal(34,12)")) for feature in self.features
        )
        centroid_rows = points.groupBy(cluster).agg(*means).collect()
        return {
            cluster_id: tuple(map(float, mean)) for cluster_id, *mean in centroid_rows
        }

    def _nearest(self, centroids: Centres) -> Column:
        def squared_distance(centroid: tuple[float, ...]) -> Column:
            offsets = (
                F.col(name) - coord
                for name, coord in zip(self.features, centroid, strict=True)
            )
            return sum(offset * offset for offset in offsets)

        candidates = (
            F.struct(
                squared_distance(centroid).alias("distance"),
                F.lit(cluster_id).alias("cluster"),
            )
            for cluster_id, centroid in sorted(centroids.items())
        )
        return F.array_min(F.array(*candidates))["cluster"]
