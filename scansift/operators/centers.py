"""Cluster models defined by centers in a feature space, either fitted or supplied by analysts."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.distances import make_nearest_center_udf
from scansift.functions.ports import join_ports, intersect_ports
from scansift.operators.baskets import explode_ports_with_total
from scansift.operators.features import MEASURES, PORT_PREFIX, FeatureSpace
from scansift.schemas import PORTS_COLUMN

# Every task holds the model in memory, so its size is capped at 32 MB of doubles.
MAX_COORDINATES = 4_000_000

CENTER_SCHEMA = "cluster_id bigint, features array<string>, center array<double>"


@dataclass(frozen=True, eq=False)
class CenterModel:
    """Cluster centers, with one row of ``centers`` per id in the ascending ``cluster_ids``.

    Points are assigned to the nearest center by squared Euclidean distance, with ties going to the
    lowest id. Ports outside the feature space are ignored.
    """

    space: FeatureSpace
    cluster_ids: np.ndarray
    centers: np.ndarray

    def __post_init__(self) -> None:
        _check_size(self.centers.size)

    @classmethod
    def from_weights(
        cls, weights: DataFrame, vocabulary: Sequence[str] = ()
    ) -> "CenterModel":
        """Build a model from rows of ``cluster_id``, ``weight`` and ``feature`` (or ``port``).

        Missing weights are 0. ``vocabulary`` defaults to all ports in ``weights``, in byte order.
        """
        if "feature" not in weights.columns:
            weights = weights.withColumn(
                "feature", F.concat(F.lit(PORT_PREFIX), "port")
            )
        _check_size(weights.count())
        rows = weights.select("cluster_id", "feature", "weight").collect()
        cluster_ids = np.unique(
            np.array([row.cluster_id for row in rows], dtype=np.int64)
        )
        names = {row.feature for row in rows}
        _check_size(len(cluster_ids) * len(names))

        ports = (
            name.removeprefix(PORT_PREFIX)
            for name in names
            if name.startswith(PORT_PREFIX)
        )
        measures = tuple(name for name in MEASURES if name in names)
        space = FeatureSpace(tuple(vocabulary or sorted(ports)), measures)
        feature_index = {name: i for i, name in enumerate(space.names)}
        if unknown := names - feature_index.keys():
            raise ValueError(f"Unknown features: {sorted(unknown)}.")
        centers = np.zeros((len(cluster_ids), len(feature_index)))
        for cluster_id, feature, weight in rows:
            centers[
                np.searchsorted(cluster_ids, cluster_id), feature_index[feature]
            ] = weight
        return cls(space, cluster_ids, centers)

    def moved_to(self, centers: np.ndarray) -> "CenterModel":
        """Return a copy of the model with new center coordinates."""
        return replace(self, centers=centers)

    def over_ports(self, ports: Sequence[str]) -> "CenterModel":
        """Return a copy of the model with a different port vocabulary. New ports get weight 0."""
        space = replace(self.space, ports=tuple(ports))
        coordinates_by_feature = dict(
            zip(self.space.names, self.centers.T, strict=True)
        )
        centers = np.zeros((len(self.cluster_ids), len(space.names)))
        for i, name in enumerate(space.names):
            centers[:, i] = coordinates_by_feature.get(name, 0)
        return CenterModel(space, self.cluster_ids, centers)

    def nearest(self, measures: Column | str = "measures") -> Column:
        """Return a struct with the nearest center's ``cluster_id`` and squared ``distance``."""
        return self._nearest(measures, join_ports("ports"))

    def nearest_to_profile(self) -> Column:
        """Like :meth:`nearest`, for a profile row. Null if it has no vector in this space."""
        nearest = self._nearest(self.space.measure_values(), PORTS_COLUMN)
        return F.when(self.space.has_vector(), nearest)

    def _nearest(self, measures: Column | str, ports_text: Column | str) -> Column:
        if not len(self.cluster_ids):
            return F.lit(None).cast("struct<cluster_id: bigint, distance: double>")
        return make_nearest_center_udf(
            self.cluster_ids, self.centers, self.space.ports
        )(measures, ports_text)

    def assign_points(self, points: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` to points, or to baskets for a port-only model."""
        if not self.space.measures:
            points = points.withColumn("measures", self.space.measure_values())
        return _with_struct_fields(points, self.nearest())

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``cluster_id`` and ``distance`` to profiles; null for rows without a feature vector.

        Requires no shuffle and supports streaming DataFrames.
        """
        return _with_struct_fields(profiles, self.nearest_to_profile())

    def center_rows(self, spark: SparkSession, **per_cluster: np.ndarray) -> DataFrame:
        """Return a row per cluster: ``cluster_id``, ``features``, ``center`` and extra columns."""
        names = [self.space.names] * len(self.cluster_ids)
        columns = {
            "cluster_id": self.cluster_ids,
            "features": pa.array(names, pa.list_(pa.string())),
            "center": pa.array(self.centers.tolist(), pa.list_(pa.float64())),
        }
        return spark.createDataFrame(pa.table(columns | per_cluster))


def _check_size(n_coordinates: int) -> None:
    if n_coordinates > MAX_COORDINATES:
        raise ValueError(f"A model may have at most {MAX_COORDINATES} coordinates.")


def _with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    return df.select("*", F.inline(F.array(struct)))


def center_coordinates(centers: DataFrame) -> DataFrame:
    """Explode the ``features`` and ``center`` arrays into rows of ``feature`` and ``value``."""
    coordinates = F.inline(F.arrays_zip("features", "center")).alias("feature", "value")
    return centers.select("*", coordinates).drop("features", "center")


def feature_port(feature: Column | str = "feature") -> Column:
    """Extract the port from the name of a port indicator feature."""
    return F.substr(feature, F.lit(len(PORT_PREFIX) + 1))


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Per-cluster scanner counts, feature vector sums and sums of squared distances."""

    sizes: np.ndarray
    sums: np.ndarray
    costs: np.ndarray

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Return each cluster's mean vector, or its row of ``fallback`` if the cluster is empty."""
        sizes = self.sizes[:, None]
        return np.where(sizes > 0, self.sums / np.maximum(sizes, 1), fallback)


def cluster_totals(assignments: DataFrame, model: CenterModel) -> ClusterTotals:
    """Compute per-cluster totals in one aggregation, whose result is no larger than the model."""
    n_clusters = len(model.cluster_ids)
    n_measures = len(model.space.measures)
    totals = ClusterTotals(
        np.zeros(n_clusters, dtype=np.int64),
        np.zeros_like(model.centers),
        np.zeros(n_clusters),
    )
    if not n_clusters:
        return totals

    exploded_port = explode_ports_with_total(
        intersect_ports("ports", model.space.ports)
    )
    weight = F.col("scanners")
    aggregated = (
        assignments.withColumn("port", exploded_port)
        .groupBy("cluster_id", "port")
        .agg(
            F.sum(weight),
            F.sum(weight * F.col("distance")),
            *(F.sum(weight * F.col("measures")[i]) for i in range(n_measures)),
        )
    )
    cluster_index = {
        cluster_id: row for row, cluster_id in enumerate(model.cluster_ids.tolist())
    }
    port_index = {port: i for i, port in enumerate(model.space.ports, start=n_measures)}
    for cluster_id, port, scanners, cost, *measure_sums in aggregated.collect():
        row = cluster_index[cluster_id]
        if port is None:
            totals.sizes[row], totals.costs[row] = scanners, cost
            totals.sums[row, :n_measures] = measure_sums
        else:
            totals.sums[row, port_index[port]] = scanners
    return totals


def recompute_centers(points: DataFrame, model: CenterModel) -> CenterModel:
    """Recompute each center as the mean of its assigned points, dropping empty clusters."""
    totals = cluster_totals(model.assign_points(points), model)
    nonempty = totals.sizes > 0
    return CenterModel(
        model.space, model.cluster_ids[nonempty], totals.means(model.centers)[nonempty]
    )
