"""Squared Euclidean distances from points to a fixed set of centers.

This is the only hot loop that runs in Python: vectorized over Arrow batches, it is several times
faster than the same arithmetic in Spark's interpreted array functions. The UDFs are closures over
NumPy arrays, so executors do not need this package installed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from scansift.functions.ports import SEPARATOR


def _make_distance_fn(
    centers: np.ndarray, vocabulary: Sequence[str]
) -> Callable[[pa.Array, pa.Array], np.ndarray]:
    """Build a function that computes the point-to-center distance matrix for a batch of points.

    Ports are dash-delimited strings, and each distinct string is processed once per batch. Each
    scanned port changes the distance to a center by ``1 - 2 * weight``. These terms are added in
    vocabulary order, so equal points get bit-identical results regardless of batch or port order.
    """
    known_ports = list(vocabulary)
    measure_count = centers.shape[1] - len(known_ports)
    measure_centers = centers[:, :measure_count]
    port_centers = centers[:, measure_count:]
    base_distances = (port_centers**2).sum(axis=1)
    port_deltas = np.ascontiguousarray(1 - 2 * port_centers.T)

    def compute_distances(measures: pa.Array, text: pa.Array) -> np.ndarray:
        encoded = text.fill_null("").dictionary_encode()
        port_lists = pc.split_pattern(encoded.dictionary, SEPARATOR)
        parent_indices = pc.list_parent_indices(port_lists).to_numpy()
        port_indices = pc.index_in(
            port_lists.flatten(), pa.array(known_ports, text.type)
        )
        port_indices = port_indices.fill_null(-1).to_numpy()
        port_distances = np.tile(base_distances, (len(port_lists), 1))
        for index in np.unique(port_indices[port_indices >= 0]):
            # NumPy adds once per distinct index, so duplicate ports in a list count once.
            port_distances[parent_indices[port_indices == index]] += port_deltas[index]

        result = port_distances[encoded.indices.to_numpy()]
        values = measures.flatten().to_numpy(zero_copy_only=False)
        for index in range(measure_count):
            result += (
                values[index::measure_count, None] - measure_centers[:, index]
            ) ** 2
        return result

    return compute_distances


def make_nearest_center_udf(
    cluster_ids: np.ndarray, centers: np.ndarray, vocabulary: Sequence[str]
) -> Callable[..., Column]:
    """Build a UDF mapping ``(measures, text)`` to the nearest ``cluster_id`` and its ``distance``.

    Ties resolve to the first center.
    """
    compute_distances = _make_distance_fn(centers, vocabulary)

    @F.arrow_udf("cluster_id bigint, distance double")
    def find_nearest_center(measures: pa.Array, text: pa.Array) -> pa.Array:
        distances = compute_distances(measures, text)
        nearest = distances.argmin(axis=1)
        min_distance = distances[np.arange(len(nearest)), nearest].clip(min=0)
        return pa.StructArray.from_arrays(
            [cluster_ids[nearest], min_distance], ["cluster_id", "distance"]
        )

    return find_nearest_center


def make_mean_distances_udf(
    cluster_ids: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    vocabulary: Sequence[str],
) -> Callable[..., Column]:
    """Build a UDF mapping ``(measures, text, cluster_id)`` to mean distances to cluster members.

    ``own`` is the mean intra-cluster distance, including the point itself, and ``other`` is the
    lowest mean distance to any other cluster. The mean squared distance to a cluster's members is
    the squared distance to their mean plus their variance, so no pairwise distances are needed.
    ``cluster_ids`` must be sorted in ascending order.
    """
    compute_distances = _make_distance_fn(means, vocabulary)

    @F.arrow_udf("own double, other double")
    def compute_mean_distances(
        measures: pa.Array, text: pa.Array, cluster_id: pa.Array
    ) -> pa.Array:
        distances = (compute_distances(measures, text) + variances).clip(min=0)
        own_indices = np.arange(len(distances)), np.searchsorted(
            cluster_ids, cluster_id.to_numpy()
        )
        own_distances = distances[own_indices]
        distances[own_indices] = np.inf
        return pa.StructArray.from_arrays(
            [own_distances, distances.min(axis=1)], ["own", "other"]
        )

    return compute_mean_distances
