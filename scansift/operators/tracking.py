"""Track clusters from one day to the next.

Each day's model is warm-started from the previous day's centers and changes only as much as the
traffic requires. Clusters are then matched by membership, as in MONIC (Spiliopoulou et al., 2006).
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.numbers import ceil_share
from scansift.functions.ports import intersect_ports
from scansift.operators.baskets import sum_weights
from scansift.operators.centers import CenterModel
from scansift.operators.cluster_reports import notable_ports
from scansift.operators.components import connected_components
from scansift.scratch import materialize

# Merge two clusters to make room for a new one only if the gain exceeds this multiple of the cost.
SWAP_GAIN = 3.0
MAX_KMEANS_ITERATIONS = 20


def update_tracked_centers(
    previous_model: CenterModel | None,
    subclusters: CenterModel,
    sizes: np.ndarray,
    k: int,
) -> CenterModel:
    """Group a day's ``subclusters`` into at most ``k`` clusters, starting from ``previous_model``.

    Empty clusters are dropped and new centers are added where they reduce the cost most. Once there
    are ``k``, adding a center requires merging the pair with the lowest Ward linkage cost.
    """
    points = subclusters.centers[sizes > 0]
    weights = sizes[sizes > 0].astype(float)
    if previous_model is None:
        centers, cluster_weights = points, weights
    else:
        centers, cluster_weights = _run_local_kmeans(
            previous_model.over_ports(subclusters.space.ports).centers, points, weights
        )
    while len(centers) > k:
        centers, cluster_weights, _ = _merge_cheapest_pair(centers, cluster_weights)

    for _ in points:
        centers, cluster_weights = _run_local_kmeans(centers, points, weights)
        min_distances = _squared_distances(points, centers).min(axis=1)
        gains = weights @ np.maximum(
            min_distances[:, None] - _squared_distances(points, points), 0
        )
        base_centers, _, merge_cost = (
            _merge_cheapest_pair(centers, cluster_weights)
            if len(centers) == k
            else (centers, 0, 0)
        )
        if gains.max() <= SWAP_GAIN * merge_cost + 1e-9:
            break
        centers = np.vstack([base_centers, points[gains.argmax()]])
    return CenterModel(
        subclusters.space, np.arange(len(centers), dtype=np.int64), centers
    )


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers) ** 2).sum(axis=2)


def _run_local_kmeans(
    centers: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means from ``centers`` and return the centers and weights of the nonempty clusters."""
    for _ in range(MAX_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centers).argmin(axis=1)
        member_weights = (np.unique(assignments)[:, None] == assignments) * weights
        cluster_weights = member_weights.sum(axis=1)
        centers = member_weights @ points / cluster_weights[:, None]
    return centers, cluster_weights


def _merge_cheapest_pair(
    centers: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Merge the cheapest pair; return centers, weights and added cost (inf for a lone cluster)."""
    costs = (
        _squared_distances(centers, centers)
        * np.outer(weights, weights)
        / np.add.outer(weights, weights)
    )
    np.fill_diagonal(costs, np.inf)
    pair = list(divmod(costs.argmin(), len(centers)))
    merged_center = np.average(centers[pair], axis=0, weights=weights[pair])
    centers = np.vstack([np.delete(centers, pair, axis=0), merged_center])
    return (
        centers,
        np.append(np.delete(weights, pair), weights[pair].sum()),
        costs.min(),
    )


def cluster_events(
    baskets: dict[str, DataFrame],
    models: dict[str, CenterModel],
    known_tracks: DataFrame,
    min_share: float = 0.5,
    distance_tolerance: float = 0.75,
) -> DataFrame:
    """Return one row per cluster lifecycle ``event``. Clusters have names like 2024-02-22/7.

    A ``cluster`` is linked to a ``parent`` from the previous reported day if at least ``min_share``
    of either one's reports would be assigned to the other. A report counts only if its squared
    distance to that center exceeds the one to its own by at most ``distance_tolerance``, where one
    port contributes 1.

    Each link is an event: merged if the cluster has several parents, else split if the parent has
    several children, else continued. A cluster without a parent is marked appeared, or initial on
    the first day. A parent without a child is marked vanished on the following day. A cluster
    inherits its parent's ``track``, named after the track's first cluster, if it continued or each
    contains a majority of the other's reports. ``reports``, ``mirai_ratio`` and ``notable_ports``
    describe the cluster, or the vanished parent.

    ``known_tracks`` maps each ``cluster`` of the first day to its existing ``track``, if any.
    """
    assignments = materialize(
        union_all(
            _assign_daily_clusters(baskets[day], day, models, distance_tolerance)
            for day in models
        )
    )
    clusters = materialize(notable_ports(assignments, by=["day", "cluster"]))
    return _events(
        clusters,
        _build_cluster_lineage(assignments, clusters, min_share),
        known_tracks,
        sorted(models),
    )


def _assign_daily_clusters(
    baskets: DataFrame,
    day: str,
    models: dict[str, CenterModel],
    distance_tolerance: float,
) -> DataFrame:
    """Assign each point a ``cluster`` for its own day and for the days ``before`` and ``after``."""
    previous_day = max((other for other in models if other < day), default=None)
    next_day = min((other for other in models if other > day), default=None)
    current_model = models[day]
    window_models = [models[other] for other in (previous_day, day, next_day) if other]
    # Each day has its own vocabulary, and distances can be compared only over the same ports.
    ports = sorted({port for model in window_models for port in model.space.ports})
    current_ports = intersect_ports("ports", current_model.space.ports)
    current_distance = F.col("distance") + F.size("ports") - F.size(current_ports)

    def assign_cluster(other_day: str | None) -> Column:
        if other_day is None:
            return F.lit(None).cast("string")
        nearest = models[other_day].over_ports(ports).nearest()
        within_tolerance = nearest["distance"] <= current_distance + distance_tolerance
        return F.when(
            within_tolerance, F.concat(F.lit(f"{other_day}/"), nearest["cluster_id"])
        )

    points = sum_weights(baskets, "day", intersect_ports("ports", ports).alias("ports"))
    return current_model.assign_points(points).withColumns(
        {
            "cluster": F.concat(F.lit(f"{day}/"), "cluster_id"),
            "before": assign_cluster(previous_day),
            "after": assign_cluster(next_day),
            "ports": current_ports,
        }
    )


def _build_cluster_lineage(
    assignments: DataFrame, clusters: DataFrame, min_share: float
) -> DataFrame:
    """Return lineage edges with ``parent``, ``cluster``, ``is_main_line`` and ``event``."""
    backward = F.struct(
        F.col("before").alias("parent"), F.col("cluster").alias("child")
    )
    forward = F.struct(F.col("cluster").alias("parent"), F.col("after").alias("child"))
    candidate_edges = assignments.select(
        "cluster", "scanners", F.inline(F.array(backward, forward))
    ).dropna()
    edges = (
        sum_weights(candidate_edges, "cluster", "parent", "child")
        .join(clusters, "cluster")
        .filter(F.col("scanners") >= ceil_share(F.col("size"), min_share))
        .groupBy("parent", F.col("child").alias("cluster"))
        .agg(
            (F.count_if(2 * F.col("scanners") > F.col("size")) == 2).alias(
                "is_main_line"
            )
        )
    )
    event = (
        F.when(F.count("*").over(Window.partitionBy("cluster")) > 1, "merged")
        .when(F.count("*").over(Window.partitionBy("parent")) > 1, "split")
        .otherwise("continued")
    )
    return materialize(edges.withColumn("event", event))


def _events(
    clusters: DataFrame, lineage: DataFrame, known_tracks: DataFrame, days: list[str]
) -> DataFrame:
    main_edges = lineage.filter("is_main_line OR event = 'continued'").select(
        "parent", "cluster"
    )
    track_edges = main_edges.union(known_tracks.select("track", "cluster").dropna())
    # There is at most one edge per cluster, so a single task can compute the connected components.
    tracks = connected_components(track_edges.coalesce(1)).toDF("cluster", "track")
    tracked_clusters = clusters.join(tracks, "cluster", "left")
    detail_columns = [
        F.coalesce("track", "cluster").alias("track"),
        F.col("size").alias("reports"),
        "mirai_ratio",
        "notable_ports",
    ]
    default_event = F.when(F.col("day") == days[0], "initial").otherwise("appeared")
    active = tracked_clusters.join(lineage, "cluster", "left").select(
        "day",
        F.coalesce("event", default_event).alias("event"),
        "cluster",
        "parent",
        *detail_columns,
    )
    later_days = F.filter(
        F.lit(days).cast("array<date>"), lambda other: other > F.col("day")
    )
    vanished = (
        tracked_clusters.filter(F.col("day") < days[-1])
        .join(lineage.select(F.col("parent").alias("cluster")), "cluster", "left_anti")
        .select(
            F.array_min(later_days),
            F.lit("vanished"),
            F.lit(None),
            "cluster",
            *detail_columns,
        )
    )
    return active.union(vanished)
