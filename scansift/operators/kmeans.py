"""Fitting, comparing and refining k-means models."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.operators.baskets import TOP_PORTS, weight_columns
from scansift.operators.centers import CenterModel, ClusterTotals, cluster_totals
from scansift.operators.features import FeatureSpace, feature_set_points, with_vectors
from scansift.operators.silhouette import cluster_silhouettes
from scansift.scratch import materialize
from scansift.session import run_concurrently

# Refined coordinates are rounded to multiples of 1/GRID so that distances and ties are exact.
GRID = 65536

# Average number of extra rows a point's weight is split across before center initialization.
SEEDING_COPIES = 4
# Copy indices are generated in chunks of this size so that no single array holds them all.
COPIES_PER_RUN = 2**16
# Training partitions target MIN_TASK_POINTS rows until there are SMALL_TASKS partitions, then
# grow up to MAX_TASK_POINTS rows.
MIN_TASK_POINTS = 25_000
MAX_TASK_POINTS = 2_000_000
SMALL_TASKS = 64


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters. Fewer than ``k`` distinct points yield fewer than ``k`` centers."""

    k: int = 100
    seed: int = 123
    max_iterations: int = 20
    tolerance: float = 1e-4
    n_ports: int = TOP_PORTS


DEFAULT_SETTINGS = KMeansSettings()


@dataclass(frozen=True, eq=False)
class Clustering:
    """A fitted model and its weighted training points. Metrics are computed lazily."""

    model: CenterModel
    points: DataFrame

    @cached_property
    def totals(self) -> ClusterTotals:
        return cluster_totals(self.model.assign_points(self.points), self.model)

    @property
    def scanners(self) -> int:
        """Number of scanners in the training data."""
        return int(self.totals.sizes.sum())

    @property
    def clusters(self) -> int:
        """Number of non-empty clusters."""
        return int(np.count_nonzero(self.totals.sizes))

    @property
    def cost(self) -> float:
        """Within-cluster sum of squared distances over all scanners."""
        return float(self.totals.costs.sum())

    @property
    def spread(self) -> float:
        """Total sum of squares around the global mean, i.e. the cost of a single cluster."""
        totals, centers = self.totals, self.model.centers
        means = totals.means(centers)
        global_mean = totals.sums.sum(axis=0) / max(self.scanners, 1)
        cost_deltas = ((means - global_mean) ** 2 - (means - centers) ** 2).sum(axis=1)
        return self.cost + float(totals.sizes @ cost_deltas)

    def silhouettes(self) -> DataFrame:
        """See :func:`~scansift.operators.silhouette.cluster_silhouettes`."""
        return cluster_silhouettes(self.points, self.model, self.totals)

    @cached_property
    def silhouette(self) -> float | None:
        """Mean silhouette of all scanners, or ``None`` with fewer than two non-empty clusters."""
        return self.silhouettes().agg(F.max("overall")).first()[0]

    def centers(self) -> DataFrame:
        """Return one row per cluster: ``cluster_id``, ``features``, ``center`` and ``size``."""
        return self.model.center_rows(self.points.sparkSession, size=self.totals.sizes)


def fit_points(
    points: DataFrame, space: FeatureSpace, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Clustering:
    """Fit MLlib's k-means to weighted points.

    With a continuous feature there is roughly one point per scanner, so those points are shuffled
    and materialized only once, as the training rows.
    """
    if space.is_discrete:
        points = materialize(points)
    num_points, num_scanners = points.agg(F.count("*"), F.sum("scanners")).first()
    if num_points and space.names:
        kmeans = KMeans(
            k=settings.k,
            seed=settings.seed,
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            weightCol="weight",
            # MLlib may auto-select the block solver, which fails with fewer than k centers.
            solver="row",
        )
        train = materialize(
            with_vectors(_training_rows(points, num_points, num_scanners), space)
        )
        weighted = train.select("features", F.col("scanners").alias("weight"))
        centers = np.array(kmeans.fit(weighted).clusterCenters())
        if not space.is_discrete:
            points = train.drop("features")
    else:
        centers = np.zeros((min(num_points, 1), len(space.names)))
    return Clustering(
        CenterModel(space, np.arange(len(centers), dtype=np.int64), centers), points
    )


def _training_rows(points: DataFrame, rows: int, scanners: int) -> DataFrame:
    """Split and repartition points for a weight-aware, reproducible MLlib initialization.

    MLlib uses weights when updating centers but not when initializing them, so high-weight points
    are split into rows of roughly equal weight. Initialization also depends on partitioning and
    row order, so both are derived only from row content and counts. This makes the model
    independent of file layout, session settings and executor loss.
    """
    target_weight = max(1.0, scanners / (SEEDING_COPIES * rows))
    copies = F.ceil(F.col("scanners") / target_weight)
    first = F.col("first")
    copy = F.col("copy")
    offsets = F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_RUN))
    chunk = F.sequence(first, F.least(first + COPIES_PER_RUN, copies) - 1)
    exploded = points.withColumn("first", F.explode(offsets)).withColumn(
        "copy", F.explode(chunk)
    )
    # Integer weights sum exactly, regardless of task completion order.
    weights = {
        name: F.floor((F.col(name) + copy) / copies) for name in weight_columns(points)
    }
    max_rows = min(scanners, (SEEDING_COPIES + 1) * rows)
    num_partitions = max(
        min(SMALL_TASKS, math.ceil(max_rows / MIN_TASK_POINTS)),
        math.ceil(max_rows / MAX_TASK_POINTS),
    )
    keyed = exploded.withColumns(
        weights | {"place": F.xxhash64("measures", "ports", copy)}
    )
    return (
        keyed.repartition(num_partitions, "place")
        .sortWithinPartitions("place")
        .select(points.columns)
    )


def fit_feature_sets(
    profiles: DataFrame,
    feature_sets: Sequence[str],
    settings: KMeansSettings = DEFAULT_SETTINGS,
    label: str | None = None,
) -> dict[str, Clustering]:
    """Fit one model per named feature set concurrently, using a shared vocabulary.

    ``label`` is only counted per point for reporting and is never used as a feature.
    """
    prepared = feature_set_points(profiles, feature_sets, settings.n_ports, label)

    def fit(name: str) -> Clustering:
        return fit_points(*prepared[name], settings)

    return run_concurrently(profiles.sparkSession, fit, prepared)


def fit_kmeans(
    profiles: DataFrame, feature_set: str, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Clustering:
    """Fit one model on a named feature set."""
    return fit_feature_sets(profiles, [feature_set], settings)[feature_set]


def fit_variants(
    profiles: DataFrame,
    feature_set: str,
    param_name: Literal["k", "seed"],
    values: Sequence[int],
    settings: KMeansSettings = DEFAULT_SETTINGS,
) -> dict[int, Clustering]:
    """Fit one model per hyperparameter value concurrently, reusing the materialized points."""
    points, space = feature_set_points(profiles, [feature_set], settings.n_ports)[
        feature_set
    ]
    points = materialize(points)

    def fit(value: int) -> Clustering:
        return fit_points(points, space, replace(settings, **{param_name: value}))

    return run_concurrently(profiles.sparkSession, fit, values)


def best_cluster_count(clusterings: Mapping[int, Clustering]) -> int:
    """Return the ``k`` with the highest silhouette score, breaking ties by smallest ``k``."""

    def score(k: int) -> float:
        silhouette = clusterings[k].silhouette
        return -math.inf if silhouette is None else silhouette

    return max(sorted(clusterings), key=score)


def compare_clusterings(clusterings: Mapping[str | int, Clustering]) -> DataFrame:
    """Return one row of metrics per clustering, with its key in the ``name`` column."""
    spark = next(iter(clusterings.values())).points.sparkSession

    def compute_metrics(name: str | int) -> tuple:
        fit = clusterings[name]
        num_features = len(fit.model.space.names)
        return (
            str(name),
            num_features,
            fit.scanners,
            fit.clusters,
            fit.spread,
            fit.cost,
            fit.silhouette,
        )

    return create_local_df(
        spark,
        run_concurrently(spark, compute_metrics, clusterings).values(),
        "name string, features int, scanners bigint, clusters int, "
        "spread double, cost double, silhouette double",
    )


@dataclass(frozen=True, eq=False)
class Refinement:
    """A refined model, its cluster sizes in the last iteration, and the iteration count."""

    model: CenterModel
    sizes: np.ndarray
    iterations: int


def refine_centers(
    points: DataFrame, start: CenterModel, settings: KMeansSettings = DEFAULT_SETTINGS
) -> Refinement:
    """Warm-start k-means from the given centers, preserving their cluster ids.

    MLlib's DataFrame API does not accept initial centers. Centers of empty clusters are left
    unchanged. Each iteration is one pass over the points.
    """
    points, model = materialize(points), start
    sizes = np.zeros(len(start.cluster_ids), dtype=np.int64)
    iterations = 0
    while iterations < settings.max_iterations:
        totals = cluster_totals(model.assign_points(points), model)
        sizes = totals.sizes
        rounded = np.floor(totals.means(model.centers) * GRID + 0.5) / GRID
        centers = np.where(sizes[:, None] > 0, rounded, model.centers)
        max_shift = np.linalg.norm(centers - model.centers, axis=1).max(initial=0)
        model = model.moved_to(centers)
        iterations = iterations + 1
        if max_shift <= settings.tolerance:
            break
    return Refinement(model, sizes, iterations)
