"""Squared Euclidean silhouette scores, computed from cluster totals in one pass over the points.

The result matches MLlib's ``ClusteringEvaluator`` on the unaggregated rows. That class provides no
per-cluster score, and treats a weighted row as one member rather than as many identical ones.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.distances import make_mean_distances_udf
from scansift.functions.ports import join_ports
from scansift.operators.centers import CenterModel, ClusterTotals


def cluster_silhouettes(
    points: DataFrame, model: CenterModel, totals: ClusterTotals
) -> DataFrame:
    """Return each nonempty cluster's ``size`` and mean ``silhouette``, and the ``overall`` mean.

    A scanner in a singleton cluster scores 0. With fewer than two clusters the scores are null.
    """
    sizes = model.center_rows(points.sparkSession, size=totals.sizes).select(
        "cluster_id", "size"
    )
    point_distances = (
        model.assign_points(points)
        .withColumn("to_members", _mean_cluster_distances(model, totals))
        .join(F.broadcast(sizes), "cluster_id", "left")
    )

    size = F.col("size")
    intra_dist = F.try_divide(F.col("to_members.own") * size, size - 1)
    inter_dist = F.col("to_members.other")
    coefficient = F.try_divide(
        inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)
    )
    score = F.when(inter_dist.isNotNull(), F.coalesce(coefficient, F.lit(0.0)))
    cluster_scores = point_distances.groupBy("cluster_id", "size").agg(
        F.sum(score * F.col("scanners")).alias("score")
    )
    global_window = Window.partitionBy()
    return cluster_scores.select(
        "cluster_id",
        "size",
        (F.col("score") / size).alias("silhouette"),
        (F.sum("score").over(global_window) / F.sum(size).over(global_window)).alias(
            "overall"
        ),
    )


def _mean_cluster_distances(model: CenterModel, totals: ClusterTotals) -> Column:
    nonempty = totals.sizes > 0
    if np.count_nonzero(nonempty) < 2:
        return F.lit(None).cast("struct<own: double, other: double>")
    means = totals.means(model.centers)[nonempty]
    # Compute variance relative to the nearby center; squaring raw packet counts loses precision.
    offsets = ((means - model.centers[nonempty]) ** 2).sum(axis=1)
    variances = totals.costs[nonempty] / totals.sizes[nonempty] - offsets
    distances_udf = make_mean_distances_udf(
        model.cluster_ids[nonempty], means, variances, model.space.ports
    )
    return distances_udf("measures", join_ports("ports"), "cluster_id")
