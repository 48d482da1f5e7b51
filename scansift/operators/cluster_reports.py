"""Cluster reports, mostly evaluated against the external threat label.

``assigned`` always refers to weighted baskets or points with ``cluster_id`` and ``distance``.
Per-cluster tables are broadcast because they are no larger than the model, whose size is validated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.numbers import ceil_share, exceeds_share
from scansift.functions.ports import port_array
from scansift.operators.baskets import (
    count_scanners,
    port_ranking_order,
    port_counts,
    sum_weights,
)
from scansift.operators.centers import CenterModel
from scansift.operators.features import weighted_points
from scansift.operators.joins import Lookup
from scansift.operators.ranking import top_n_per_group, with_rank
from scansift.schemas import LABEL_COLUMN
from scansift.scratch import materialize

# A group is flagged if its fraction of labelled scanners is strictly above this threshold.
FLAG_THRESHOLD = 0.2


def assign_profile_points(
    profiles: DataFrame, model: CenterModel, label: str | None = LABEL_COLUMN
) -> DataFrame:
    """Assign profiles to clusters as weighted points, so each distinct point is scored once."""
    return model.assign_points(weighted_points(profiles, model.space, label=label))


def cluster_members(
    profiles: DataFrame, model: CenterModel, cluster_id: int
) -> DataFrame:
    """Return the profiles assigned to the given cluster."""
    return model.assign(profiles).filter(F.col("cluster_id") == cluster_id)


def cluster_sizes(assigned: DataFrame, model: CenterModel) -> DataFrame:
    """Return each cluster's ``size`` and ``cost`` (sum of squared distances), both 0 if empty."""
    cluster_stats = assigned.groupBy("cluster_id").agg(
        F.sum("scanners").alias("size"),
        F.sum(F.col("scanners") * F.col("distance")).alias("cost"),
    )
    clusters = model.center_rows(assigned.sparkSession).select("cluster_id")
    return clusters.join(cluster_stats, "cluster_id", "left").fillna(0)


def label_ratios(assigned: DataFrame, by: Sequence[str] = ("cluster_id",)) -> DataFrame:
    """Return ``size``, ``labelled`` and ``mirai_ratio`` (labelled / size) per nonempty cluster."""
    clusters = sum_weights(assigned, *by).withColumnRenamed("scanners", "size")
    return clusters.withColumn("mirai_ratio", F.col("labelled") / F.col("size"))


def is_flagged(threshold: float = FLAG_THRESHOLD) -> Column:
    """Return a predicate for :func:`label_ratios` rows strictly above the threshold."""
    return exceeds_share(F.col("labelled"), F.col("size"), threshold)


def cluster_report(
    assigned: DataFrame, model: CenterModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return :func:`label_ratios` with ``flagged``, ``features`` and ``center`` per cluster."""
    ratios = label_ratios(assigned).withColumn("flagged", is_flagged(threshold))
    return ratios.join(
        F.broadcast(model.center_rows(assigned.sparkSession)), "cluster_id"
    )


def full_cluster_report(
    assigned: DataFrame, model: CenterModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return :func:`cluster_report` including empty clusters, whose size and ratio are 0."""
    clusters = model.center_rows(assigned.sparkSession)
    ratios = clusters.join(
        F.broadcast(label_ratios(assigned)), "cluster_id", "left"
    ).fillna(0)
    return ratios.withColumn("flagged", is_flagged(threshold))


def cluster_distribution(
    profiles: DataFrame, model: CenterModel, cluster_id: int, by: str = "country"
) -> DataFrame:
    """Count one cluster's ``scanners`` per ``by`` value, with ``rank`` by descending count."""
    assigned = model.assign_points(weighted_points(profiles, model.space, [by]))
    counts = sum_weights(assigned.filter(F.col("cluster_id") == cluster_id), by)
    return with_rank(counts, [F.desc("scanners"), F.asc_nulls_last(by)])


def flagged_origins(
    profiles: DataFrame,
    model: CenterModel,
    by: str = "country",
    n: int = 5,
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Return each flagged cluster's ``n`` most frequent non-null ``by`` values, with ``rank``.

    ``share`` is the fraction of the cluster with that value, and ``lift`` divides it by the same
    fraction over all scanners. A high lift indicates a regional outbreak.
    """
    assigned = model.assign_points(
        weighted_points(profiles, model.space, [by], LABEL_COLUMN)
    )
    counts = materialize(sum_weights(assigned, "cluster_id", by))
    flagged = (
        label_ratios(counts).filter(is_flagged(threshold)).select("cluster_id", "size")
    )
    non_null = counts.filter(F.col(by).isNotNull())
    baseline = non_null.groupBy(by).agg(
        (F.sum("scanners") / count_scanners(counts)).alias("usual_share")
    )
    share = (F.col("scanners") / F.col("size")).alias("share")
    lift = (share / F.col("usual_share")).alias("lift")
    return (
        top_n_per_group(non_null, ["cluster_id"], n, [F.desc("scanners"), by])
        .join(F.broadcast(flagged), "cluster_id")
        .join(baseline, by)
        .select("cluster_id", "rank", by, "scanners", share, lift)
    )


def notable_ports(
    assigned: DataFrame,
    n: int = 3,
    min_share: float = 0.5,
    by: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Return :func:`label_ratios` with up to ``n`` ``notable_ports``, most frequent first.

    A port is notable if at least ``min_share`` of the members scan it. Pass unpruned baskets to
    include ports outside the model's vocabulary.
    """
    assigned, by = materialize(assigned), list(by)
    clusters = Lookup.of(label_ratios(assigned, by))
    frequent_ports = clusters.join(
        port_counts(assigned.drop("labelled"), by), by
    ).filter(F.col("scanners") >= ceil_share(F.col("size"), min_share))
    ranked_ports = (
        top_n_per_group(frequent_ports, by, n, port_ranking_order())
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(F.struct("rank", "port"))).alias("ranked"))
    )
    ports = F.coalesce("ranked.port", port_array([])).alias("notable_ports")
    return clusters.table.join(ranked_ports, by, "left").select(
        *clusters.table.columns, ports
    )


def unlabelled_suspects(
    profiles: DataFrame, model: CenterModel, threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Return the unlabelled profiles assigned to a flagged cluster."""
    flagged = label_ratios(assign_profile_points(profiles, model)).filter(
        is_flagged(threshold)
    )
    unlabelled = model.assign(profiles.filter(~F.col(LABEL_COLUMN).eqNullSafe(True)))
    return unlabelled.join(
        F.broadcast(flagged.select("cluster_id", "mirai_ratio")), "cluster_id"
    )


def cluster_outliers(
    profiles: DataFrame, model: CenterModel, quantile: float = 0.99
) -> DataFrame:
    """Return the assigned profiles whose distance is strictly above their cluster's ``cutoff``.

    The cutoff is the exact quantile of the members' distances. It is computed from counts per
    distinct distance to avoid sorting all members of a large cluster.
    """
    counts = sum_weights(
        assign_profile_points(profiles, model, label=None), "cluster_id", "distance"
    )
    window = Window.partitionBy("cluster_id")
    cumulative = F.sum("scanners").over(window.orderBy("distance"))
    cutoffs = (
        counts.withColumn(
            "enough", cumulative >= ceil_share(F.sum("scanners").over(window), quantile)
        )
        .filter("enough")
        .groupBy("cluster_id")
        .agg(F.min("distance").alias("cutoff"))
    )
    members = model.assign(profiles).join(F.broadcast(cutoffs), "cluster_id")
    return members.filter(F.col("distance") > F.col("cutoff"))


def flag_threshold_curve(assigned: DataFrame, step_percent: int = 5) -> DataFrame:
    """Return flagged counts, precision and recall for each ``threshold_percent`` below 100."""
    thresholds = F.explode(F.sequence(F.lit(0), F.lit(99), F.lit(step_percent)))
    flagged = F.col("labelled") * 100 > F.col("size") * F.col("threshold_percent")
    # This empty cluster is never flagged, but guarantees a row per threshold on empty input.
    placeholder = assigned.sparkSession.range(1).selectExpr(
        "0L AS size", "0L AS labelled"
    )
    clusters = label_ratios(assigned).select("size", "labelled").union(placeholder)
    flagged_scanners = F.sum(F.when(flagged, F.col("size")).otherwise(0))
    true_positives = F.sum(F.when(flagged, F.col("labelled")).otherwise(0))
    return (
        clusters.withColumn("threshold_percent", thresholds)
        .groupBy("threshold_percent")
        .agg(
            F.count_if(flagged).alias("clusters"),
            flagged_scanners.alias("scanners"),
            true_positives.alias("labelled"),
            F.try_divide(true_positives, flagged_scanners).alias("label_precision"),
            F.try_divide(true_positives, F.sum("labelled")).alias("label_recall"),
        )
    )
