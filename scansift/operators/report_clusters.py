"""Assigning feed reports to clusters and counting scanner transitions between clusters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.ports import intersect_ports
from scansift.operators.centers import CenterModel
from scansift.operators.feed import with_event_date, deduplicate_reports
from scansift.operators.selection import with_ports
from scansift.scratch import materialize
from scansift.session import get_shuffle_partitions

REPORT_ORDER = ["scanner_id", "seen_at", "report_id"]

# A scanner is a hot key if its rows exceed this fraction of an average shuffle partition.
BUSY_TASK_SHARE = 0.25
# Minimum support accepted by Spark's ``freqItems``.
LOWEST_SUPPORT = 1e-4


def score_reports(feed: DataFrame, model: CenterModel) -> DataFrame:
    """Return ``known_ports``, ``other_ports``, ``cluster_id`` and ``distance`` per ``report_id``.

    A high ratio of other ports to known ports means the model's vocabulary covers little of the
    report.
    """
    reports = with_ports(feed).withColumn(
        "known", intersect_ports("ports", model.space.ports)
    )
    return deduplicate_reports(
        model.assign(reports),
        F.size("known").alias("known_ports"),
        (F.size("ports") - F.size("known")).alias("other_ports"),
        "cluster_id",
        "distance",
    )


def cluster_transitions(feed: DataFrame, model: CenterModel) -> DataFrame:
    """Count transitions (``moves``) per ``from_cluster`` and ``to_cluster``.

    ``share`` is the fraction of all transitions that start in ``from_cluster``.

    Most rows are shuffled once, into a window partitioned by scanner. That would sort all rows of
    a hot key in a single task, so those rows are deduplicated and then range-partitioned instead.
    """
    valid_reports = with_event_date(feed).filter(model.space.has_vector())
    is_hot_key = _is_busy(valid_reports)
    columns = "scanner_id", "seen_at", F.col("cluster_id").alias("to_cluster")
    unskewed = model.assign(valid_reports.filter(~is_hot_key)).select(
        "report_id", *columns
    )
    skewed = deduplicate_reports(
        model.assign(valid_reports.filter(is_hot_key)), *columns
    )
    transitions = (
        _with_previous_cluster(unskewed)
        .unionByName(_moves_by_range(skewed))
        .filter(F.col("from_cluster").isNotNull())
        .groupBy("from_cluster", "to_cluster")
        .agg(F.sum("moves").alias("moves"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_cluster"))
    return transitions.withColumn("share", F.col("moves") / total_outgoing)


def _is_busy(feed: DataFrame) -> Column:
    """Return a non-null predicate that matches every hot-key scanner.

    Duplicate reports count toward the threshold. A few false positives are possible.
    """
    key_hash = F.hash("scanner_id")
    support = max(
        BUSY_TASK_SHARE / get_shuffle_partitions(feed.sparkSession), LOWEST_SUPPORT
    )
    return key_hash.isin(
        feed.select(key_hash.alias("key")).freqItems(["key"], support).first()[0]
    )


def _with_previous_cluster(reports: DataFrame) -> DataFrame:
    """Return one row per report with the cluster of the scanner's previous report, if any.

    Duplicate reports are adjacent after sorting, so deduplication needs no extra shuffle.
    """
    window = Window.partitionBy("scanner_id").orderBy(
        "seen_at", "report_id", "to_cluster"
    )

    def equals_lag(column: str) -> Column:
        return F.lag(column).over(window).eqNullSafe(F.col(column))

    transitions = reports.repartition(
        get_shuffle_partitions(reports.sparkSession), "scanner_id"
    ).select(
        F.lag("to_cluster").over(window).alias("from_cluster"),
        "to_cluster",
        (
            equals_lag("seen_at") & equals_lag("report_id") & equals_lag("to_cluster")
        ).alias("is_copy"),
    )
    return (
        transitions.filter(~F.col("is_copy"))
        .drop("is_copy")
        .withColumn("moves", F.lit(1))
    )


def _moves_by_range(reports: DataFrame) -> DataFrame:
    """Compute partial transition counts for deduplicated reports, tolerating skewed scanners.

    Reports are split into evenly sized range partitions, so a scanner may span several.
    Transitions are counted within each partition, and those that cross a boundary are recovered
    from each partition's first and last reports.
    """
    partitioned = (
        reports.repartitionByRange(*REPORT_ORDER)
        .withColumn("range", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(reports.sparkSession), "range")
    )

    window = Window.partitionBy("range").orderBy(*REPORT_ORDER)
    prev_scanner = F.lag("scanner_id").over(window)
    is_first = prev_scanner.isNull()
    is_last = F.lead("scanner_id").over(window).isNull()
    prev_cluster = F.when(
        prev_scanner == F.col("scanner_id"), F.lag("to_cluster").over(window)
    )
    boundary = F.when(
        is_first | is_last, F.struct(*REPORT_ORDER, is_first.alias("opens"))
    )
    transitions = partitioned.select(
        prev_cluster.alias("from_cluster"), "to_cluster", boundary.alias("border")
    )
    counts = materialize(
        transitions.groupBy(*transitions.columns).agg(F.count("*").alias("moves"))
    )

    boundary_window = Window.partitionBy("border.scanner_id").orderBy("border")
    boundary_counts = (
        counts.filter(F.col("border").isNotNull())
        .withColumn("from_cluster", F.lag("to_cluster").over(boundary_window))
        .filter("border.opens")
    )
    return counts.unionByName(boundary_counts).drop("border")
