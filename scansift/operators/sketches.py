"""Approximate distinct counts using HyperLogLog sketches, which are mergeable at any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.functions.ports import (
    join_ports,
    port_array,
    intersect_ports,
    split_ports,
)
from scansift.operators.feed import with_event_date

# 2**14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
REGISTER_BITS = 14


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, REGISTER_BITS)


def _estimate(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on insertion order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def port_diversity(baskets: DataFrame, by: str) -> DataFrame:
    """Count ``scanners`` exactly and estimate ``distinct_ports`` and ``distinct_sets`` by group."""
    set_hash = F.when(
        F.size("ports") > 0, F.xxhash64(join_ports(F.sort_array("ports")))
    )
    basket_ports = baskets.withColumn("whole_set", set_hash).select(
        by,
        "scanners",
        "whole_set",
        F.posexplode_outer("ports").alias("position", "port"),
    )
    first_row_weight = F.when(F.coalesce("position", F.lit(0)) == 0, F.col("scanners"))
    return basket_ports.groupBy(by).agg(
        F.sum(first_row_weight).alias("scanners"),
        _estimate(_sketch("port")).alias("distinct_ports"),
        _estimate(_sketch("whole_set")).alias("distinct_sets"),
    )


def trailing_port_reach(
    feed: DataFrame, ports: Sequence[str], window_days: int = 7
) -> DataFrame:
    """Estimate rolling distinct ``scanners`` for each reported ``day`` and requested ``port``.

    Each report is added to one daily sketch per port. A window is the union of the sketches from
    the last ``window_days`` days.
    """
    reports = with_event_date(feed)
    daily_sketches = (
        reports.withColumn("port", F.explode(intersect_ports(split_ports(), ports)))
        .groupBy("day", "port")
        .agg(_sketch("scanner_id").alias("sketch"))
    )
    rolling_counts = (
        daily_sketches.withColumn(
            "day", F.explode(F.sequence("day", F.date_add("day", window_days - 1)))
        )
        .groupBy("day", "port")
        .agg(_estimate(F.hll_union_agg("sketch")).alias("scanners"))
    )
    day_port_grid = (
        reports.select("day")
        .distinct()
        .withColumn("port", F.explode(port_array(ports)))
    )
    return day_port_grid.join(rolling_counts, ["day", "port"], "left").fillna(
        {"scanners": 0}
    )
