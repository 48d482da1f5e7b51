"""Daily trends in the feed: port surges, emerging pairs and vocabulary drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.numbers import Support, exceeds_share
from scansift.functions.ports import port_array, split_ports
from scansift.operators.baskets import (
    TOP_PORTS,
    GroupPopulations,
    count_scanners,
    explode_ports_with_total,
    port_ranking_order,
    port_counts,
    weighted_baskets,
)
from scansift.operators.feed import with_event_date, deduplicate_reports
from scansift.operators.joins import join_lookup
from scansift.operators.pairs import PAIR, PairCounter, pair_support
from scansift.operators.ranking import top_n_per_group
from scansift.schemas import PORTS_COLUMN
from scansift.scratch import materialize

SURGE_SUPPORT = Support(share=0.01, at_least=5)
EMERGING_SUPPORT = Support(share=0.005, at_least=5)


def _explode_daily_ports(feed: DataFrame) -> DataFrame:
    """Explode each dated report to (``day``, ``scanner_id``, ``port``), plus a null-port row."""
    return with_event_date(feed).select(
        "day", "scanner_id", explode_ports_with_total(split_ports()).alias("port")
    )


def _daily_port_scanners(feed: DataFrame) -> DataFrame:
    """Count distinct ``scanners`` per ``day`` and ``port``, and per day as ``population``."""
    scanners = F.count_distinct("scanner_id").alias("scanners")
    counts = materialize(
        _explode_daily_ports(feed).groupBy("day", "port").agg(scanners)
    )
    return GroupPopulations(counts, ["day"]).attach(counts.dropna(subset="port"))


def port_surges(
    feed: DataFrame,
    support: Support = SURGE_SUPPORT,
    factor: float = 3,
    window_days: int = 7,
) -> DataFrame:
    """Find days on which a frequent port's ``scanners`` exceeds ``factor`` times its ``baseline``.

    The baseline is the mean over the preceding ``window_days`` calendar days, with missing days
    counted as 0. Days without a full window of history are skipped.
    """
    first_day = with_event_date(feed).agg(F.min("day")).first()[0]
    baseline_window = (
        Window.partitionBy("port")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-window_days, -1)
    )
    scanners = F.col("scanners")
    trailing_total = F.col("earlier")
    return (
        _daily_port_scanners(feed)
        .withColumn(
            "earlier", F.coalesce(F.sum(scanners).over(baseline_window), F.lit(0))
        )
        .filter(F.datediff("day", F.lit(first_day)) >= window_days)
        .filter(scanners >= support.min_count(F.col("population")))
        .filter(exceeds_share(scanners * window_days, trailing_total, factor))
        .select(
            "day", "port", scanners, (trailing_total / window_days).alias("baseline")
        )
    )


def emerging_pairs(
    feed: DataFrame,
    base_baskets: DataFrame,
    support: Support = EMERGING_SUPPORT,
    factor: float = 3,
) -> DataFrame:
    """Find frequent pairs per ``day`` whose ``support`` exceeds ``factor`` times ``base_support``.

    Each scanner counts once per day, with all ports from that day's reports. ``base_baskets`` holds
    the baskets of the baseline day. Infrequent ports are filtered out before a scanner's reports
    are aggregated, which keeps the busiest scanner's basket small.
    """
    min_count = support.min_count(F.col("population"))
    frequent_ports = _daily_port_scanners(feed).filter(F.col("scanners") >= min_count)
    baskets = (
        join_lookup(
            _explode_daily_ports(feed), frequent_ports.drop("scanners"), ["day", "port"]
        )
        .groupBy("day", "population", "scanner_id")
        .agg(
            F.sort_array(F.collect_set("port")).alias("ports"),
            F.lit(1).alias("scanners"),
        )
    )
    pairs = materialize(PairCounter(baskets, ["day", "population"]).frequent(min_count))

    base_baskets = materialize(base_baskets)
    base_population = max(count_scanners(base_baskets), 1)
    base_counts = pair_support(base_baskets, pairs).select(
        *PAIR, F.col("scanners").alias("base_scanners")
    )
    scanners = F.col("scanners")
    population = F.col("population")
    base_scanners = F.coalesce("base_scanners", F.lit(0))
    # Cast to decimal because the cross-multiplied counts overflow a bigint on large tables.
    is_emerging = exceeds_share(
        scanners.cast("decimal(19, 0)") * base_population,
        base_scanners.cast("decimal(19, 0)") * population,
        factor,
    )
    return (
        pairs.join(base_counts, PAIR, "left")
        .filter(is_emerging)
        .select(
            "day",
            *PAIR,
            scanners,
            (scanners / population).alias("support"),
            (base_scanners / base_population).alias("base_support"),
        )
    )


def build_daily_baskets(feed: DataFrame, label: str | None = None) -> DataFrame:
    """Aggregate dated reports into baskets per ``day``. Each report adds 1 to ``scanners``."""
    reports = deduplicate_reports(
        with_event_date(feed), "day", PORTS_COLUMN, *([label] if label else [])
    )
    return weighted_baskets(reports, ["day"], label)


def rank_daily_top_ports(counts: DataFrame, n: int = TOP_PORTS) -> DataFrame:
    """Return each day's top ``n`` ports and their ``rank``, given daily port counts."""
    return top_n_per_group(counts, ["day"], n, port_ranking_order())


def compute_vocabulary_drift(
    feed: DataFrame, vocabulary: Sequence[str], n: int = TOP_PORTS
) -> DataFrame:
    """Compare each day's top ``n`` ports with the vocabulary.

    Returns, per ``day``, the number of ``reports`` and how many are ``covered`` by the vocabulary.
    ``entered`` lists the top ports that are not in the vocabulary, and ``dropped`` the reverse.
    """
    baskets = materialize(build_daily_baskets(feed))
    vocabulary_ports = port_array(vocabulary)
    covered = F.when(
        F.arrays_overlap("ports", vocabulary_ports), F.col("scanners")
    ).otherwise(0)
    daily_coverage = baskets.groupBy("day").agg(
        F.sum("scanners").alias("reports"), F.sum(covered).alias("covered")
    )
    ranked_ports = rank_daily_top_ports(port_counts(baskets, ["day"]), n)
    daily_top_ports = ranked_ports.groupBy("day").agg(
        F.collect_list("port").alias("top")
    )
    top_ports = F.coalesce("top", port_array([]))
    return daily_coverage.join(daily_top_ports, "day", "left").select(
        *daily_coverage.columns,
        F.sort_array(F.array_except(top_ports, vocabulary_ports)).alias("entered"),
        F.sort_array(F.array_except(vocabulary_ports, top_ports)).alias("dropped"),
    )
