"""Frequent itemset mining and association rules over ports.

Itemsets are mined by pattern growth (Han, Pei and Yin, 2000): the frequent itemsets that extend a
prefix by two ports are the frequent pairs in the baskets containing that prefix. Each itemset size
therefore needs one grouped pair count, over progressively fewer and smaller baskets. MLlib's
``FPGrowth`` does not support weights, groups or a size limit, and sends all baskets containing a
hot port to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.numbers import (
    DEFAULT_SUPPORT,
    Support,
    ceil_share,
    exceeds_share,
)
from scansift.functions.ports import port_array
from scansift.operators.baskets import (
    GroupPopulations,
    count_scanners,
    explode_ports_with_total,
    keep_ports,
    sum_weights,
    weight_columns,
)
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.pairs import NARROW_WIDTH, PAIR, PairCounter, pair_support
from scansift.scratch import materialize


def frequent_sets(
    baskets: DataFrame,
    support: Support = DEFAULT_SUPPORT,
    max_size: int | None = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Mine each group's frequent itemsets of up to ``max_size`` ports (unlimited if ``None``).

    Output columns: ``by``, ``ports`` (in byte order), ``size``, the basket weights and
    ``population``, the group's scanner count including scanners with no ports.
    """
    if max_size is not None and max_size < 1:
        raise ValueError(f"max_size must be at least 1, got {max_size}.")
    if max_size != 1:
        baskets = materialize(baskets)
    counts = materialize(
        sum_weights(baskets.withColumn("port", explode_ports_with_total()), *by, "port")
    )
    populations = GroupPopulations(counts, by)
    min_count = support.min_count(F.col("population"))
    frequent_items = populations.attach(counts.dropna(subset="port")).filter(
        F.col("scanners") >= min_count
    )

    levels = [frequent_items.withColumn("ports", F.array("port"))]
    if max_size != 1:
        pruned = keep_ports(baskets, frequent_items)
        pruned = (
            _prune_infrequent_ports(pruned, frequent_items, by)
            if by
            else populations.attach(pruned)
        )
        levels += _mine_larger_itemsets(
            pruned, [*by, "population"], min_count, max_size
        )
    columns = [*by, "ports", "size", *weight_columns(baskets), "population"]
    return union_all(
        level.withColumn("size", F.lit(size)).select(columns)
        for size, level in enumerate(levels, start=1)
    )


def _prune_infrequent_ports(
    baskets: DataFrame, frequent_items: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Prune each basket to its group's frequent ports and add the group's ``population``.

    Infrequent ports cannot appear in a frequent itemset. Groups with more than ``NARROW_WIDTH``
    frequent ports are left unpruned, since joining that list to every basket is too expensive.
    """
    group_ports = F.when(F.count("*") <= NARROW_WIDTH, F.collect_list("port"))
    groups = frequent_items.groupBy(*by, "population").agg(group_ports.alias("_own"))
    pruned_ports = F.filter(
        "ports", lambda port: F.isnull("_own") | F.array_contains("_own", port)
    )
    return (
        join_lookup(baskets, groups, by).withColumn("ports", pruned_ports).drop("_own")
    )


def _mine_larger_itemsets(
    baskets: DataFrame, keys: Sequence[str], min_count: Column, max_size: int | None
) -> list[DataFrame]:
    """Mine frequent itemsets of two or more ports, returning one DataFrame per size."""
    projected = baskets.withColumn("prefix", port_array([]))
    levels = []
    while True:
        counter = PairCounter(projected, [*keys, "prefix"])
        pairs = materialize(counter.frequent(min_count))
        levels.append(pairs.withColumn("ports", F.concat("prefix", F.array(*PAIR))))
        if len(levels) + 1 == max_size or counter.widest < 3:
            return levels
        projected = counter.partners_held(pairs).withColumn(
            "prefix", F.array_append("prefix", F.col("port_a"))
        )


def frequent_ports(baskets: DataFrame, support: Support = DEFAULT_SUPPORT) -> DataFrame:
    """Return each frequent ``port`` with its weights and ``population``."""
    return sets_as_columns(frequent_sets(baskets, support, max_size=1), "port")


def frequent_pairs(
    baskets: DataFrame, support: Support = DEFAULT_SUPPORT, by: Sequence[str] = ()
) -> DataFrame:
    """Return frequent pairs as ``port_a``, ``port_b``, ``by``, the weights and ``population``."""
    return sets_as_columns(frequent_sets(baskets, support, max_size=2, by=by), *PAIR)


def sets_as_columns(itemsets: DataFrame, *names: str) -> DataFrame:
    """Select itemsets of size ``len(names)`` and unpack their ports into the named columns."""
    ports = (
        F.col("ports")[position].alias(name) for position, name in enumerate(names)
    )
    return (
        itemsets.filter(F.col("size") == len(names))
        .select(*ports, "*")
        .drop("ports", "size")
    )


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode multi-port itemsets to one row per ``removed`` port, with the others in ``rest``."""
    exploded = itemsets.filter(F.col("size") > 1).withColumn(
        "removed", F.explode("ports")
    )
    return exploded.withColumn("rest", F.array_remove("ports", F.col("removed")))


def mark_closed_and_maximal(itemsets: DataFrame) -> DataFrame:
    """Add ``closed`` (no superset has the same count) and ``maximal`` (no superset is frequent).

    ``itemsets`` must be mined without a size limit. Support never increases as an itemset grows,
    so only supersets with one additional port need to be checked.
    """
    supersets = (
        _leave_one_out_subsets(itemsets)
        .groupBy(F.col("rest").alias("ports"))
        .agg(F.max("scanners").alias("best_extension"))
    )
    max_count = F.col("best_extension")
    return (
        itemsets.join(supersets, "ports", "left")
        .withColumns(
            {
                "closed": ~max_count.eqNullSafe(F.col("scanners")),
                "maximal": max_count.isNull(),
            }
        )
        .drop("best_extension")
    )


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Generate association rules from ``antecedent`` ports to a ``consequent`` port.

    Each frequent itemset yields one candidate rule per port. The output also includes ``scanners``
    (the count for the full itemset), ``support``, ``confidence`` and ``lift``.
    """
    counts = Lookup.of(itemsets.select("ports", "scanners").toDF("part", "holders"))
    rules = _leave_one_out_subsets(itemsets)
    for name, subset in {
        "with_rest": F.col("rest"),
        "with_removed": F.array("removed"),
    }.items():
        rules = counts.join(rules.withColumn("part", subset), ["part"])
        rules = rules.withColumnRenamed("holders", name)
    scanners = F.col("scanners")
    population = F.col("population")
    confidence = scanners / F.col("with_rest")
    return rules.filter(
        scanners >= ceil_share(F.col("with_rest"), min_confidence)
    ).select(
        F.col("rest").alias("antecedent"),
        F.col("removed").alias("consequent"),
        scanners,
        (scanners / population).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("with_removed") / population)).alias("lift"),
    )


def label_enriched_itemsets(
    baskets: DataFrame,
    threshold: float,
    support: Support = DEFAULT_SUPPORT,
    max_size: int = 3,
) -> DataFrame:
    """Return frequent itemsets whose labelled fraction (``mirai_ratio``) exceeds ``threshold``.

    ``lift`` is that fraction divided by the labelled fraction of all scanners.
    """
    baskets = materialize(baskets)
    total_labelled = sum_weights(baskets).first()["labelled"]
    labelled = F.col("labelled")
    scanners = F.col("scanners")
    ratio = labelled / scanners
    return (
        frequent_sets(baskets, support, max_size)
        .filter(exceeds_share(labelled, scanners, threshold))
        .withColumn("mirai_ratio", ratio)
        .withColumn(
            "lift",
            F.try_divide(ratio, F.try_divide(F.lit(total_labelled), "population")),
        )
    )


def segment_pairs(baskets: DataFrame, by: str, support: Support) -> DataFrame:
    """Compare the frequent pairs in each segment, such as a country, against all scanners.

    ``share`` is the pair's support within the segment, ``capture`` is the fraction of the pair's
    scanners that belong to the segment, and ``lift`` is ``share`` divided by the overall support.
    Baskets with a null segment count only towards the overall totals.
    """
    baskets = materialize(baskets)
    pairs = frequent_pairs(baskets, support, [by])
    overall = pair_support(baskets, pairs).select(
        *PAIR, F.col("scanners").alias("holders")
    )
    segment_count = F.col("scanners")
    overall_count = F.col("holders")
    share = segment_count / F.col("population")
    return pairs.join(overall, PAIR).select(
        by,
        *PAIR,
        segment_count,
        share.alias("share"),
        (segment_count / overall_count).alias("capture"),
        (share / (overall_count / count_scanners(baskets))).alias("lift"),
    )
