"""Exact counting of port pairs in weighted baskets.

A full port scan contains two billion pairs, so pairs are enumerated only for narrow baskets.
Wide baskets are probed for candidate pairs instead, at a cost proportional to the basket width
plus the number of candidates. No basket is dropped or truncated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.operators.baskets import (
    keep_ports,
    port_counts,
    sum_weights,
    weight_columns,
    with_row_id,
)
from scansift.operators.joins import Lookup
from scansift.scratch import materialize
from scansift.session import get_shuffle_partitions

PAIR = ["port_a", "port_b"]
NARROW_WIDTH = 128


class PairCounter:
    """Counts port pairs in aggregated baskets, grouped by ``keys``.

    Each basket's ports must be sorted in byte order so that ``port_a`` precedes ``port_b`` in
    every pair. Pairs passed to a method must be distinct within their group.
    """

    def __init__(self, baskets: DataFrame, keys: Sequence[str] = ()) -> None:
        self._keys = list(keys)
        self._carried = ["basket", *keys, *weight_columns(baskets)]
        aggregated = with_row_id(sum_weights(baskets, *keys, "ports"), "basket")
        self.widest: int = aggregated.select(F.max(F.size("ports"))).first()[0] or 0
        self._narrow = aggregated.filter(F.size("ports").between(2, NARROW_WIDTH))
        self._wide = aggregated.filter(F.size("ports") > NARROW_WIDTH)

    def frequent(self, min_count: Column) -> DataFrame:
        """Return pairs with a scanner count of at least ``min_count``, an expression over keys."""
        counts = self._count(_explode_pairs(self._narrow))
        if self.widest > NARROW_WIDTH:
            counts = materialize(counts)
            on = [*self._keys, *PAIR]
            candidates = Lookup.of(self._candidates(counts, min_count))
            wide_matches = self._probe_wide(candidates).select(counts.columns)
            counts = self._count(
                candidates.join(counts, on, "left_semi").unionByName(wide_matches)
            )
        return counts.filter(F.col("scanners") >= min_count)

    def support(self, pairs: DataFrame) -> DataFrame:
        """Sum basket weights for each given pair, omitting pairs that never occur."""
        return self._count(self._held(pairs))

    def partners_held(self, pairs: DataFrame) -> DataFrame:
        """Collect the matching pairs' ``port_b`` into ``ports``, per basket and ``port_a``."""
        partners = F.sort_array(F.collect_list("port_b")).alias("ports")
        matches = self._held(pairs, counts=pairs.withColumnRenamed("scanners", "count"))
        return matches.groupBy(*self._carried, "port_a").agg(partners).drop("basket")

    def _held(self, pairs: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Return one row for each occurrence of a given pair in a basket."""
        lookup = Lookup.of(pairs)
        columns = [*self._carried, *PAIR]
        hits = lookup.join(
            _explode_pairs(self._narrow), [*self._keys, *PAIR], "left_semi", counts
        )
        if self.widest <= NARROW_WIDTH:
            return hits.select(columns)
        return hits.select(columns).union(self._probe_wide(lookup).select(columns))

    def _probe_wide(self, candidates: Lookup) -> DataFrame:
        port_a_matches = candidates.select(*self._keys, *PAIR).join(
            self._wide_ports("port_a"), [*self._keys, "port_a"]
        )
        return port_a_matches.join(
            self._wide_ports("port_b"), ["basket", "port_b"], "left_semi"
        )

    def _wide_ports(self, name: str) -> DataFrame:
        return self._wide.select(*self._carried, F.explode("ports").alias(name))

    def _count(self, occurrences: DataFrame) -> DataFrame:
        return sum_weights(occurrences, *self._keys, *PAIR)

    def _candidates(self, narrow_counts: DataFrame, min_count: Column) -> DataFrame:
        """Return every pair that could be frequent once wide baskets are included.

        A pair's support in the wide baskets is bounded by that of its less frequent port. A
        frequent pair therefore either has narrow-basket support within that bound of
        ``min_count``, or has two ports that are both frequent in the wide baskets alone.
        """
        wide_counts = port_counts(self._wide, self._keys).select(
            *self._keys, "port", F.col("scanners").alias("swept")
        )
        lookup = Lookup.of(wide_counts)
        on = [*self._keys, "port"]
        pruned_counts = narrow_counts
        for port_col in PAIR:
            pruned_counts = (
                lookup.join(
                    pruned_counts.withColumn("port", F.col(port_col)), on, "left"
                )
                .filter(F.col("scanners") + F.coalesce("swept", F.lit(0)) >= min_count)
                .drop("port", "swept")
            )
        candidates = pruned_counts.select(*self._keys, *PAIR)

        is_frequent_in_wide = F.col("swept") >= min_count
        if lookup.table.filter(is_frequent_in_wide).isEmpty():
            return candidates
        pruned_baskets = (
            lookup.join(self._wide_ports("port"), on)
            .filter(is_frequent_in_wide)
            .groupBy(*self._carried)
            .agg(F.sort_array(F.collect_list("port")).alias("ports"))
        )
        pair_counts = self._count(_explode_pairs(self._strips(pruned_baskets)))
        wide_pairs = pair_counts.filter(F.col("scanners") >= min_count).select(
            candidates.columns
        )
        return candidates.union(wide_pairs).distinct()

    def _strips(self, baskets: DataFrame) -> DataFrame:
        """Explode baskets into suffixes starting every ``NARROW_WIDTH`` ports, and repartition."""
        starts = F.sequence(F.lit(1), F.size("ports"), F.lit(NARROW_WIDTH))
        suffixes = (
            sum_weights(baskets, *self._keys, "ports")
            .withColumn("start", F.explode(starts))
            .withColumn("ports", F.slice("ports", F.col("start"), F.size("ports")))
        )
        num_partitions = get_shuffle_partitions(baskets.sparkSession)
        return sum_weights(
            suffixes.repartition(num_partitions, *self._keys, "ports"),
            *self._keys,
            "ports"
        )


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    """Return a row per pair whose ``port_a`` is among a basket's first ``NARROW_WIDTH`` ports."""
    port_a = F.posexplode(F.slice("ports", 1, NARROW_WIDTH)).alias("position", "port_a")
    suffix = F.slice("ports", F.col("position") + 2, F.size("ports"))
    return (
        baskets.select("*", port_a)
        .withColumn("port_b", F.explode(suffix))
        .drop("ports")
    )


def pair_support(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum weights across all baskets for each given pair, omitting pairs that never occur."""
    pairs = materialize(pairs.select(*PAIR).distinct())
    pair_ports = pairs.select(F.explode(F.array(*PAIR)).alias("port"))
    return PairCounter(keep_ports(baskets, pair_ports)).support(pairs)
