"""Density-based clustering (DBSCAN) of port patterns using Jaccard similarity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.numbers import Support
from scansift.functions.ports import join_ports, intersect_ports
from scansift.operators.baskets import TOP_PORTS, count_scanners, sum_weights, top_ports
from scansift.operators.components import connected_components
from scansift.operators.joins import join_lookup
from scansift.operators.similarity import (
    LargeSetIndex,
    generate_candidate_subsets,
    with_partner_sizes,
)
from scansift.scratch import materialize

CORE_SUPPORT = Support(share=0.005, at_least=5)


def _hub(prefix: Column | str, key_column: str) -> Column:
    return F.concat_ws(":", F.lit(prefix), key_column).alias("hub")


@dataclass(frozen=True)
class Neighbourhoods:
    """A neighbour graph stored as groups of sets (hubs) instead of explicit pairs.

    A hub's ``members`` are all small sets of a given size that contain a given subset. ``reaches``
    maps a set to a hub if sharing that subset makes every member its neighbour. A neighbour usually
    appears in several such hubs, whose inclusion-exclusion coefficients (``factor``) sum to 1 so it
    is counted once. For pairs involving a large set, a hub is either a group of near-duplicates (a
    shell) or a single neighbour.
    """

    members: DataFrame
    reaches: DataFrame

    @classmethod
    def of(cls, sets: DataFrame, threshold: float) -> "Neighbourhoods":
        subsets = generate_candidate_subsets(sets, threshold)
        overlap = F.col("shared")
        min_overlap = F.col("needed")
        binomial = F.factorial(overlap - 1) / (
            F.factorial(min_overlap - 1) * F.factorial(overlap - min_overlap)
        )
        factor = (
            (F.pow(-1, overlap - min_overlap) * binomial).cast("long").alias("factor")
        )
        unit_factor = F.lit(1).alias("factor")

        large_set_index = LargeSetIndex(sets, threshold)
        matches = large_set_index.search(seeking=F.lit(True), offered=F.lit(True))
        verified_pairs = large_set_index.verified(matches.candidates)
        members = [
            subsets.select("set_id", _hub(F.col("size"), "subset")),
            matches.members.select(
                F.col("partner_id").alias("set_id"), _hub("shell", "shell")
            ),
            sets.select("set_id", _hub("single", "set_id")),
        ]
        sized_subsets = with_partner_sizes(subsets, threshold)
        reaches = [
            sized_subsets.select(
                "set_id", _hub(F.col("partner_size"), "subset"), factor
            ),
            matches.certain.select("set_id", _hub("shell", "shell"), unit_factor),
            verified_pairs.select("set_id", _hub("single", "partner_id"), unit_factor),
        ]
        return cls(materialize(union_all(members)), materialize(union_all(reaches)))

    def total(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over each set's neighbours, given values keyed by ``set_id``."""
        hubs = (
            self.members.join(values, "set_id")
            .groupBy("hub")
            .agg(F.sum("value").alias("value"))
        )
        weighted_sum = F.sum(F.col("factor") * F.col("value")).alias("value")
        return (
            join_lookup(self.reaches, hubs, ["hub"]).groupBy("set_id").agg(weighted_sum)
        )

    def lowest(self, values: DataFrame) -> DataFrame:
        """Return each set's minimum neighbour ``value``, given values keyed by ``set_id``."""
        min_value = F.min("value").alias("value")
        hubs = self.members.join(values, "set_id").groupBy("hub").agg(min_value)
        return join_lookup(self.reaches, hubs, ["hub"]).groupBy("set_id").agg(min_value)

    def links(self, set_ids: DataFrame) -> DataFrame:
        """Return edges that preserve connectivity among ``set_ids`` without listing every pair.

        A set adjacent to a hub connects all its members, so the set and the members are each
        linked to the member with the minimum ID.
        """
        members = self.members.join(set_ids, "set_id", "left_semi")
        reaches = self.reaches.join(set_ids, "set_id", "left_semi").drop("factor")
        hub_roots = members.groupBy("hub").agg(F.min("set_id").alias("first"))
        reachable = hub_roots.join(reaches.select("hub").distinct(), "hub")
        return join_lookup(members.unionByName(reaches), reachable, ["hub"]).select(
            "set_id", "first"
        )


def density_clusters(
    baskets: DataFrame,
    similarity: float = 2 / 3,
    support: Support = CORE_SUPPORT,
    n_ports: int = TOP_PORTS,
) -> DataFrame:
    """Return ``scanners``, ``role`` and ``cluster`` for each nonempty ``pattern`` of top ports.

    A pattern is a core point if it and its neighbours together meet the minimum support. Connected
    core points form a cluster, identified by its minimum core pattern. A non-core neighbour of a
    core point is a border point and joins the adjacent cluster with the minimum ID. All other
    patterns are noise and have a null cluster.
    """
    baskets = materialize(baskets)
    min_count = support.min_count(F.lit(count_scanners(baskets)))
    pattern = intersect_ports("ports", top_ports(baskets, n_ports)).alias("ports")
    sets = materialize(
        sum_weights(baskets, pattern)
        .withColumns({"set_id": join_ports("ports"), "size": F.size("ports")})
        .filter(F.col("size") > 0)
    )
    neighbourhoods = Neighbourhoods.of(sets, similarity)

    density = neighbourhoods.total(
        sets.select("set_id", F.col("scanners").alias("value"))
    )
    cores = materialize(density.filter(F.col("value") >= min_count).select("set_id"))
    clusters = materialize(
        connected_components(neighbourhoods.links(cores)).toDF("set_id", "value")
    )
    # Adjacent core points share a cluster, so the minimum assigns both core and border points.
    assignments = neighbourhoods.lowest(clusters).withColumnRenamed("value", "cluster")

    role = F.when(F.col("is_core"), "core").when(F.col("cluster").isNotNull(), "border")
    return (
        sets.join(assignments, "set_id", "left")
        .join(cores.withColumn("is_core", F.lit(True)), "set_id", "left")
        .select(
            F.col("set_id").alias("pattern"),
            "scanners",
            role.otherwise("noise").alias("role"),
            "cluster",
        )
    )
