"""Exact Jaccard similarity joins on port sets, without comparing all pairs.

``sets`` always has the columns ``set_id``, ``ports`` (in byte order), ``size`` and ``scanners``.

Two small sets are similar if and only if they share a large enough subset, so small sets are joined
on their subsets and need no verification. Large sets have too many subsets and are joined on the
blocking keys from :mod:`scansift.operators.signatures` instead. Near-duplicate partners are grouped
into shells, each of which is compared as a unit.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.functions.numbers import as_fraction, ceil_share
from scansift.functions.ports import join_ports
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.signatures import generate_blocking_keys, complementary_roles
from scansift.scratch import materialize

SMALL_SIZE = 12

# Building shells only pays off if some key is shared by more than this many partners.
SHELLS_FROM = 500


def min_required_overlap(
    size: Column, partner_size: Column, threshold: float
) -> Column:
    """Return how many ports two sets of these sizes must share to reach ``threshold``."""
    similarity = as_fraction(threshold)
    return ceil_share(size + partner_size, similarity / (1 + similarity))


def generate_candidate_subsets(sets: DataFrame, threshold: float) -> DataFrame:
    """Enumerate the subsets that each small set could share with a similar set.

    Returns ``set_id``, ``size``, ``shared`` (the subset's size) and ``subset`` (as a string).
    """
    min_fraction = as_fraction(threshold)
    masks_by_size = [
        [mask for mask in range(1, 2**size) if mask.bit_count() >= min_fraction * size]
        for size in range(SMALL_SIZE + 1)
    ]
    masks = F.from_json(F.lit(json.dumps(masks_by_size)), "array<array<int>>")[
        F.col("size")
    ]
    subset_ports = F.filter(
        "ports", lambda _, position: F.getbit("mask", position) == 1
    )
    return (
        sets.filter(F.col("size").between(1, SMALL_SIZE))
        .withColumn("mask", F.explode(masks))
        .withColumn("shared", F.bit_count("mask"))
        .select("set_id", "size", "shared", join_ports(subset_ports).alias("subset"))
    )


def with_partner_sizes(subsets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per subset and small ``partner_size`` whose ``needed`` overlap it reaches."""
    return (
        subsets.withColumn(
            "partner_size", F.explode(F.sequence("shared", F.lit(SMALL_SIZE)))
        )
        .withColumn(
            "needed",
            min_required_overlap(F.col("size"), F.col("partner_size"), threshold),
        )
        .filter(F.col("shared") >= F.col("needed"))
    )


@dataclass(frozen=True)
class Matches:
    """Similarity search results for pairs in which at least one set is large.

    A set is similar to all ``members`` (``shell``, ``partner_id``) of its ``certain`` shells
    (``set_id``, ``shell``). Its ``candidates`` (``set_id``, ``partner_id``) still need
    verification. No partner is listed twice for a set.
    """

    members: DataFrame
    certain: DataFrame
    candidates: DataFrame


class LargeSetIndex:
    """Blocking key index over sets that are large or could be similar to a large set."""

    def __init__(self, sets: DataFrame, threshold: float) -> None:
        self._threshold = threshold
        size = F.col("size")
        self._sets = Lookup.of(
            sets.filter(size >= ceil_share(F.lit(SMALL_SIZE + 1), threshold))
        )
        self._keys = materialize(
            generate_blocking_keys(self._sets.table, threshold, SMALL_SIZE)
        )

    def search(
        self, seeking: Column, offered: Column, one_is_enough: bool = False
    ) -> Matches:
        """Match query sets that satisfy ``seeking`` against partners that satisfy ``offered``.

        With ``one_is_enough``, a set that has a ``certain`` shell gets no candidates.
        """
        queries = self._keys.filter(seeking)
        partners = self._keys.filter(offered)
        if (
            partners.groupBy("key")
            .count()
            .filter(F.col("count") > SHELLS_FROM)
            .isEmpty()
        ):
            empty_shells = queries.select("set_id", F.lit("").alias("shell")).limit(0)
            members = empty_shells.withColumnRenamed("set_id", "partner_id")
            return Matches(members, empty_shells, self._candidates(queries, partners))

        shells = self._shells(partners)
        members = shells.select("shell", F.col("set_id").alias("partner_id"))
        shell_matches = materialize(self._bound(queries, partners, shells))
        certain = shell_matches.filter("is_certain").select("set_id", "shell")
        uncertain = shell_matches.filter(~F.col("is_certain"))
        if one_is_enough:
            uncertain = uncertain.join(certain, "set_id", "left_anti")
        candidates = join_lookup(uncertain, members, ["shell"]).select(
            "set_id", "partner_id"
        )
        return Matches(members, certain, candidates)

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs against the indexed sets. See :func:`verified`."""
        return verified(candidates, self._sets, self._threshold)

    def _candidates(self, queries: DataFrame, partners: DataFrame) -> DataFrame:
        """Return (``set_id``, ``partner_id``) pairs that match on a key and may overlap enough."""
        partner_keys = partners.select(
            "key",
            F.col("role").alias("partner_role"),
            F.col("set_id").alias("partner_id"),
            F.col("size").alias("partner_size"),
            F.col("remaining").alias("partner_remaining"),
        )
        query_keys = queries.withColumn(
            "partner_role", F.explode(complementary_roles(F.col("role")))
        )
        required_overlap = min_required_overlap(
            F.col("size"), F.col("partner_size"), self._threshold
        )
        return (
            join_lookup(query_keys, partner_keys, ["key", "partner_role"])
            .filter(F.least("remaining", "partner_remaining") >= required_overlap)
            .select("set_id", "partner_id")
            .distinct()
        )

    def _shells(self, partners: DataFrame) -> DataFrame:
        """Assign each partner to a ``shell`` of sets with the same size, pivot and pivot overlap.

        The most common set for each key is a candidate pivot. Each set uses the most common similar
        candidate as its pivot, falling back to itself, so near-duplicates end up in a few shells.
        """
        most_common = F.max(
            F.struct("scanners", "set_id", "size", "role", "remaining")
        ).alias("leader")
        pivot_candidates = (
            partners.groupBy("key").agg(most_common).select("key", "leader.*")
        )
        similar_pairs = self.verified(self._candidates(partners, pivot_candidates))
        pivot_matches = similar_pairs.select(
            "set_id", "size", "partner_scanners", "partner_id", "shared"
        )
        self_matches = partners.select("set_id", "size", F.lit(0), "set_id", "size")
        pivot = F.max(F.struct("partner_scanners", "partner_id", "shared")).alias(
            "pivot"
        )
        assignments = (
            pivot_matches.union(self_matches).groupBy("set_id", "size").agg(pivot)
        )
        return materialize(
            assignments.select(
                "set_id",
                F.concat_ws("/", "size", "pivot.shared", "pivot.partner_id").alias(
                    "shell"
                ),
                F.col("pivot.partner_id").alias("pivot_id"),
                F.col("pivot.shared").alias("kept"),
                (F.col("size") - F.col("pivot.shared")).alias("added"),
            )
        )

    def _bound(
        self, queries: DataFrame, partners: DataFrame, shells: DataFrame
    ) -> DataFrame:
        """Return each set's candidate shells, flagged ``is_certain`` if every member must match.

        A set's overlap with the pivot gives lower and upper bounds on its overlap with any member.
        """
        shell = F.struct("shell", "pivot_id", "kept", "added").alias("set_id")
        shell_keys = (
            partners.join(shells, "set_id")
            .groupBy(shell, "size", "key", "role")
            .agg(F.max("remaining").alias("remaining"))
        )
        candidates = self._candidates(queries, shell_keys).select(
            "set_id", "partner_id.*"
        )
        pivot_overlaps = _with_overlap(
            candidates.withColumnRenamed("pivot_id", "partner_id"), self._sets
        )

        size, shared, kept, added = map(F.col, ["size", "shared", "kept", "added"])
        lower_bound = shared + kept - F.size("partner_ports")
        upper_bound = F.least(shared, kept) + F.least(size - shared, added)
        required_overlap = min_required_overlap(size, kept + added, self._threshold)
        feasible = pivot_overlaps.filter(upper_bound >= required_overlap)
        return feasible.select(
            "set_id", "shell", (lower_bound >= required_overlap).alias("is_certain")
        )


def verified(candidates: DataFrame, sets: Lookup, threshold: float) -> DataFrame:
    """Filter to similar pairs, adding the set's columns, ``partner_ports`` and ``similarity``."""
    size = F.col("size")
    partner_size = F.size("partner_ports")
    shared = F.col("shared")
    return (
        _with_overlap(candidates, sets)
        .filter(shared >= min_required_overlap(size, partner_size, threshold))
        .withColumn("similarity", shared / (size + partner_size - shared))
    )


def _with_overlap(candidates: DataFrame, sets: Lookup) -> DataFrame:
    partners = sets.select(
        F.col("set_id").alias("partner_id"),
        F.col("ports").alias("partner_ports"),
        F.col("scanners").alias("partner_scanners"),
    )
    pairs = partners.join(sets.join(candidates, ["set_id"]), ["partner_id"])
    return pairs.withColumn(
        "shared", F.size(F.array_intersect("ports", "partner_ports"))
    )
