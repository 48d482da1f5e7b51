"""Similarity matching of unlabelled port sets against labelled ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.ports import join_ports
from scansift.operators.baskets import sum_weights
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.similarity import (
    LargeSetIndex,
    generate_candidate_subsets,
    verified,
    with_partner_sizes,
)
from scansift.scratch import materialize


def label_lookalikes(baskets: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return each unlabelled full port set that is similar to a labelled set, with one match.

    Columns: ``ports``, ``scanners``, ``match_ports`` and their Jaccard ``similarity``.

    Only one match is needed, so when a whole group of labelled sets is guaranteed to match, only
    its first set is compared. This keeps the cost of near-duplicates linear rather than quadratic.
    Every match is verified against the actual sets. A match can only be missed if their 64-bit
    ids collide.
    """
    port_sets = Lookup.of(
        sum_weights(baskets, F.sort_array("ports").alias("ports")).withColumns(
            {"set_id": F.xxhash64(join_ports("ports")), "size": F.size("ports")}
        )
    )
    has_label = F.col("labelled") > 0
    large_hits = LargeSetIndex(port_sets.table, threshold).search(
        ~has_label, has_label, one_is_enough=True
    )

    labelled = generate_candidate_subsets(
        port_sets.table.filter(has_label), threshold
    ).withColumnsRenamed({"set_id": "partner_id", "size": "partner_size"})
    unlabelled = generate_candidate_subsets(
        port_sets.table.filter(~has_label), threshold
    )
    queries = with_partner_sizes(unlabelled, threshold).filter(
        F.col("shared") == F.col("needed")
    )
    candidates = union_all(
        [
            _find_first_match(queries, labelled, ["subset", "partner_size"]),
            _find_first_match(large_hits.certain, large_hits.members, ["shell"]),
            large_hits.candidates,
        ]
    )

    best_match = F.max(
        F.struct("similarity", F.col("partner_ports").alias("match_ports"))
    )
    return (
        verified(materialize(candidates), port_sets, threshold)
        .groupBy("ports", "scanners")
        .agg(best_match.alias("best"))
        .select("ports", "scanners", "best.match_ports", "best.similarity")
    )


def _find_first_match(queries: DataFrame, index: DataFrame, on: list[str]) -> DataFrame:
    min_id = F.min("partner_id").alias("partner_id")
    return (
        join_lookup(queries, index.groupBy(on).agg(min_id), on)
        .groupBy("set_id")
        .agg(min_id)
    )
