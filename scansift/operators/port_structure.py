"""Port co-occurrence analysis: correlations, PCA, port families and greedy set cover."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.functions.numbers import Support, ceil_share
from scansift.functions.ports import port_array, intersect_ports
from scansift.operators.baskets import (
    TOP_PORTS,
    explode_ports_with_total,
    port_ranking_order,
    port_counts,
    sum_weights,
)
from scansift.operators.components import connected_components
from scansift.operators.itemsets import frequent_sets, sets_as_columns
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.pairs import PAIR
from scansift.scratch import materialize

LINK_SUPPORT = Support(share=0.0001, at_least=5)

# Number of top ports the greedy cover evaluates per pass, from a summary of at most 2**16 counts.
COVER_SHORTLIST = 16


@dataclass(frozen=True, eq=False)
class _Cooccurrence:
    """The total scanner count and port co-occurrence counts, as exact Python integers.

    This is the Gram matrix of the port indicators, so its size depends only on the vocabulary.
    """

    scanners: int
    together: np.ndarray

    @classmethod
    def count(cls, baskets: DataFrame, vocabulary: Sequence[str]) -> "_Cooccurrence":
        patterns = sum_weights(
            baskets, intersect_ports("ports", vocabulary).alias("ports")
        )
        ports = explode_ports_with_total()
        cells = sum_weights(
            patterns.withColumn("port_a", ports).withColumn("port_b", ports), *PAIR
        )
        port_index = {port: index for index, port in enumerate([None, *vocabulary])}
        counts = np.zeros((len(port_index), len(port_index)), dtype=object)
        for cell in cells.collect():
            counts[port_index[cell.port_a], port_index[cell.port_b]] = cell.scanners
        return cls(counts[0, 0], counts[1:, 1:])

    def scatter(self) -> np.ndarray:
        """Return indicator covariance times ``scanners`` squared, without cancellation error."""
        marginals = self.together.diagonal()
        return (self.scanners * self.together - np.outer(marginals, marginals)).astype(
            float
        )


def port_correlations(baskets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the co-occurrence count (``scanners``) and Pearson's ``r`` per vocabulary port pair.

    ``r`` is null if either port is scanned by all scanners or by none.
    """
    ports = sorted(vocabulary)
    counts = _Cooccurrence.count(baskets, ports)
    scatter = counts.scatter()
    denominators = np.sqrt(np.outer(scatter.diagonal(), scatter.diagonal()))
    rows = []
    for a, b in combinations(range(len(ports)), 2):
        r = scatter[a, b] / denominators[a, b] if denominators[a, b] else None
        rows.append((ports[a], ports[b], counts.together[a, b], r))
    schema = "port_a string, port_b string, scanners bigint, r double"
    return create_local_df(baskets.sparkSession, rows, schema)


def principal_components(
    baskets: DataFrame, vocabulary: Sequence[str], n: int = 10
) -> DataFrame:
    """Compute the top ``n`` principal components of the unscaled port indicators.

    Returns one row per ``component`` and ``port``. As in MLlib's ``PCA``, Spark aggregates the
    covariance and only that small matrix is decomposed on the driver. Unlike MLlib, this uses
    aggregated baskets rather than one vector per scanner. Each component's largest-magnitude
    loading is positive.
    """
    counts = _Cooccurrence.count(baskets, vocabulary)
    covariance = counts.scatter() / max(counts.scanners * (counts.scanners - 1), 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    total_variance = covariance.trace()
    rows = []
    for component, index in enumerate(np.argsort(-eigenvalues)[:n], start=1):
        eigenvector = eigenvectors[:, index]
        variance = max(eigenvalues[index], 0.0)
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        variance_ratio = variance / total_variance if total_variance else None
        for port, loading in zip(vocabulary, loadings, strict=True):
            rows.append((component, port, loading, variance, variance_ratio))
    schema = "component int, port string, loading double, variance double, variance_share double"
    return create_local_df(baskets.sparkSession, rows, schema)


def port_links(
    baskets: DataFrame, support: Support = LINK_SUPPORT, min_jaccard: float = 0.1
) -> DataFrame:
    """Return frequent port pairs whose scanner sets have Jaccard similarity >= ``min_jaccard``."""
    itemsets = frequent_sets(baskets, support, max_size=2)
    lookup = Lookup.of(sets_as_columns(itemsets, "port").select("port", "scanners"))
    pairs = sets_as_columns(itemsets, *PAIR)
    for name in PAIR:
        counts = lookup.select(
            F.col("port").alias(name), F.col("scanners").alias(f"with_{name}")
        )
        pairs = counts.join(pairs, [name])
    union_size = F.col("with_port_a") + F.col("with_port_b") - F.col("scanners")
    return pairs.filter(
        F.col("scanners") >= ceil_share(union_size, min_jaccard)
    ).select(*PAIR)


def port_families(links: DataFrame) -> DataFrame:
    """Group linked ports into families (connected components).

    Columns: ``port``, ``links`` (its degree), ``family`` (the component's first port) and
    ``family_size``.
    """
    links = materialize(links)
    endpoints = links.select(F.explode(F.array(*PAIR)).alias("port"))
    degrees = endpoints.groupBy("port").agg(F.count("*").cast("int").alias("links"))
    members = connected_components(links).toDF("port", "family")
    sizes = members.groupBy("family").agg(F.count("*").cast("int").alias("family_size"))
    return join_lookup(degrees.join(members, "port"), sizes, ["family"])


def greedy_port_cover(baskets: DataFrame, max_ports: int = TOP_PORTS) -> DataFrame:
    """Select ports greedily, each time taking the one that covers the most uncovered scanners.

    Columns: ``step``, ``port``, ``gained`` (newly covered scanners) and ``covered`` (cumulative).
    Each pass over the uncovered baskets can select several ports.
    """
    uncovered = baskets.select("ports", "scanners")
    rows, covered = [], 0
    while len(rows) < max_ports:
        uncovered = materialize(uncovered)
        selected = _pick_from_shortlist(uncovered)[: max_ports - len(rows)]
        if not selected:
            break
        for port, gain in selected:
            covered += gain
            rows.append((len(rows) + 1, port, gain, covered))
        selected_ports = port_array([port for port, _ in selected])
        uncovered = uncovered.filter(~F.arrays_overlap("ports", selected_ports))
    schema = "step int, port string, gained bigint, covered bigint"
    return create_local_df(baskets.sparkSession, rows, schema)


def _pick_from_shortlist(baskets: DataFrame) -> list[tuple[str, int]]:
    """Return the next greedy ``(port, gain)`` selections that the top ports alone determine.

    Marginal gains never increase, so the best shortlisted port is the best overall as long as it
    outranks the initial gain of the best port outside the shortlist.
    """
    top_ports = (
        port_counts(baskets).orderBy(*port_ranking_order()).take(COVER_SHORTLIST + 1)
    )
    if not top_ports:
        return []
    bits = {row.port: 1 << bit for bit, row in enumerate(top_ports[:COVER_SHORTLIST])}
    cutoff = next(
        ((-row.scanners, row.port) for row in top_ports[COVER_SHORTLIST:]), (0, "")
    )

    mask = sum(
        F.array_contains("ports", port).cast("int") * bit for port, bit in bits.items()
    )
    summary = sum_weights(baskets, mask.alias("mask")).toArrow()
    masks, weights = summary["mask"].to_numpy(), summary["scanners"].to_numpy()
    selected = []
    while True:
        best = min(
            (-int(weights[(masks & bit) > 0].sum()), port) for port, bit in bits.items()
        )
        if best > cutoff:
            return selected
        selected.append((best[1], -best[0]))
        weights = np.where(masks & bits[best[1]], 0, weights)
