"""Weighted baskets, the pre-aggregated scanner representation that most operators take as input.

A basket is a row with ``ports`` (an array of distinct ports), ``scanners`` (the number of scanners
with exactly those ports) and optionally ``labelled`` (how many of them have the threat label). Most
scanners share their port list with many others, so pre-aggregating shrinks the data before the
first shuffle and avoids skew by reducing even the most frequent port list to a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.ports import port_array, intersect_ports, split_ports
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.ranking import with_rank
from scansift.schemas import PORTS_COLUMN
from scansift.scratch import materialize

TOP_PORTS = 50
WEIGHTS = ("scanners", "labelled")

INLINE_PORTS_SETTING = "spark.scansift.maxInlinePorts"
DEFAULT_INLINE_PORTS = 4096


def weighted_baskets(
    profiles: DataFrame, by: Sequence[Column | str] = (), label: str | None = None
) -> DataFrame:
    """Aggregate profile rows into baskets, grouping by the ``by`` columns and the port list.

    Rows are grouped on the raw port string, so each distinct port list is parsed only once.
    """
    counts = [F.count("*").alias("scanners")]
    if label:
        counts.append(F.count_if(label).alias("labelled"))
    grouped = profiles.groupBy(*by, PORTS_COLUMN).agg(*counts)
    return grouped.withColumn("ports", split_ports()).drop(PORTS_COLUMN)


def single_baskets(
    profiles: DataFrame, by: Sequence[Column | str] = (), label: str | None = None
) -> DataFrame:
    """Build one basket per profile row, skipping aggregation for high-cardinality ``by`` keys."""
    weights = [F.lit(1).cast("long").alias("scanners")]
    if label:
        weights.append(F.col(label).eqNullSafe(True).cast("long").alias("labelled"))
    return profiles.select(*by, *weights, split_ports().alias("ports"))


def weight_columns(baskets: DataFrame) -> list[str]:
    """Return the names of the weight columns present in ``baskets``."""
    return [name for name in WEIGHTS if name in baskets.columns]


def sum_weights(baskets: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys`` and sum the weight columns."""
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in weight_columns(baskets)
    )
    return baskets.groupBy(*keys).agg(*sums)


def count_scanners(baskets: DataFrame) -> int:
    """Return the total number of scanners across all baskets."""
    return sum_weights(baskets).first()["scanners"]


def port_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the weights of the baskets containing each ``port``, per group."""
    # With a plain explode, Spark infers a filter that would parse every row before aggregation.
    exploded = baskets.withColumn("port", F.explode_outer("ports")).filter(
        F.col("port").isNotNull()
    )
    return sum_weights(exploded, *by, "port")


def explode_ports_with_total(ports: Column | str = "ports") -> Column:
    """Explode ports plus an extra null, so counting by port also gives the row total under null."""
    return F.explode(F.array_append(ports, F.lit(None).cast("string")))


class GroupPopulations:
    """Scanner totals per group, from port counts built with :func:`explode_ports_with_total`."""

    def __init__(self, counts: DataFrame, by: Sequence[str] = ()) -> None:
        totals = counts.filter(F.col("port").isNull())
        sizes = totals.select(*by, F.col("scanners").alias("population"))
        self._by = by
        self._per_group = Lookup.of(sizes) if by else None
        self._overall = None if by else sum(row.population for row in sizes.collect())

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``population`` of each row's group. Null keys do not match any group."""
        if self._per_group:
            return self._per_group.join(df, self._by)
        return df.withColumn("population", F.lit(self._overall).cast("long"))


def port_ranking_order() -> list[Column]:
    """Return the sort order for all port rankings: scanners descending, then port in byte order."""
    return [F.desc("scanners"), F.asc("port")]


def rank_ports(baskets: DataFrame) -> DataFrame:
    """Return every port with its ``scanners`` count and ``rank``."""
    return with_rank(port_counts(baskets), port_ranking_order())


def top_ports(baskets: DataFrame, n: int = TOP_PORTS) -> tuple[str, ...]:
    """Return the port vocabulary: up to ``n`` of the most scanned ports, in rank order."""
    ranked = port_counts(baskets).orderBy(*port_ranking_order()).limit(n)
    return tuple(row["port"] for row in ranked.collect())


def vocabulary_coverage(baskets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``rank``, ``scanners`` and cumulative ``covered`` for each scanned vocabulary port."""
    ranked = port_array(vocabulary)
    # array_intersect preserves vocabulary order, so position 0 is the basket's top-ranked port.
    exploded = baskets.select(
        "scanners",
        F.posexplode(F.array_intersect(ranked, "ports")).alias("position", "port"),
    )
    counts = exploded.groupBy("port").agg(
        F.sum("scanners").alias("scanners"),
        F.sum(F.when(F.col("position") == 0, F.col("scanners")).otherwise(0)).alias(
            "gained"
        ),
    )
    return counts.withColumn(
        "rank", F.array_position(ranked, F.col("port")).cast("int")
    ).select(
        "rank",
        "port",
        "scanners",
        F.sum("gained").over(Window.orderBy("rank")).alias("covered"),
    )


def keep_ports(baskets: DataFrame, allowed_ports: DataFrame) -> DataFrame:
    """Filter each row's ``ports`` to those in ``allowed_ports.port``, sorted in byte order.

    Up to ``spark.scansift.maxInlinePorts`` allowed ports are inlined in the query plan as a hash
    set to avoid a shuffle. Larger sets fall back to a join.
    """
    limit = int(
        baskets.sparkSession.conf.get(INLINE_PORTS_SETTING, str(DEFAULT_INLINE_PORTS))
    )
    allowed_ports = allowed_ports.select("port").distinct()
    inline_ports = [row["port"] for row in allowed_ports.limit(limit + 1).collect()]
    if len(inline_ports) <= limit:
        return baskets.withColumn("ports", intersect_ports("ports", inline_ports))

    # Explode with only the row id: a port sweep's other columns may be as large as its port list.
    with_ids = with_row_id(baskets, "_row")
    exploded = with_ids.select("_row", F.explode("ports").alias("port"))
    filtered_ports = (
        join_lookup(exploded, allowed_ports, ["port"], "left_semi")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list("port")).alias("_kept"))
    )
    joined = with_ids.join(filtered_ports, "_row", "left")
    return joined.withColumn("ports", F.coalesce("_kept", port_array([]))).drop(
        "_row", "_kept"
    )


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id, materialized so that it is stable across reads and retries."""
    return materialize(df.withColumn(id_col, F.monotonically_increasing_id()))
