"""Match scanners against an analyst-defined watchlist of port sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.functions.ports import split_ports
from scansift.operators.baskets import (
    keep_ports,
    sum_weights,
    weight_columns,
    weighted_baskets,
)
from scansift.operators.joins import Lookup, join_lookup
from scansift.operators.selection import with_ports

# Sentinel anchor for empty sets, which match every basket. No real port is an empty string.
ANY_PORT = ""


class Watchlist:
    """Rows of ``set_id`` and ``ports_str``, indexed for containment joins.

    Each set is indexed by a single join key, its anchor: the port that appears in the fewest other
    sets. A basket is checked only against the sets whose anchor it contains.
    """

    def __init__(self, watchlist: DataFrame) -> None:
        sets = watchlist.select("set_id", split_ports("ports_str").alias("wanted"))
        set_ports = sets.withColumn("port", F.explode_outer("wanted")).fillna(
            {"port": ANY_PORT}
        )
        anchored_sets = (
            set_ports.join(set_ports.groupBy("port").count(), "port")
            .groupBy("set_id", "wanted")
            .agg(F.min_by("port", F.struct("count", "port")).alias("anchor"))
        )
        self._sets = Lookup.of(anchored_sets.withColumn("size", F.size("wanted")))
        self._ports = self._sets.table.select(F.explode("wanted").alias("port"))

    def held_sets(self, baskets: DataFrame, *by: str) -> DataFrame:
        """Return ``set_id``, ``size`` and the summed weights for each group and matched set."""
        return sum_weights(self._matches(baskets, *by), *by, "set_id", "size")

    def support(self, baskets: DataFrame) -> DataFrame:
        """Return each set's ``size`` and how many ``scanners`` have all its ports (0 if none)."""
        counts = self.held_sets(baskets)
        sets = self._sets.table.select("set_id", "size")
        return sets.join(counts, ["set_id", "size"], "left").fillna(
            0, weight_columns(baskets)
        )

    def tag(self, profiles: DataFrame) -> DataFrame:
        """Add ``matches``, the number of nonempty sets each row matches, and ``best_set_id``.

        The best set has the most ports, with ties broken by lowest id. Matching runs once per
        distinct combination of watched ports, and the results are joined back to the rows.
        """
        tags = (
            self._matches(weighted_baskets(profiles))
            .filter(F.col("size") > 0)
            .groupBy("ports")
            .agg(
                F.count("*").cast("int").alias("matches"),
                F.min_by("set_id", F.struct(-F.col("size"), "set_id")).alias(
                    "best_set_id"
                ),
            )
        )
        keyed_profiles = keep_ports(with_ports(profiles), self._ports)
        tagged = join_lookup(keyed_profiles, tags, ["ports"], "left").fillna(
            {"matches": 0}
        )
        return tagged.select(*profiles.columns, "matches", "best_set_id")

    def _matches(self, baskets: DataFrame, *by: str) -> DataFrame:
        watched_baskets = sum_weights(keep_ports(baskets, self._ports), *by, "ports")
        probes = watched_baskets.withColumn(
            "anchor", F.explode(F.array_append("ports", ANY_PORT))
        )
        return self._sets.join(probes, ["anchor"]).filter(
            F.size(F.array_except("wanted", "ports")) == 0
        )
