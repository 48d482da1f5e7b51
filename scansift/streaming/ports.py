"""Streaming jobs that track top ports and watchlist port sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.operators.baskets import (
    TOP_PORTS,
    port_counts,
    sum_weights,
    weighted_baskets,
)
from scansift.operators.feed import with_event_date, distinct_days
from scansift.operators.trends import rank_daily_top_ports
from scansift.operators.watchlist import Watchlist
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize
from scansift.sources.stored_table import MergeOnReadTable, StoredTable
from scansift.streaming.reports import TableJob, deduplicate_reports

COUNT_SCHEMA = "day date, port string, scanners bigint, labelled bigint"
TOP_SCHEMA = "day date, rank int, port string, reports bigint, labelled bigint"
SUPPORT_SCHEMA = "window_start timestamp_ntz, set_id bigint, reports bigint"


class DailyTopPorts(TableJob):
    """Rank each day's most reported ports: ``day``, ``rank``, ``port``, ``reports``, ``labelled``.

    All counts are retained because any port may later enter the top N. Each batch overwrites the
    counts and rankings of the affected days only.
    """

    def __init__(self, spark: SparkSession, path: str, n: int = TOP_PORTS) -> None:
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/counts", COUNT_SCHEMA)
        self._top = StoredTable(spark, f"{path}/top", TOP_SCHEMA)
        self._n = n

    def changes(self, reports: DataFrame) -> DataFrame:
        return deduplicate_reports(
            with_event_date(reports), "day", PORTS_COLUMN, LABEL_COLUMN
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        delta = materialize(
            port_counts(weighted_baskets(batch, ["day"], LABEL_COLUMN), ["day"])
        )
        days = distinct_days(delta)
        counts = sum_weights(self.table.read(days).unionByName(delta), "day", "port")
        top_ports = rank_daily_top_ports(counts, self._n).withColumnRenamed(
            "scanners", "reports"
        )
        # Commit the rankings first: until the counts are committed, a replay is idempotent.
        self._top.replace_days(top_ports, days)
        self.table.replace_days(counts, days, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self._top.read()


def _aggregate_support(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "set_id").agg(F.sum("reports").alias("reports"))


class WatchlistSupport(TableJob):
    """Count the ``reports`` containing each nonempty watchlist set, per sliding event-time window.

    Reports are pre-aggregated and matched once per slide interval, and only those counts are
    expanded to the overlapping windows. The window length must be a multiple of the slide.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watchlist: Watchlist,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, path)
        self.table = MergeOnReadTable(
            spark, f"{path}/support", SUPPORT_SCHEMA, _aggregate_support
        )
        self._watchlist = watchlist
        self._length = length
        self._slide = slide

    def changes(self, reports: DataFrame) -> DataFrame:
        slide_start = F.window("seen_at", self._slide)["start"].alias("slide_start")
        return deduplicate_reports(with_event_date(reports), slide_start, PORTS_COLUMN)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        baskets = materialize(weighted_baskets(batch, ["slide_start"]))
        matches = self._watchlist.held_sets(baskets, "slide_start").filter(
            F.col("size") > 0
        )
        windowed = matches.select(
            F.window("slide_start", self._length, self._slide)["start"].alias(
                "window_start"
            ),
            "set_id",
            F.col("scanners").alias("reports"),
        )
        self.table.upsert(_aggregate_support(windowed), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
