"""Daily frequent itemset mining job that recomputes stored results for late-arriving reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.numbers import Support
from scansift.operators.baskets import weighted_baskets
from scansift.operators.feed import with_event_date, distinct_days, deduplicate_reports
from scansift.operators.itemsets import frequent_sets
from scansift.plans.deliveries import filter_by_deliveries, find_pending_deliveries
from scansift.schemas import PORTS_COLUMN
from scansift.scratch import materialize
from scansift.sources.stored_table import StoredTable

DAILY_SUPPORT = Support(share=0.005, at_least=5, at_most=5000)

BASKET_SCHEMA = "day date, delivery date, ports array<string>, scanners bigint"
SET_SCHEMA = "day date, ports array<string>, size int, reports bigint"


class DailyPortSets:
    """Frequent port pairs and triples, partitioned by day.

    Late reports raise a day's support threshold as well as its counts, so results are not
    additive. Each day's aggregated baskets are stored instead and re-mined when they change.
    Baskets are also keyed by delivery, so reprocessing a delivery overwrites its previous rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, support: Support = DAILY_SUPPORT
    ) -> None:
        self._baskets = StoredTable(spark, f"{path}/baskets", BASKET_SCHEMA)
        self._sets = StoredTable(spark, f"{path}/sets", SET_SCHEMA)
        self._support = support

    def update(self, feed: DataFrame, through: date | None = None) -> list[str]:
        """Ingest deliveries with new rows and return the days that were recomputed."""
        self._take_in(feed, through)
        return self._mine_changed_days()

    def read(self) -> DataFrame:
        """Return the stored itemsets: ``day``, ``ports``, ``size`` and the ``reports`` count."""
        return self._sets.read()

    def _take_in(self, feed: DataFrame, through: date | None) -> None:
        processed_counts = self._baskets.progress.get("deliveries", {})
        pending = find_pending_deliveries(feed, processed_counts, through)
        if not pending:
            return
        keys = ["day", "delivery"]
        reports = deduplicate_reports(
            with_event_date(filter_by_deliveries(feed, pending)), *keys, PORTS_COLUMN
        )
        new_baskets = materialize(weighted_baskets(reports, keys))
        days = distinct_days(new_baskets)
        unchanged = self._baskets.read(days).filter(
            ~F.col("delivery").cast("string").isin(*pending)
        )
        self._baskets.replace_days(
            new_baskets.unionByName(unchanged),
            days,
            deliveries=processed_counts | pending,
        )

    def _mine_changed_days(self) -> list[str]:
        # Results track their source partitions, so a crash between ingest and mining loses no data.
        current = self._baskets.parts
        mined = self._sets.progress.get("mined", {})
        days = sorted(
            day for day, folder in current.items() if mined.get(day) != folder
        )
        if days:
            itemsets = frequent_sets(
                self._baskets.read(days), self._support, max_size=3, by=["day"]
            )
            pairs_and_triples = itemsets.filter(F.col("size") > 1).withColumnRenamed(
                "scanners", "reports"
            )
            self._sets.replace_days(pairs_and_triples, days, mined=current)
        return days
