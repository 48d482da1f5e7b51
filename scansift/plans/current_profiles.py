"""Merge job: maintain each scanner's current profile as report deliveries arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.operators.feed import latest_profiles
from scansift.plans.deliveries import filter_by_deliveries, find_pending_deliveries
from scansift.schemas import PROFILE_FIELDS, SCHEMAS
from scansift.sources.stored_table import MergeOnReadTable, StoredTable

CURRENT_SCHEMA = (
    f"scanner_id bigint, seen_at timestamp_ntz, report_id bigint, {PROFILE_FIELDS}"
)


class CurrentProfiles:
    """A stored table with one row per scanner: its latest report, or its initial profile if none.

    The latest report is chosen by event time rather than arrival time, so the result is the same
    for late-arriving reports, redeliveries and out-of-order deliveries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._profiles = MergeOnReadTable(
            spark, f"{path}/profiles", CURRENT_SCHEMA, latest_profiles, key="scanner_id"
        )
        self._undated = StoredTable(spark, f"{path}/undated", SCHEMAS["profile_feed"])

    @property
    def deliveries(self) -> dict[str, int]:
        """The deliveries merged so far, mapped to their row counts at merge time."""
        return self._profiles.progress.get("deliveries", {})

    def start(self, profiles: DataFrame) -> None:
        """Initialize the table from one day's profiles, unless it is already initialized."""
        if not self._profiles.progress.get("started"):
            self._profiles.upsert(profiles.distinct(), started=True)

    def merge(self, feed: DataFrame, through: date | None = None) -> list[str]:
        """Upsert deliveries that are new or have new rows, oldest first, and return their dates.

        A single pass over the feed stages each delivery's latest reports in a separate directory.
        Each delivery is then applied and marked as merged in a single commit.
        """
        pending = find_pending_deliveries(feed, self.deliveries, through)
        if not pending:
            return []
        reports = filter_by_deliveries(feed, pending)
        is_dated = F.col("seen_at").isNotNull()
        latest = latest_profiles(reports.filter(is_dated), ["delivery"])
        staged_profiles = self._profiles.stage_by(latest, "delivery")
        staged_undated = self._undated.stage_by(
            reports.filter(~is_dated).distinct(), "delivery"
        )

        for day, row_count in pending.items():
            self._undated.commit({day: staged_undated.get(day)})
            self._profiles.commit(
                {day: staged_profiles.get(day)},
                deliveries=self.deliveries | {day: row_count},
            )
        self._profiles.fold_if_due()
        return list(pending)

    def read(self) -> DataFrame:
        """Return the current profiles. ``report_id`` is null for rows from the initial load."""
        return self._profiles.current()

    def undated_reports(self) -> DataFrame:
        """Return the reports that were quarantined because ``seen_at`` is null."""
        return self._undated.read()
