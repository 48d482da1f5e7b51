"""Deduplication and sessionization of the profile report feed.

Each report has an event time (``seen_at``, nullable) and a delivery time (``sent_at``). Reports may
arrive arbitrarily late and may be redelivered any number of times, always as exact duplicates.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.schemas import PROFILE_TYPES


def event_date() -> Column:
    """Return the UTC date on which the reported activity ended."""
    return F.col("seen_at").cast("date")


def delivery_date() -> Column:
    """Return the UTC date the report was first sent, which is the same for all its duplicates."""
    return F.col("sent_at").cast("date")


def with_event_date(feed: DataFrame) -> DataFrame:
    """Add the event date as ``day``, dropping rows with a null event time."""
    return feed.filter(F.col("seen_at").isNotNull()).withColumn("day", event_date())


def distinct_days(df: DataFrame, column: str = "day") -> list[str]:
    """Return a column's distinct dates as ISO strings in ascending order."""
    return sorted(day.isoformat() for (day,) in df.select(column).distinct().collect())


def deduplicate_reports(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``report_id`` and ``columns``, deduplicating map-side before the shuffle."""
    return feed.select("report_id", *columns).distinct()


def latest_profiles(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each scanner's latest row by ``seen_at``, breaking ties by highest ``report_id``.

    A row where both are null ranks below any report. The maximum is partially aggregated map-side
    and is unaffected by order or duplicates, so it can safely be reapplied to its own output.
    """
    record = F.struct("seen_at", "report_id", *PROFILE_TYPES)
    latest = reports.groupBy(*by, "scanner_id").agg(F.max(record).alias("latest"))
    return latest.select(*by, "scanner_id", "latest.*")


def sessionize_reports(reports: DataFrame, gap: timedelta) -> DataFrame:
    """Split each scanner's deduplicated reports into sessions on inactivity longer than ``gap``.

    Reports in the same tumbling window of length ``gap`` always share a session, so they are
    pre-aggregated. Only the windows are then sorted, however many reports a scanner has.
    """
    time_window = F.window(
        "seen_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    partial_sessions = reports.groupBy("scanner_id", time_window).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("reports"),
        F.count_if("mirai").alias("labelled"),
    )
    return join_spells(partial_sessions, gap)


def join_spells(spells: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each scanner's sessions (``spells``) that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("scanner_id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_silence", F.col("first_seen") > previous_end + F.lit(gap)
        )
        .withColumn("spell", F.count_if("after_silence").over(window))
        .groupBy("scanner_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("reports").alias("reports"),
            F.sum("labelled").alias("labelled"),
        )
        .drop("spell")
    )
