"""Incremental processing of feed deliveries. A delivery is all reports first sent on one UTC date.

A delivery is never guaranteed to be complete: the latest is still arriving, and a sensor may
backfill an older one. Jobs therefore track the processed row count of each delivery and reprocess
it when the count increases.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.operators.feed import delivery_date

ONE_DAY = timedelta(days=1)


def find_days_with_new_rows(
    df: DataFrame, day_col: Column, processed_counts: Mapping[str, int]
) -> dict[str, int]:
    """Return current row counts for the days that exceed ``processed_counts``, oldest first."""
    counts = (
        (day.isoformat(), count) for day, count in df.groupBy(day_col).count().collect()
    )
    return {
        day: count
        for day, count in sorted(counts)
        if count > processed_counts.get(day, 0)
    }


def find_pending_deliveries(
    feed: DataFrame, processed_counts: Mapping[str, int], through: date | None = None
) -> dict[str, int]:
    """Return row counts for deliveries with new rows, up to and including ``through`` if given.

    Reads only the ``sent_at`` column.
    """
    if through:
        feed = feed.filter(F.col("sent_at") < _start_of_day(through + ONE_DAY))
    return find_days_with_new_rows(feed, delivery_date(), processed_counts)


def filter_by_deliveries(feed: DataFrame, deliveries: Iterable[str]) -> DataFrame:
    """Filter the feed to the given deliveries and add a ``delivery`` date column."""
    return feed.filter(build_day_filter("sent_at", deliveries)).withColumn(
        "delivery", delivery_date()
    )


def build_day_filter(time_col: str, days: Iterable[str]) -> Column:
    """Build a filter for timestamps on the given days, using ranges to allow predicate pushdown."""
    dates = {date.fromisoformat(day) for day in days}
    starts = sorted(day for day in dates if day - ONE_DAY not in dates)
    ends = sorted(day + ONE_DAY for day in dates if day + ONE_DAY not in dates)
    predicate = F.lit(False)
    for start, end in zip(starts, ends, strict=True):
        predicate |= (F.col(time_col) >= _start_of_day(start)) & (
            F.col(time_col) < _start_of_day(end)
        )
    return predicate


def _start_of_day(day: date) -> Column:
    return F.lit(day).cast("timestamp_ntz")
