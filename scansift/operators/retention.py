"""Cohort retention: how long scanners stay active after they are first seen."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scansift.operators.feed import with_event_date
from scansift.schemas import LABEL_COLUMN
from scansift.scratch import materialize

COHORT_KEY = ["first_day", LABEL_COLUMN]


def scanner_retention(feed: DataFrame) -> DataFrame:
    """Compute each cohort's retention for every ``day`` in the feed from its ``first_day`` onward.

    A cohort is the ``scanners`` first seen on the same day, split by whether any of their reports
    that day is labelled. ``active`` counts those that report on ``day``, and ``remaining`` those
    that report on or after it. Reports are aggregated by day on the map side, so even a hot key
    shuffles only a few rows.
    """
    daily = (
        with_event_date(feed)
        .groupBy("scanner_id", "day")
        .agg((F.count_if(LABEL_COLUMN) > 0).alias(LABEL_COLUMN))
    )
    scanner_window = Window.partitionBy("scanner_id")
    first_seen = F.min(F.struct("day", LABEL_COLUMN)).over(scanner_window)
    is_last = F.col("day") == F.max("day").over(scanner_window)
    counts = materialize(
        daily.withColumns(
            {
                "first_day": first_seen["day"],
                LABEL_COLUMN: first_seen[LABEL_COLUMN],
                "is_last": is_last,
            }
        )
        .groupBy(*COHORT_KEY, "day")
        .agg(F.count("*").alias("active"), F.count_if("is_last").alias("leaving"))
    )

    report_days = counts.agg(F.collect_set("day")).scalar()
    date_spine = (
        counts.select(COHORT_KEY).distinct().withColumn("reported", report_days)
    )
    date_spine = date_spine.select(*COHORT_KEY, F.explode("reported").alias("day"))
    cohort_window = Window.partitionBy(COHORT_KEY)
    return (
        date_spine.filter(F.col("day") >= F.col("first_day"))
        .join(counts, [*COHORT_KEY, "day"], "left")
        .fillna(0)
        .select(
            *COHORT_KEY,
            "day",
            F.sum("leaving").over(cohort_window).alias("scanners"),
            "active",
            F.sum("leaving")
            .over(cohort_window.orderBy(F.desc("day")))
            .alias("remaining"),
        )
    )
