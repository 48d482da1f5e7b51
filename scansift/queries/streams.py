"""Streaming queries over the profile feed. Each runs until all available data is processed.

Every report is counted exactly once, including late and duplicate deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from scansift.operators.centers import feature_port
from scansift.operators.watchlist import Watchlist
from scansift.queries.sql_parts import (
    ASSIGNED,
    DATED_REPORTS,
    WATCHED,
    build_port_list_sql,
)
from scansift.queries.stored_models import read_model
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import new_scratch_path
from scansift.sources.tables import read_table, table_path
from scansift.streaming.archive import ReportArchive
from scansift.streaming.clusters import FlaggedClusters, MovingCenters
from scansift.streaming.ports import DailyTopPorts, WatchlistSupport
from scansift.streaming.reports import read_report_stream
from scansift.streaming.scanners import ActivitySpells, RunningProfiles


def _read_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_report_stream(spark, table_path(sf_dir, "profile_feed"))


def stream_archive_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the reports partitioned by day and read them back."""
    archive = ReportArchive(spark, new_scratch_path(spark, "archive")).catch_up(
        _read_feed_stream(spark, sf_dir)
    )
    return archive.select(
        "report_id",
        "day",
        "scanner_id",
        PORTS_COLUMN,
        "packets",
        LABEL_COLUMN,
        "country",
    )


STREAM_ARCHIVE_REPORTS_SQL = """
SELECT DISTINCT report_id, seen_at::DATE AS day, scanner_id, ports_scanned_str, packets, mirai,
       country
FROM profile_feed
"""


def stream_daily_top_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most reported ports for each day."""
    return DailyTopPorts(spark, new_scratch_path(spark, "top-ports")).catch_up(
        _read_feed_stream(spark, sf_dir)
    )


STREAM_DAILY_TOP_PORTS_SQL = f"""
WITH {DATED_REPORTS}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, port))::INT AS rank,
       port, count(*) AS reports, count(*) FILTER (mirai) AS labelled
FROM profiles JOIN scans USING (row_id) GROUP BY day, port QUALIFY rank <= 50
"""


def stream_watchlist_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the reports matching each watchlist set in 24-hour windows sliding every six hours."""
    watchlist = Watchlist(read_table(spark, sf_dir, "port_watchlist"))
    job = WatchlistSupport(spark, new_scratch_path(spark, "watchlist"), watchlist)
    return job.catch_up(_read_feed_stream(spark, sf_dir))


STREAM_WATCHLIST_SUPPORT_SQL = f"""
WITH {DATED_REPORTS}, {WATCHED}
SELECT time_bucket(INTERVAL 6 HOURS, seen_at) - to_hours(back) AS window_start, set_id,
       count(*) AS reports
FROM profiles JOIN matched USING (row_id), range(0, 24, 6) steps(back) GROUP BY ALL
"""


def stream_flagged_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, for each day, the stored clusters with over 20% of their reports labelled Mirai."""
    job = FlaggedClusters(
        spark, new_scratch_path(spark, "flagged"), read_model(spark, sf_dir)
    )
    return job.catch_up(_read_feed_stream(spark, sf_dir))


STREAM_FLAGGED_CLUSTERS_SQL = f"""
WITH {DATED_REPORTS}, {ASSIGNED}
SELECT day, cluster_id, count(*) AS reports, count(*) FILTER (mirai) AS labelled,
       labelled / reports AS mirai_ratio
FROM assigned GROUP BY day, cluster_id HAVING 5 * labelled > reports
"""


def stream_scanner_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate all reports into one running profile per scanner."""
    job = RunningProfiles(spark, new_scratch_path(spark, "running-profiles"))
    return job.catch_up(_read_feed_stream(spark, sf_dir))


STREAM_SCANNER_PROFILES_SQL = f"""
SELECT scanner_id, count(*) AS reports,
       sum(packets)::BIGINT AS packets, sum(bytes)::BIGINT AS bytes,
       len(list_distinct(flatten(list({build_port_list_sql("ports_scanned_str")})))) AS numports,
       bool_or(mirai) AS mirai, max(seen_at) AS last_seen
FROM (SELECT DISTINCT * FROM profile_feed) GROUP BY scanner_id
"""


def stream_activity_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each scanner's reports, starting a new session after a gap of over 24 hours."""
    return ActivitySpells(spark, new_scratch_path(spark, "spells")).catch_up(
        _read_feed_stream(spark, sf_dir)
    )


STREAM_ACTIVITY_SPELLS_SQL = """
WITH gaps AS (
    SELECT *, seen_at - lag(seen_at) OVER (PARTITION BY scanner_id ORDER BY seen_at) AS gap
    FROM (SELECT DISTINCT * FROM profile_feed WHERE seen_at IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 24 HOURS)
              OVER (PARTITION BY scanner_id ORDER BY seen_at) AS spell
    FROM gaps
)
SELECT scanner_id, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS reports,
       count(*) FILTER (mirai) AS labelled
FROM numbered GROUP BY scanner_id, spell
"""


def stream_update_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored centers updated by streaming k-means with a three-day half-life.

    ``mass`` is a center's time-decayed report count; a value near 0 means the cluster is inactive.
    """
    job = MovingCenters(
        spark, new_scratch_path(spark, "moving-centers"), read_model(spark, sf_dir)
    )
    centers = job.catch_up(_read_feed_stream(spark, sf_dir))
    return centers.select("cluster_id", feature_port().alias("port"), "value", "mass")
