"""Batch queries over the feed of reports received after the first day.

A day is the UTC date of ``seen_at``. Null ``seen_at`` rows are skipped; redeliveries are ignored.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.ports import join_ports
from scansift.operators import report_clusters, retention, trends
from scansift.operators.baskets import top_ports, weighted_baskets
from scansift.operators.feed import delivery_date
from scansift.operators.sketches import trailing_port_reach
from scansift.plans.cluster_tracks import ClusterTracks
from scansift.plans.current_profiles import CurrentProfiles
from scansift.plans.daily_port_sets import DailyPortSets
from scansift.queries.sql_parts import ASSIGNED, DATED_REPORTS, build_port_list_sql
from scansift.queries.stored_models import read_model
from scansift.scratch import new_scratch_path
from scansift.sources.tables import read_feed, read_profiles

_BASE = f"""
base_scans AS MATERIALIZED (
    SELECT row_id, unnest({build_port_list_sql("ports_scanned_str")}) AS port
    FROM (SELECT row_number() OVER () AS row_id, * FROM scanner_profiles)
),
base_ports AS (SELECT port FROM base_scans GROUP BY port ORDER BY count(*) DESC, port LIMIT 50)"""

_SIGHTINGS = """
sightings AS (SELECT DISTINCT day, scanner_id, port FROM profiles JOIN scans USING (row_id)),
daily AS (SELECT day, port, count(*) AS scanners FROM sightings GROUP BY ALL),
days AS (SELECT day, count(DISTINCT scanner_id) AS everyone FROM profiles GROUP BY day)"""


def merge_profile_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the first day's table and return each scanner's latest profile."""
    table = CurrentProfiles(spark, new_scratch_path(spark, "current-profiles"))
    table.start(read_profiles(spark, sf_dir))
    table.merge(read_feed(spark, sf_dir))
    return table.read().drop("seen_at")


MERGE_PROFILE_FEED_SQL = """
SELECT scanner_id, report_id, ports_scanned_str, packets, bytes, lifetime, numports,
       min_unique_dests, mirai, country
FROM (FROM profile_feed WHERE seen_at IS NOT NULL UNION ALL BY NAME FROM scanner_profiles)
QUALIFY row_number() OVER (
    PARTITION BY scanner_id ORDER BY seen_at DESC NULLS LAST, report_id DESC
) = 1
"""


def incremental_port_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's frequent port pairs and triples, as stored by the incremental job.

    The job runs twice: once to backfill through the day before the latest delivery, and once for
    that delivery, whose late-arriving reports update previously stored days.
    """
    feed = read_feed(spark, sf_dir)
    job = DailyPortSets(spark, new_scratch_path(spark, "daily-port-sets"))
    if latest_delivery_date := feed.agg(F.max(delivery_date())).first()[0]:
        job.update(feed, through=latest_delivery_date - timedelta(days=1))
        job.update(feed)
    return job.read().withColumn("ports", join_ports("ports"))


INCREMENTAL_PORT_SETS_SQL = f"""
WITH {DATED_REPORTS},
bars AS (
    SELECT day, least(5000, greatest(5, (count(*) + 199) // 200)) AS bar FROM profiles GROUP BY day
),
held AS MATERIALIZED (
    SELECT day, bar, row_id, port FROM scans JOIN profiles USING (row_id) JOIN bars USING (day)
    QUALIFY count(*) OVER (PARTITION BY day, port) >= bar
),
pairs AS (
    SELECT a.day, a.bar, row_id, [a.port, b.port] AS ports
    FROM held a JOIN held b USING (row_id) WHERE a.port < b.port
),
triples AS (
    SELECT pairs.* REPLACE (list_append(ports, port) AS ports)
    FROM pairs JOIN held USING (row_id) WHERE ports[2] < port
)
SELECT day, array_to_string(ports, '-') AS ports, len(ports)::INT AS size, count(*) AS reports
FROM (FROM pairs UNION ALL FROM triples) GROUP BY day, bar, ports HAVING count(*) >= bar
"""


def daily_port_surges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find ports whose daily scanner count exceeds three times the previous week's mean."""
    return trends.port_surges(read_feed(spark, sf_dir))


DAILY_PORT_SURGES_SQL = f"""
WITH {DATED_REPORTS}, {_SIGHTINGS}
SELECT today.day, today.port, today.scanners, coalesce(sum(earlier.scanners), 0) / 7 AS baseline
FROM daily today JOIN days USING (day)
LEFT JOIN daily earlier ON earlier.port = today.port AND today.day - earlier.day BETWEEN 1 AND 7
WHERE today.day >= (SELECT min(day) + 7 FROM days)
  AND today.scanners >= 5 AND 100 * today.scanners >= everyone
GROUP BY ALL HAVING 7 * today.scanners > 3 * coalesce(sum(earlier.scanners), 0)
"""


def emerging_port_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each day's frequent port pairs with more than three times their first-day support."""
    baseline_baskets = weighted_baskets(read_profiles(spark, sf_dir))
    return trends.emerging_pairs(read_feed(spark, sf_dir), baseline_baskets)


EMERGING_PORT_PAIRS_SQL = f"""
WITH {DATED_REPORTS}, {_SIGHTINGS}, {_BASE},
held AS (FROM sightings JOIN daily USING (day, port) WHERE scanners >= 5),
frequent AS (
    SELECT day, a.port AS port_a, b.port AS port_b, count(*) AS scanners, everyone
    FROM held a JOIN held b USING (day, scanner_id) JOIN days USING (day) WHERE a.port < b.port
    GROUP BY ALL HAVING count(*) >= 5 AND 200 * count(*) >= everyone
),
compared AS (
    SELECT *, (SELECT greatest(count(*), 1) FROM scanner_profiles) AS base_total,
           (SELECT count(*) FROM base_scans a JOIN base_scans b USING (row_id)
            WHERE a.port = port_a AND b.port = port_b
              AND a.port IN (SELECT port_a FROM frequent)
              AND b.port IN (SELECT port_b FROM frequent)
           ) AS in_base
    FROM frequent
)
SELECT day, port_a, port_b, scanners, scanners / everyone AS support,
       in_base / base_total AS base_support
FROM compared WHERE scanners * base_total > 3 * in_base * everyone
"""


def vocabulary_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily coverage and drift of the first day's top 50 ports."""
    vocabulary = top_ports(weighted_baskets(read_profiles(spark, sf_dir)))
    drift = trends.compute_vocabulary_drift(read_feed(spark, sf_dir), vocabulary)
    return drift.withColumns(
        {name: join_ports(name) for name in ("entered", "dropped")}
    )


VOCABULARY_DRIFT_SQL = f"""
WITH {DATED_REPORTS}, {_BASE},
tops AS (
    SELECT day, port FROM profiles JOIN scans USING (row_id) GROUP BY day, port
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, port) <= 50
)
SELECT day, count(*) AS reports,
       count(*) FILTER (row_id IN (SELECT row_id FROM scans JOIN base_ports USING (port)))
           AS covered,
       (SELECT coalesce(string_agg(port, '-' ORDER BY port), '') FROM tops
        WHERE tops.day = profiles.day AND port NOT IN (FROM base_ports)) AS entered,
       (SELECT coalesce(string_agg(port, '-' ORDER BY port), '') FROM base_ports
        WHERE port NOT IN (SELECT port FROM tops WHERE tops.day = profiles.day)) AS dropped
FROM profiles GROUP BY day
"""


def approx_weekly_port_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct scanners per top port over the seven-day window ending on each day."""
    vocabulary = top_ports(weighted_baskets(read_profiles(spark, sf_dir)))
    return trailing_port_reach(read_feed(spark, sf_dir), vocabulary)


def cluster_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count transitions between stored clusters across each scanner's consecutive reports."""
    return report_clusters.cluster_transitions(
        read_feed(spark, sf_dir), read_model(spark, sf_dir)
    )


CLUSTER_TRANSITIONS_SQL = f"""
WITH {DATED_REPORTS}, {ASSIGNED},
steps AS (
    SELECT lag(cluster_id) OVER (PARTITION BY scanner_id ORDER BY seen_at, report_id)
               AS from_cluster,
           cluster_id AS to_cluster
    FROM assigned
)
SELECT from_cluster, to_cluster, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share
FROM steps WHERE from_cluster IS NOT NULL GROUP BY from_cluster, to_cluster
"""


def track_daily_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit clusters per day and track them as they appear, continue, split, merge and vanish."""
    job = ClusterTracks(spark, new_scratch_path(spark, "cluster-tracks"))
    job.update(read_feed(spark, sf_dir))
    return job.read().withColumn("notable_ports", join_ports("notable_ports"))


def scanner_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new scanners, split by Mirai label."""
    return retention.scanner_retention(read_feed(spark, sf_dir))
