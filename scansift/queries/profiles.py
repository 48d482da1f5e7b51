"""Queries over one day's scanner profiles: counts, extracts, statistics and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.buckets import packet_bucket
from scansift.operators import profiling
from scansift.operators.ranking import top_n
from scansift.operators.selection import filter_heavy_scanners, filter_labelled
from scansift.queries.sql_parts import BUCKET, MIN_COUNT, SCANNERS
from scansift.schemas import PORTS_COLUMN
from scansift.sources.tables import read_profiles


def scanner_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day's summary counts as a single row."""
    return profiling.scanner_totals(read_profiles(spark, sf_dir))


SCANNER_TOTALS_SQL = f"""
WITH {SCANNERS}
SELECT count(*) AS scanners, count(*) FILTER (mirai) AS labelled,
       (SELECT count(*) FROM ranked_ports) AS distinct_ports,
       (SELECT count(*) FROM ranked_ports r WHERE r.scanners >= {MIN_COUNT}) AS frequent_ports,
       (SELECT port FROM ranked_ports WHERE rank = 1) AS top_port,
       (SELECT coalesce(max(r.scanners), 0) FROM ranked_ports r) AS top_port_scanners
FROM profiles
"""


def heavy_scanners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scanners that sent more than 100,000 packets, with their packet bucket."""
    heavy_profiles = filter_heavy_scanners(read_profiles(spark, sf_dir))
    return heavy_profiles.select(
        "scanner_id", "packets", packet_bucket().alias("bucket")
    )


HEAVY_SCANNERS_SQL = f"""
SELECT scanner_id, packets, {BUCKET} AS bucket FROM scanner_profiles WHERE packets > 100000
"""


def labelled_scanners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scanners labelled as Mirai."""
    labelled_profiles = filter_labelled(read_profiles(spark, sf_dir))
    return labelled_profiles.select("scanner_id", PORTS_COLUMN, "packets", "country")


LABELLED_SCANNERS_SQL = """
SELECT scanner_id, ports_scanned_str, packets, country FROM scanner_profiles WHERE mirai
"""


def busiest_scanners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 30 scanners by packet count, with the ports they scan."""
    profiles_with_packets = read_profiles(spark, sf_dir).filter(
        F.col("packets").isNotNull()
    )
    top_scanners = top_n(profiles_with_packets, 30, [F.desc("packets"), "scanner_id"])
    return top_scanners.select("rank", "scanner_id", "packets", PORTS_COLUMN)


BUSIEST_SCANNERS_SQL = """
SELECT (row_number() OVER (ORDER BY packets DESC, scanner_id))::INT AS rank,
       scanner_id, packets, ports_scanned_str
FROM scanner_profiles WHERE packets IS NOT NULL QUALIFY rank <= 30
"""


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min and max for packet and port counts."""
    return profiling.describe_columns(read_profiles(spark, sf_dir))


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count({name}) AS n, avg({name}) AS mean,
       stddev_samp({name}) AS stddev, min({name}) AS minimum, max({name}) AS maximum
FROM scanner_profiles
""" for name in ("packets", "numports"))


def correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute traffic column correlations, plus packets vs. bytes with nulls filled as 0."""
    return profiling.correlations(
        read_profiles(spark, sf_dir), null_as_zero=[("packets", "bytes")]
    )


CORRELATIONS_SQL = " UNION ALL ".join(
    f"""
SELECT '{x}' AS x, '{y}' AS y, '{null_rule}' AS null_rule, count(*) AS n,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
FROM (SELECT coalesce({x}, {fill}) AS a, coalesce({y}, {fill}) AS b FROM scanner_profiles)
WHERE isfinite(a) AND isfinite(b)
"""
    for x, y, null_rule, fill in [
        ("packets", "bytes", "skip", "NULL"),
        ("lifetime", "packets", "skip", "NULL"),
        ("lifetime", "numports", "skip", "NULL"),
        ("numports", "min_unique_dests", "skip", "NULL"),
        ("packets", "bytes", "zero", "0"),
    ]
)


def packet_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count scanners by order of magnitude of packets sent."""
    return profiling.histogram(read_profiles(spark, sf_dir))


PACKET_HISTOGRAM_SQL = """
SELECT bin::INT AS bin, if(bin = 0, 0, 10 ** bin)::BIGINT AS lower_edge,
       (10 ** (bin + 1))::BIGINT AS upper_edge,
       (SELECT count(*) FROM scanner_profiles
        WHERE packets >= lower_edge AND packets < upper_edge + if(bin = 7, 1, 0)) AS scanners
FROM range(8) bins(bin)
"""


def approx_bucket_borders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate deciles of the heavy-tailed columns as equal-frequency bucket boundaries."""
    columns = ["packets", "bytes", "lifetime", "numports"]
    boundaries = profiling.quantile_borders(read_profiles(spark, sf_dir), columns)
    return boundaries.withColumnRenamed("position", "decile")


def audit_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows affected by each data quality issue that would distort mining or clustering."""
    return profiling.audit_profiles(read_profiles(spark, sf_dir))


AUDIT_PROFILES_SQL = f"""
WITH {SCANNERS},
cut AS (SELECT *, string_split(nullif(ports_scanned_str, ''), '-') AS pieces FROM profiles),
counts AS (
    SELECT count(*) FILTER (len(ports) = 0) AS no_ports,
           count(*) FILTER (list_contains(pieces, '')) AS empty_piece,
           count(*) FILTER (len(list_filter(pieces, lambda p: p <> '')) > len(ports))
               AS repeated_port,
           (SELECT count(DISTINCT row_id) FROM scans
            WHERE port NOT IN (SELECT range::VARCHAR FROM range(65536))) AS invalid_port,
           count(*) FILTER (numports IS DISTINCT FROM len(ports)) AS numports_mismatch,
           count(*) FILTER (packets IS NULL) AS packets_null,
           count(*) FILTER (packets < -1 OR packets > 100000000) AS packets_out_of_range,
           count(*) FILTER (lifetime IS NULL OR NOT isfinite(lifetime)) AS lifetime_unusable,
           count(*) FILTER (mirai IS NULL) AS label_null,
           count(*) - count(DISTINCT scanner_id) AS repeated_row
    FROM cut
)
UNPIVOT counts ON COLUMNS(*) INTO NAME defect VALUE affected
"""


def country_bucket_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate scanners, Mirai labels and bytes by country and packet bucket, with subtotals."""
    return profiling.country_bucket_summary(read_profiles(spark, sf_dir))


COUNTRY_BUCKET_SUMMARY_SQL = f"""
WITH {SCANNERS}
SELECT ['country_bucket', 'country', 'bucket', 'total'][grouping(country, bucket) + 1] AS level,
       country, bucket, count(*) AS scanners, count(*) FILTER (mirai) AS labelled,
       sum(bytes)::BIGINT AS bytes
FROM profiles GROUP BY CUBE (country, bucket) HAVING count(*) > 0
"""
