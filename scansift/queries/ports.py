"""Port queries: scanner lookups, rankings, watchlist matching and co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.ports import join_ports
from scansift.operators import baskets, port_structure, selection
from scansift.operators.sketches import port_diversity
from scansift.operators.sweeps import sweep_ranges
from scansift.operators.watchlist import Watchlist
from scansift.queries.sql_parts import SCANNERS, WATCHED, held_sets
from scansift.scratch import materialize
from scansift.sources.tables import read_profiles, read_table

# Telnet, both Telnet ports, and the remote-access ports (SSH, SMB and RDP).
TARGET_SETS = (["23"], ["23", "2323"], ["22", "445", "3389"])


def _baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    return baskets.weighted_baskets(read_profiles(spark, sf_dir))


def _load_baskets_and_top_ports(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, tuple[str, ...]]:
    materialized_baskets = materialize(_baskets(spark, sf_dir))
    return materialized_baskets, baskets.top_ports(materialized_baskets)


def split_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scanner's deduplicated, non-empty ports in original order, with their count."""
    return selection.with_ports(read_profiles(spark, sf_dir)).select(
        "scanner_id",
        join_ports("ports").alias("ports"),
        F.size("ports").alias("port_count"),
    )


SPLIT_PORTS_SQL = f"""
WITH {SCANNERS},
pieces AS (
    SELECT row_id, unnest(cut) AS piece, generate_subscripts(cut, 1) AS position
    FROM (SELECT row_id, string_split(ports_scanned_str, '-') AS cut FROM profiles)
),
firsts AS (SELECT row_id, piece, min(position) AS place FROM pieces WHERE piece <> '' GROUP BY ALL)
SELECT scanner_id, coalesce(string_agg(piece, '-' ORDER BY place), '') AS ports,
       count(piece)::INT AS port_count
FROM profiles LEFT JOIN firsts USING (row_id) GROUP BY row_id, scanner_id
"""


def scanner_port_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode profiles into one row per scanner and port, for lookups by port."""
    return selection.explode_ports(read_profiles(spark, sf_dir), "scanner_id")


SCANNER_PORT_INDEX_SQL = f"""
WITH {SCANNERS} SELECT scanner_id, port FROM scans JOIN profiles USING (row_id)
"""


def filter_by_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each target set, return the scanners that scan all of its ports."""
    matches = selection.filter_by_ports(read_profiles(spark, sf_dir), *TARGET_SETS)
    return matches.select("target", "scanner_id", "country")


FILTER_BY_PORTS_SQL = f"""
WITH {SCANNERS}
SELECT target, scanner_id, country
FROM profiles, (VALUES ('23'), ('23-2323'), ('22-445-3389')) targets(target)
WHERE list_has_all(ports, string_split(target, '-'))
"""


def port_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all ports by scanner count."""
    return baskets.rank_ports(_baskets(spark, sf_dir))


PORT_RANKING_SQL = f"WITH {SCANNERS} SELECT port, scanners, rank FROM ranked_ports"


def top_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50 most scanned ports with cumulative scanner coverage at each rank."""
    return baskets.vocabulary_coverage(*_load_baskets_and_top_ports(spark, sf_dir))


TOP_PORTS_SQL = f"""
WITH {SCANNERS},
reached AS (SELECT min(rank) AS best FROM scans JOIN ranked_ports USING (port) GROUP BY row_id)
SELECT rank::INT AS rank, port, scanners,
       (SELECT count(*) FROM reached WHERE best <= rank) AS covered
FROM ranked_ports WHERE rank <= 50
"""


def greedy_port_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Greedily select up to 50 ports to maximize scanner coverage, skipping those with no gain."""
    return port_structure.greedy_port_cover(_baskets(spark, sf_dir))


GREEDY_PORT_COVER_SQL = f"""
WITH RECURSIVE {SCANNERS},
picks(step, picked, gained) AS (
    SELECT 0, []::VARCHAR[], 0::BIGINT
    UNION ALL (
        SELECT step + 1, list_append(picked, port), gain
        FROM picks, (
            SELECT port, count(*) AS gain FROM scans
            WHERE row_id NOT IN (
                SELECT row_id FROM scans WHERE port IN (SELECT unnest(picked) FROM picks)
            )
            GROUP BY port ORDER BY gain DESC, port LIMIT 1
        )
        WHERE step < 50
    )
)
SELECT step, picked[-1] AS port, gained, (sum(gained) OVER (ORDER BY step))::BIGINT AS covered
FROM picks WHERE step > 0
"""


def watchlist_support(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each watchlist set, count the scanners that scan all of its ports."""
    return Watchlist(read_table(spark, sf_dir, "port_watchlist")).support(
        _baskets(spark, sf_dir)
    )


WATCHLIST_SUPPORT_SQL = f"""
WITH {SCANNERS}, {WATCHED}
SELECT set_id, len(wanted)::INT AS size,
       if(len(wanted) = 0, (SELECT total FROM population), count(row_id)) AS scanners
FROM watched LEFT JOIN matched USING (set_id) GROUP BY set_id, wanted
"""


def watchlist_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scanner's number of fully matched watchlist sets and its most specific match."""
    watchlist = Watchlist(read_table(spark, sf_dir, "port_watchlist"))
    tagged_profiles = watchlist.tag(read_profiles(spark, sf_dir))
    return tagged_profiles.select("scanner_id", "matches", "best_set_id")


WATCHLIST_MATCHES_SQL = f"""
WITH {SCANNERS}, {WATCHED}
SELECT scanner_id, count(set_id)::INT AS matches,
       first(set_id ORDER BY size DESC, set_id) AS best_set_id
FROM profiles LEFT JOIN matched USING (row_id) GROUP BY row_id, scanner_id
"""


def port_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise correlations between the top-port indicators."""
    return port_structure.port_correlations(*_load_baskets_and_top_ports(spark, sf_dir))


PORT_CORRELATION_MATRIX_SQL = f"""
WITH {SCANNERS},
flags AS (
    SELECT row_id, port, list_contains(ports, port)::INT AS flag
    FROM profiles, ranked_ports WHERE rank <= 50
)
SELECT a.port AS port_a, b.port AS port_b, sum(a.flag * b.flag)::BIGINT AS scanners,
       CASE WHEN min(a.flag) = 0 AND min(b.flag) = 0 THEN corr(a.flag, b.flag) END AS r
FROM flags a JOIN flags b USING (row_id) WHERE a.port < b.port GROUP BY a.port, b.port
"""


def port_principal_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the first ten principal components of the top-port indicators."""
    return port_structure.principal_components(
        *_load_baskets_and_top_ports(spark, sf_dir)
    )


def port_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group ports into families: connected components of frequently co-occurring pairs."""
    families = port_structure.port_families(
        port_structure.port_links(_baskets(spark, sf_dir))
    )
    return families.select("port", "links", "family", "family_size")


PORT_FAMILIES_SQL = f"""
WITH RECURSIVE {SCANNERS}, {held_sets("(SELECT greatest(5, total / 10000) FROM population)")},
links AS MATERIALIZED (
    SELECT unnest([port_a, port_b]) AS port, unnest([port_b, port_a]) AS other
    FROM (SELECT port_a, port_b, count(*) AS together FROM held_pairs GROUP BY ALL)
    JOIN ranked_ports a ON a.port = port_a JOIN ranked_ports b ON b.port = port_b, population
    WHERE together >= 5 AND together * 10000 >= total
      AND together * 10 >= a.scanners + b.scanners - together
),
reached(port, other) AS (
    SELECT port, port FROM links
    UNION SELECT reached.port, links.other FROM reached JOIN links ON links.port = reached.other
)
SELECT port, (SELECT count(*) FROM links WHERE links.port = reached.port)::INT AS links,
       min(other) AS family, count(*)::INT AS family_size
FROM reached GROUP BY port
"""


def approx_port_diversity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct ports and distinct full port sets scanned per country."""
    country_baskets = baskets.weighted_baskets(
        read_profiles(spark, sf_dir), ["country"]
    )
    return port_diversity(country_baskets, "country")


def port_sweep_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sweeps of 100 or more consecutive ports, which the top-port ranking misses."""
    return sweep_ranges(read_profiles(spark, sf_dir))
