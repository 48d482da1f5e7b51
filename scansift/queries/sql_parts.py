"""Common table expressions (CTEs) shared by the SQL queries."""


def build_port_list_sql(column: str) -> str:
    """Build SQL that parses a string column into a sorted list of distinct ports."""
    split_expr = f"string_split(coalesce({column}, ''), '-')"
    return f"list_sort(list_distinct(list_filter({split_expr}, lambda piece: piece <> '')))"


BUCKET = """CASE WHEN packets BETWEEN -1 AND 100000000 THEN len(list_filter(
    [5, 10, 50, 100, 1000, 10000, 100000, 1000000, 10000000], lambda border: border <= packets
))::INT END"""


def build_scanner_ctes(source: str) -> str:
    """Build the ``profiles``, ``scans``, ``population`` and ``ranked_ports`` CTEs.

    ``profiles`` adds a row ID, port list and packet bucket to each source row.
    """
    return f"""
profiles AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
           {build_port_list_sql("ports_scanned_str")} AS ports, {BUCKET} AS bucket
    FROM {source}
),
scans AS MATERIALIZED (SELECT row_id, unnest(ports) AS port FROM profiles),
population AS (SELECT count(*) AS total FROM profiles),
ranked_ports AS MATERIALIZED (
    SELECT port, count(*) AS scanners, row_number() OVER (ORDER BY count(*) DESC, port) AS rank
    FROM scans GROUP BY port
)"""


SCANNERS = build_scanner_ctes("scanner_profiles")

DATED_REPORTS = build_scanner_ctes(
    "(SELECT DISTINCT *, seen_at::DATE AS day FROM profile_feed WHERE seen_at IS NOT NULL)"
)

MIN_COUNT = "(SELECT least(5000, (total + 199) // 200) FROM population)"


def held_sets(min_count: str) -> str:
    """Build the ``held_ports``, ``held_pairs`` and ``held_triples`` CTEs of per-row itemsets.

    Only ports with at least ``min_count`` scanners are included.
    """
    return f"""
held_ports AS MATERIALIZED (
    SELECT row_id, port FROM scans JOIN ranked_ports USING (port) WHERE scanners >= {min_count}
),
held_pairs AS (
    SELECT row_id, a.port AS port_a, b.port AS port_b
    FROM held_ports a JOIN held_ports b USING (row_id) WHERE a.port < b.port
),
held_triples AS (
    SELECT row_id, port_a, port_b, port AS port_c
    FROM held_pairs JOIN held_ports USING (row_id) WHERE port_b < port
)"""


def nearest(name: str, weights: str, row_filter: str = "true") -> str:
    """Build CTEs that assign each profile matching ``row_filter`` to its nearest cluster center.

    ``<name>`` adds ``cluster_id`` and ``distance``; ``<name>_centers`` contains the model.
    """
    return f"""
{name}_centers AS MATERIALIZED (
    SELECT cluster_id, feature, coalesce(weight, 0) AS weight
    FROM (SELECT DISTINCT cluster_id FROM {weights})
    CROSS JOIN (SELECT DISTINCT feature FROM {weights})
    LEFT JOIN {weights} USING (cluster_id, feature)
),
{name}_distances AS (
    SELECT row_id, cluster_id, from_zero + coalesce(correction, 0) AS distance
    FROM (SELECT row_id FROM profiles WHERE {row_filter})
    CROSS JOIN (SELECT cluster_id, sum(weight ** 2) AS from_zero FROM {name}_centers GROUP BY ALL)
    LEFT JOIN (
        SELECT row_id, cluster_id, sum((value - weight) ** 2 - weight ** 2) AS correction
        FROM (
            SELECT row_id, 'Port' || port AS feature, 1 AS value FROM scans
            UNION ALL SELECT row_id, 'Packets_B10', bucket FROM profiles
        ) JOIN {name}_centers USING (feature)
        GROUP BY ALL
    ) USING (row_id, cluster_id)
),
{name} AS MATERIALIZED (
    SELECT * FROM profiles JOIN (
        SELECT row_id, arg_min(cluster_id, (distance, cluster_id)) AS cluster_id,
               min(distance) AS distance
        FROM {name}_distances GROUP BY row_id
    ) USING (row_id)
)"""


ASSIGNED = nearest(
    "assigned", "(SELECT *, 'Port' || port AS feature FROM port_centers)"
)
BUCKET_ASSIGNED = nearest("bucket_assigned", "bucket_centers", "bucket IS NOT NULL")

CLUSTERS = """
clusters AS (
    SELECT cluster_id, count(*) AS size, count(*) FILTER (mirai) AS labelled,
           labelled / size AS mirai_ratio
    FROM assigned GROUP BY cluster_id
)"""

WATCHED = f"""
watched AS (SELECT set_id, {build_port_list_sql("ports_str")} AS wanted FROM port_watchlist),
matched AS (
    SELECT row_id, set_id, size
    FROM scans JOIN (SELECT set_id, len(wanted) AS size, unnest(wanted) AS port FROM watched)
        USING (port)
    GROUP BY ALL HAVING count(*) = size
)"""
