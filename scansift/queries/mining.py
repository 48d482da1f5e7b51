"""Frequent itemset mining over scanned ports.

Unless a query states otherwise, minimum support is 5000 scanners or 0.5% of all scanners,
whichever is lower.
"""

from pyspark.sql import DataFrame, SparkSession

from scansift.functions.numbers import Support
from scansift.functions.ports import join_ports
from scansift.operators import itemsets
from scansift.operators.baskets import weighted_baskets
from scansift.operators.cluster_reports import FLAG_THRESHOLD
from scansift.operators.lookalikes import label_lookalikes
from scansift.operators.pairs import PAIR
from scansift.queries.sql_parts import MIN_COUNT, SCANNERS, held_sets
from scansift.schemas import LABEL_COLUMN
from scansift.sources.tables import read_profiles

_FREQUENT_SETS = f"""{SCANNERS}, {held_sets(MIN_COUNT)},
held AS (
    SELECT row_id, [port] AS ports FROM held_ports
    UNION ALL SELECT row_id, [port_a, port_b] FROM held_pairs
    UNION ALL SELECT row_id, [port_a, port_b, port_c] FROM held_triples
),
frequent AS MATERIALIZED (
    SELECT ports, count(*) AS scanners,
           count(*) FILTER (row_id IN (SELECT row_id FROM profiles WHERE mirai)) AS labelled
    FROM held GROUP BY ports HAVING count(*) >= {MIN_COUNT}
)"""


def frequent_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent single ports with their support as a fraction of all scanners."""
    ports = itemsets.frequent_ports(weighted_baskets(read_profiles(spark, sf_dir)))
    return ports.selectExpr("port", "scanners", "scanners / population AS support")


FREQUENT_PORTS_SQL = f"""
WITH {SCANNERS}
SELECT port, scanners, scanners / total AS support
FROM ranked_ports, population WHERE scanners >= {MIN_COUNT}
"""


def frequent_port_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent port pairs with their scanner counts."""
    pairs = itemsets.frequent_pairs(weighted_baskets(read_profiles(spark, sf_dir)))
    return pairs.select(*PAIR, "scanners")


FREQUENT_PORT_PAIRS_SQL = f"""
WITH {SCANNERS}, {held_sets(MIN_COUNT)}
SELECT port_a, port_b, count(*) AS scanners
FROM held_pairs GROUP BY ALL HAVING count(*) >= {MIN_COUNT}
"""


def frequent_port_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent port triples with their scanner counts."""
    port_sets = itemsets.frequent_sets(weighted_baskets(read_profiles(spark, sf_dir)))
    return itemsets.sets_as_columns(port_sets, "port_a", "port_b", "port_c").drop(
        "population"
    )


FREQUENT_PORT_TRIPLES_SQL = f"""
WITH {SCANNERS}, {held_sets(MIN_COUNT)}
SELECT port_a, port_b, port_c, count(*) AS scanners
FROM held_triples GROUP BY ALL HAVING count(*) >= {MIN_COUNT}
"""


def approx_frequent_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return port pairs scanned by at least 1% of all scanners.

    The high support threshold leaves so few ports that a full count is as fast as an estimate,
    so the counts are exact.
    """
    baskets = weighted_baskets(read_profiles(spark, sf_dir))
    pairs = itemsets.frequent_pairs(baskets, Support(share=0.01))
    return pairs.withColumnRenamed("population", "total")


APPROX_FREQUENT_PAIRS_SQL = f"""
WITH {SCANNERS}, {held_sets("(SELECT total / 100 FROM population)")}
SELECT port_a, port_b, count(*) AS scanners, total
FROM held_pairs, population GROUP BY ALL HAVING count(*) * 100 >= total
"""


def frequent_sets_any_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine all itemsets with at least 1% support and 5 scanners; flag closed and maximal ones."""
    baskets = weighted_baskets(read_profiles(spark, sf_dir))
    port_sets = itemsets.frequent_sets(
        baskets, Support(share=0.01, at_least=5), max_size=None
    )
    return itemsets.mark_closed_and_maximal(port_sets).select(
        join_ports("ports").alias("ports"), "size", "scanners", "closed", "maximal"
    )


FREQUENT_SETS_ANY_SIZE_SQL = f"""
WITH RECURSIVE {SCANNERS},
needed AS (SELECT greatest(5, (total + 99) // 100) FROM population), {held_sets("(FROM needed)")},
held(row_id, ports) AS (
    SELECT row_id, [port] FROM held_ports
    UNION ALL
    SELECT row_id, list_append(ports, port) FROM held JOIN held_ports USING (row_id)
    WHERE port > ports[-1] QUALIFY count(*) OVER (PARTITION BY ports, port) >= (FROM needed)
),
frequent AS (SELECT ports, count(*) AS scanners FROM held GROUP BY ports)
SELECT array_to_string(f.ports, '-') AS ports, len(f.ports)::INT AS size, f.scanners,
       count(*) FILTER (larger.scanners = f.scanners) = 0 AS closed,
       count(larger.ports) = 0 AS maximal
FROM frequent f
LEFT JOIN frequent larger
    ON len(larger.ports) > len(f.ports) AND list_has_all(larger.ports, f.ports)
GROUP BY f.ports, f.scanners
"""


def association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return association rules with a single-port consequent and at least 50% confidence."""
    port_sets = itemsets.frequent_sets(weighted_baskets(read_profiles(spark, sf_dir)))
    return itemsets.association_rules(port_sets).withColumn(
        "antecedent", join_ports("antecedent")
    )


ASSOCIATION_RULES_SQL = f"""
WITH {_FREQUENT_SETS}
SELECT array_to_string(given.ports, '-') AS antecedent, consequent, whole.scanners,
       whole.scanners / total AS support, whole.scanners / given.scanners AS confidence,
       confidence / (alone.scanners / total) AS lift
FROM (SELECT *, unnest(ports) AS consequent FROM frequent) whole
JOIN frequent given ON given.ports = list_filter(whole.ports, lambda port: port <> consequent)
JOIN frequent alone ON alone.ports = [consequent], population
WHERE 2 * whole.scanners >= given.scanners
"""


def mirai_rich_port_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets of up to three ports where over 20% of scanners are Mirai."""
    baskets = weighted_baskets(read_profiles(spark, sf_dir), label=LABEL_COLUMN)
    return itemsets.label_enriched_itemsets(baskets, FLAG_THRESHOLD).select(
        join_ports("ports").alias("ports"),
        "scanners",
        "labelled",
        "mirai_ratio",
        "lift",
    )


MIRAI_RICH_PORT_SETS_SQL = f"""
WITH {_FREQUENT_SETS}
SELECT array_to_string(ports, '-') AS ports, scanners, labelled, labelled / scanners AS mirai_ratio,
       mirai_ratio / (SELECT count(*) FILTER (mirai) / count(*) FROM profiles) AS lift
FROM frequent WHERE 5 * labelled > scanners
"""


def frequent_pairs_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs with at least 2% support and 5 scanners per country, with lift vs. overall."""
    baskets = weighted_baskets(read_profiles(spark, sf_dir), ["country"])
    pairs = itemsets.segment_pairs(baskets, "country", Support(share=0.02, at_least=5))
    return pairs.withColumnRenamed("share", "support").drop("capture")


FREQUENT_PAIRS_BY_COUNTRY_SQL = f"""
WITH {SCANNERS}, {held_sets("5")},
counts AS (
    SELECT country, port_a, port_b, count(*) AS scanners,
           sum(count(*)) OVER (PARTITION BY port_a, port_b) AS everywhere
    FROM held_pairs JOIN profiles USING (row_id) GROUP BY country, port_a, port_b
)
SELECT country, port_a, port_b, scanners, scanners / size AS support,
       support / (everywhere / total) AS lift
FROM counts JOIN (SELECT country, count(*) AS size FROM profiles GROUP BY ALL) USING (country),
     population
WHERE scanners >= 5 AND scanners * 50 >= size
"""


def approx_mirai_lookalikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find port sets never labelled Mirai that have at least 70% overlap with a labelled set."""
    lookalikes = label_lookalikes(
        weighted_baskets(read_profiles(spark, sf_dir), label=LABEL_COLUMN)
    )
    return lookalikes.withColumns(
        {name: join_ports(name) for name in ("ports", "match_ports")}
    )
