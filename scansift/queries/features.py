"""Feature engineering queries for scanner profiles."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.operators import features
from scansift.operators.baskets import top_ports, weighted_baskets
from scansift.queries.sql_parts import SCANNERS
from scansift.schemas import PORTS_COLUMN
from scansift.scratch import resolve_output_path
from scansift.sources.files import HadoopFileSystem
from scansift.sources.outputs import write_vocabulary
from scansift.sources.tables import read_profiles


def bucketize_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucketize each scanner's packet count, marking missing or out-of-range values."""
    return features.bucketize(
        read_profiles(spark, sf_dir).select("scanner_id", "packets")
    )


BUCKETIZE_PACKETS_SQL = f"""
WITH {SCANNERS}
SELECT scanner_id, packets, bucket,
       CASE WHEN packets IS NULL THEN 'missing' WHEN bucket IS NULL THEN 'out_of_range'
            ELSE 'ok' END AS status
FROM profiles
"""


def encode_top_ports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Multi-hot encode the top 50 ports for each scanner as a bit string in rank order.

    Also writes the ranked ``vocabulary``.
    """
    profiles = read_profiles(spark, sf_dir).select("scanner_id", PORTS_COLUMN)
    vocabulary = top_ports(weighted_baskets(profiles))
    write_vocabulary(
        spark, vocabulary, resolve_output_path(spark, output, "vocabulary")
    )
    encoded = features.encode_top_ports(profiles, vocabulary)
    quoted_names = (
        f"`{name.replace('`', '``')}`" for name in features.indicator_names(vocabulary)
    )
    bits = (F.when(F.col(name), "1").otherwise("0") for name in quoted_names)
    return encoded.select("scanner_id", F.concat(*bits).alias("flags"))


ENCODE_TOP_PORTS_SQL = f"""
WITH {SCANNERS}
SELECT scanner_id,
       coalesce(string_agg(list_contains(ports, port)::INT, '' ORDER BY rank), '') AS flags
FROM profiles LEFT JOIN ranked_ports ON rank <= 50 GROUP BY row_id, scanner_id
"""


def assemble_features(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the nonzero entries of each scanner's vector for all three feature sets.

    Writes the number of scanners without a vector to ``left_out.json``. If ``output`` is given,
    also writes the full ``vectors`` to that directory.
    """
    profiles = read_profiles(spark, sf_dir)
    spaces, excluded_counts = features.feature_spaces(profiles)
    HadoopFileSystem(spark).create_text(
        resolve_output_path(spark, output, "left_out.json"), json.dumps(excluded_counts)
    )
    vectors = features.sparse_vectors(profiles, spaces).select(
        "feature_set", "scanner_id", "vector"
    )
    if output:
        vectors.write.parquet(f"{output}/vectors")
        vectors = spark.read.parquet(f"{output}/vectors")
    return vectors.select("feature_set", "scanner_id", F.inline("vector"))


ASSEMBLE_FEATURES_SQL = f"""
WITH {SCANNERS},
kept AS (
    SELECT row_id, scanner_id, 'ports_only' AS feature_set,
           []::VARCHAR[] AS names, []::DOUBLE[] AS measures
    FROM profiles
    UNION ALL
    SELECT row_id, scanner_id, 'numeric_ports', ['lifetime', 'Packets'], [lifetime, packets]
    FROM profiles WHERE isfinite(lifetime) AND packets IS NOT NULL
    UNION ALL
    SELECT row_id, scanner_id, 'bucket_ports', ['Packets_B10'], [bucket]
    FROM profiles WHERE bucket IS NOT NULL
),
entries AS (
    SELECT feature_set, scanner_id, generate_subscripts(names, 1) - 1 AS slot,
           unnest(names) AS feature, unnest(measures) AS value
    FROM kept
    UNION ALL
    SELECT feature_set, scanner_id, len(names) + rank - 1, 'Port' || port, 1
    FROM kept JOIN scans USING (row_id) JOIN ranked_ports USING (port) WHERE rank <= 50
)
SELECT feature_set, scanner_id, slot::INT AS slot, feature, value FROM entries WHERE value <> 0
"""


def encode_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each scanner's country as a frequency-ordered index and a one-hot vector position."""
    profiles = read_profiles(spark, sf_dir)
    encoded = features.CategoryEncoding.fit(profiles, "country").encode(profiles)
    return encoded.select("scanner_id", "country", "country_index", "width", "hot_slot")


ENCODE_COUNTRY_SQL = """
WITH indexes AS (
    SELECT country, (row_number() OVER (ORDER BY count(*) DESC, country) - 1)::INT AS country_index
    FROM scanner_profiles WHERE country IS NOT NULL GROUP BY country
)
SELECT scanner_id, country, country_index,
       (SELECT coalesce(max(country_index), 0) FROM indexes) AS width,
       nullif(country_index, (SELECT max(country_index) FROM indexes)) AS hot_slot
FROM scanner_profiles LEFT JOIN indexes USING (country)
"""
