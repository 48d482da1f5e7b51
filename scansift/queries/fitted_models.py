"""Queries that fit models to one day's scanner profiles.

K-means runs with k=100, seed 123 and at most 20 iterations. Cluster IDs are arbitrary.
A fitted model is saved as ``model`` in the ``output`` directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.buckets import packet_bucket
from scansift.functions.ports import join_ports
from scansift.operators import agreement, density, kmeans
from scansift.operators.baskets import weighted_baskets
from scansift.operators.classifiers import LabelClassifier, decision_rules
from scansift.operators.features import FEATURE_SETS
from scansift.operators.report_clusters import score_reports
from scansift.queries.sql_parts import SCANNERS
from scansift.schemas import LABEL_COLUMN
from scansift.scratch import resolve_output_path
from scansift.sources.outputs import load_model, save_model
from scansift.sources.tables import read_feed, read_profiles

CLUSTER_COUNTS = (10, 25, 50, 100, 200)
SEEDS = (123, 124, 125)


def _fit_and_assign(
    spark: SparkSession, sf_dir: str, feature_set: str, output: str | None
) -> DataFrame:
    profiles = read_profiles(spark, sf_dir)
    model = kmeans.fit_kmeans(profiles, feature_set).model
    save_model(spark, model, resolve_output_path(spark, output, "model"))
    return model.assign(profiles)


def kmeans_numeric_ports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster on raw lifetime, raw packets and top ports. Rows missing a metric get no cluster."""
    is_fitted = F.col("cluster_id").isNotNull().alias("fitted")
    assignments = _fit_and_assign(spark, sf_dir, "numeric_ports", output)
    return assignments.select("scanner_id", is_fitted, "cluster_id", "distance")


def kmeans_ports_only(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster scanners on binary indicators for the top ports."""
    assignments = _fit_and_assign(spark, sf_dir, "ports_only", output)
    return assignments.select("scanner_id", "cluster_id", "distance")


def kmeans_bucketed_ports(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster on packet bucket and top ports, so that volume does not dominate the distance."""
    assignments = _fit_and_assign(spark, sf_dir, "bucket_ports", output)
    return assignments.select(
        "scanner_id", packet_bucket().alias("bucket"), "cluster_id", "distance"
    )


def compare_feature_sets(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compare feature sets by silhouette under the same settings and write ``assignments``."""
    profiles = read_profiles(spark, sf_dir)
    clusterings = kmeans.fit_feature_sets(profiles, list(FEATURE_SETS))
    cluster_cols = (
        fit.model.nearest_to_profile().alias(name) for name, fit in clusterings.items()
    )
    path = resolve_output_path(spark, output, "assignments")
    profiles.select("scanner_id", *cluster_cols).write.parquet(path)
    return kmeans.compare_clusterings(clusterings).select(
        F.col("name").alias("feature_set"),
        "features",
        "scanners",
        "clusters",
        "silhouette",
    )


def choose_cluster_count(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Compute cost and silhouette for each k on the top ports; flag and save the best model."""
    profiles = read_profiles(spark, sf_dir)
    clusterings = kmeans.fit_variants(profiles, "ports_only", "k", CLUSTER_COUNTS)
    scores = kmeans.compare_clusterings(clusterings).withColumn(
        "k", F.col("name").cast("int")
    )
    best_k = kmeans.best_cluster_count(clusterings)
    save_model(
        spark, clusterings[best_k].model, resolve_output_path(spark, output, "model")
    )
    is_chosen = (F.col("k") == best_k).alias("chosen")
    return scores.select(
        "k", "scanners", "spread", "clusters", "cost", "silhouette", is_chosen
    )


def cluster_stability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure stability as the agreement between top-port clusterings from three seeds."""
    clusterings = kmeans.fit_variants(
        read_profiles(spark, sf_dir), "ports_only", "seed", SEEDS
    )
    return agreement.seed_agreement(clusterings)


def score_feed_with_saved_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the profiles, save the model, and score each report with the reloaded model."""
    model = kmeans.fit_kmeans(read_profiles(spark, sf_dir), "ports_only").model
    path = resolve_output_path(spark, output, "model")
    save_model(spark, model, path)
    return score_reports(read_feed(spark, sf_dir), load_model(spark, path))


def density_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster top-port patterns by density, with no preset k and rare patterns marked as noise."""
    return density.density_clusters(weighted_baskets(read_profiles(spark, sf_dir)))


DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {SCANNERS},
patterns AS MATERIALIZED (
    SELECT ports, array_to_string(ports, '-') AS pattern, count(*) AS scanners
    FROM (SELECT list(port ORDER BY port) AS ports FROM scans JOIN ranked_ports USING (port)
          WHERE rank <= 50 GROUP BY row_id)
    GROUP BY ports
),
near AS MATERIALIZED (
    SELECT a.pattern, b.pattern AS other, b.scanners FROM patterns a, patterns b
    WHERE 3 * len(list_intersect(a.ports, b.ports)) >= 2 * len(list_distinct(a.ports || b.ports))
),
cores AS MATERIALIZED (
    SELECT pattern FROM near, population GROUP BY pattern, total
    HAVING sum(scanners) >= 5 AND 200 * sum(scanners) >= total
),
links AS MATERIALIZED (FROM near WHERE pattern IN (FROM cores) AND other IN (FROM cores)),
reached(other, cluster) AS (
    SELECT pattern, pattern FROM links GROUP BY pattern HAVING pattern = min(other)
    UNION SELECT links.other, cluster FROM reached JOIN links ON links.pattern = reached.other
),
named AS (SELECT pattern, min(cluster) AS cluster FROM near JOIN reached USING (other) GROUP BY ALL)
SELECT pattern, scanners,
       CASE WHEN pattern IN (FROM cores) THEN 'core' WHEN cluster IS NULL THEN 'noise'
            ELSE 'border' END AS role,
       cluster
FROM patterns LEFT JOIN named USING (pattern)
"""


def mirai_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each scanner's Mirai probability. IDs divisible by 5 are held out from training."""
    profiles = read_profiles(spark, sf_dir).withColumn(
        "held_out", F.col("scanner_id") % 5 == 0
    )
    classifier = LabelClassifier.fit(profiles.filter(~F.col("held_out")))
    return classifier.score(profiles).select(
        "scanner_id", "held_out", LABEL_COLUMN, "score"
    )


def mirai_decision_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive Mirai decision rules of at most five top ports. Each scanner matches one rule."""
    rules = decision_rules(read_profiles(spark, sf_dir))
    return rules.withColumns(
        {name: join_ports(name) for name in ("has_ports", "lacks_ports")}
    )
