"""Cluster queries on the analysts' stored models. Single-model queries use ``port_centers``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.functions.numbers import Support
from scansift.functions.ports import join_ports
from scansift.operators import agreement, kmeans
from scansift.operators import cluster_reports as reports
from scansift.operators.baskets import weighted_baskets
from scansift.operators.centers import (
    CenterModel,
    center_coordinates,
    feature_port,
    recompute_centers,
)
from scansift.operators.features import weighted_points
from scansift.operators.itemsets import segment_pairs
from scansift.queries.sql_parts import (
    ASSIGNED,
    BUCKET_ASSIGNED,
    CLUSTERS,
    SCANNERS,
    held_sets,
)
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize, new_scratch_path
from scansift.session import run_concurrently
from scansift.sources import outputs
from scansift.sources.tables import read_profiles, read_table

MODEL_TABLES = {"ports_only": "port_centers", "bucket_ports": "bucket_centers"}


def read_model(
    spark: SparkSession, sf_dir: str, name: str = "ports_only"
) -> CenterModel:
    """Load a stored model by name from ``sf_dir``."""
    return CenterModel.from_weights(read_table(spark, sf_dir, MODEL_TABLES[name]))


def _read_profiles_and_model(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, CenterModel]:
    return read_profiles(spark, sf_dir), read_model(spark, sf_dir)


def assign_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each scanner's nearest cluster and its squared distance to the center."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    return model.assign(profiles).select("scanner_id", "cluster_id", "distance")


ASSIGN_CLUSTERS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED} SELECT scanner_id, cluster_id, distance FROM assigned
"""


def cluster_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scanners in cluster 0 for inspection."""
    members = reports.cluster_members(
        *_read_profiles_and_model(spark, sf_dir), cluster_id=0
    )
    return members.select(
        "scanner_id", PORTS_COLUMN, "packets", LABEL_COLUMN, "country"
    )


CLUSTER_MEMBERS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}
SELECT scanner_id, ports_scanned_str, packets, mirai, country FROM assigned WHERE cluster_id = 0
"""


def cluster_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's size and sum of squared distances, including empty clusters."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    return reports.cluster_sizes(reports.assign_profile_points(profiles, model), model)


CLUSTER_SIZES_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}
SELECT cluster_id, count(row_id) AS size, coalesce(sum(distance), 0) AS cost
FROM (SELECT DISTINCT cluster_id FROM port_centers) LEFT JOIN assigned USING (cluster_id)
GROUP BY cluster_id
"""


def cluster_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the centers of nonempty clusters, write them as text and read them back."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    path = new_scratch_path(spark, "centers")
    outputs.write_centers(
        spark, recompute_centers(weighted_points(profiles, model.space), model), path
    )
    coordinates = center_coordinates(outputs.read_centers(spark, path))
    return coordinates.select("cluster_id", feature_port().alias("port"), "value")


CLUSTER_CENTERS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}
SELECT cluster_id, port, avg(list_contains(ports, port)::INT) AS value
FROM assigned, (SELECT DISTINCT port FROM port_centers) GROUP BY ALL
"""


def silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-cluster and overall silhouette scores."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    points = materialize(weighted_points(profiles, model.space))
    return kmeans.Clustering(model, points).silhouettes()


# A scanner's mean distance to a cluster is the sum, over ports, of the fraction of members that
# differ from the scanner on that port.
SILHOUETTE_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS},
known AS (SELECT * FROM scans WHERE port IN (SELECT port FROM port_centers)),
shares AS (
    SELECT cluster_id AS target, port, avg(list_contains(ports, port)::INT) AS share
    FROM assigned, (SELECT DISTINCT port FROM port_centers) GROUP BY ALL
),
means AS (
    SELECT row_id, cluster_id, target, from_zero + coalesce(correction, 0) AS mean
    FROM assigned CROSS JOIN (SELECT target, sum(share) AS from_zero FROM shares GROUP BY ALL)
    LEFT JOIN (
        SELECT row_id, target, sum(1 - 2 * share) AS correction
        FROM known JOIN shares USING (port) GROUP BY ALL
    ) USING (row_id, target)
),
scores AS (
    SELECT cluster_id, size, min(mean) FILTER (target <> cluster_id) AS b,
           min(mean) FILTER (target = cluster_id) * size / nullif(size - 1, 0) AS a,
           if(size = 1, 0 * b, (b - a) / greatest(a, b)) AS score
    FROM means JOIN clusters USING (cluster_id) GROUP BY row_id, cluster_id, size
)
SELECT cluster_id, size, avg(score) AS silhouette, (SELECT avg(score) FROM scores) AS overall
FROM scores GROUP BY cluster_id, size
"""


def refine_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refine the stored centers with up to 20 k-means iterations on the day's scanners."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    refined = kmeans.refine_centers(weighted_points(profiles, model.space), model)
    return center_coordinates(
        refined.model.center_rows(spark, size=refined.sizes)
    ).select(
        "cluster_id",
        feature_port().alias("port"),
        "value",
        "size",
        F.lit(refined.iterations).alias("rounds"),
    )


def cluster_label_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the Mirai ratio of each cluster with at least one Mirai scanner."""
    assigned = reports.assign_profile_points(*_read_profiles_and_model(spark, sf_dir))
    return reports.label_ratios(assigned).filter(F.col("labelled") > 0)


CLUSTER_LABEL_RATIO_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS} SELECT * FROM clusters WHERE labelled > 0
"""


def flagged_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both models' clusters with a Mirai ratio above 20%, along with their centers.

    Each model's results are written to a CSV report and read back.
    """
    profiles = read_profiles(spark, sf_dir)

    def build_report(name: str) -> DataFrame:
        model = read_model(spark, sf_dir, name)
        path = new_scratch_path(spark, f"flagged-{name}")
        report = reports.cluster_report(
            reports.assign_profile_points(profiles, model), model
        )
        outputs.write_cluster_report(report.filter("flagged"), model.space.names, path)
        return outputs.read_cluster_report(spark, path).withColumn("model", F.lit(name))

    combined_report = union_all(
        run_concurrently(spark, build_report, MODEL_TABLES).values()
    )
    return center_coordinates(combined_report).select(
        "model", "cluster_id", "feature", "size", "mirai_ratio", "value"
    )


FLAGGED_CLUSTERS_SQL = f"WITH {SCANNERS}, {ASSIGNED}, {BUCKET_ASSIGNED}" + " UNION ALL ".join(
    f"""
SELECT '{model}' AS model, cluster_id, feature, size, labelled / size AS mirai_ratio,
       weight AS value
FROM (SELECT cluster_id, count(*) AS size, count(*) FILTER (mirai) AS labelled
      FROM {members} GROUP BY ALL)
JOIN {members}_centers USING (cluster_id) WHERE 5 * labelled > size
"""
    for model, members in [
        ("ports_only", "assigned"),
        ("bucket_ports", "bucket_assigned"),
    ]
)


def cluster_country_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the countries in cluster 12 by descending scanner count."""
    countries = reports.cluster_distribution(
        *_read_profiles_and_model(spark, sf_dir), cluster_id=12
    )
    return countries.select(F.col("rank").cast("int"), "country", "scanners")


CLUSTER_COUNTRY_DISTRIBUTION_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}
SELECT (row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST))::INT AS rank,
       country, count(*) AS scanners
FROM assigned WHERE cluster_id = 12 GROUP BY country
"""


def flagged_cluster_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five countries, with share and lift, for each cluster over 20% Mirai."""
    return reports.flagged_origins(*_read_profiles_and_model(spark, sf_dir))


FLAGGED_CLUSTER_COUNTRIES_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS},
counts AS (
    SELECT cluster_id, country, count(*) AS scanners,
           sum(count(*)) OVER (PARTITION BY country) AS everywhere
    FROM assigned WHERE country IS NOT NULL GROUP BY cluster_id, country
)
SELECT cluster_id,
       (row_number() OVER (PARTITION BY cluster_id ORDER BY scanners DESC, country))::INT AS rank,
       country, scanners, scanners / size AS share, share / (everywhere / total) AS lift
FROM counts JOIN clusters USING (cluster_id), population
WHERE 5 * labelled > size QUALIFY rank <= 5
"""


def cluster_notable_ports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's size, Mirai ratio and up to three ports with at least 50% support."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    summary = reports.notable_ports(
        model.assign_points(weighted_baskets(profiles, label=LABEL_COLUMN))
    )
    return summary.withColumn("notable_ports", join_ports("notable_ports")).drop(
        "labelled"
    )


CLUSTER_NOTABLE_PORTS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS},
counts AS (
    SELECT cluster_id, port, count(*) AS members
    FROM assigned JOIN scans USING (row_id) GROUP BY ALL
)
SELECT clusters.cluster_id, size, mirai_ratio,
       coalesce(array_to_string(list(port ORDER BY members DESC, port)[:3], '-'), '')
           AS notable_ports
FROM clusters LEFT JOIN counts ON counts.cluster_id = clusters.cluster_id AND 2 * members >= size
GROUP BY ALL
"""


def cluster_signature_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the port pairs scanned by at least 25% of a cluster and at least 5 of its members."""
    profiles, model = _read_profiles_and_model(spark, sf_dir)
    assigned = model.assign_points(weighted_baskets(profiles))
    return segment_pairs(assigned, "cluster_id", Support(share=0.25, at_least=5)).drop(
        "lift"
    )


CLUSTER_SIGNATURE_PAIRS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS}, {held_sets("5")},
counts AS (
    SELECT cluster_id, port_a, port_b, count(*) AS scanners,
           sum(count(*)) OVER (PARTITION BY port_a, port_b) AS everywhere
    FROM held_pairs JOIN assigned USING (row_id) GROUP BY cluster_id, port_a, port_b
)
SELECT cluster_id, port_a, port_b, scanners, scanners / size AS share,
       scanners / everywhere AS capture
FROM counts JOIN clusters USING (cluster_id) WHERE scanners >= 5 AND 4 * scanners >= size
"""


def unlabelled_suspects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scanners not labelled Mirai in clusters with a Mirai ratio above 20%."""
    suspects = reports.unlabelled_suspects(*_read_profiles_and_model(spark, sf_dir))
    return suspects.select(
        "scanner_id", LABEL_COLUMN, "cluster_id", "mirai_ratio", "distance"
    )


UNLABELLED_SUSPECTS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS}
SELECT scanner_id, mirai, cluster_id, mirai_ratio, distance
FROM assigned JOIN clusters USING (cluster_id) WHERE mirai IS NOT TRUE AND 5 * labelled > size
"""


def cluster_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return scanners whose distance to the center exceeds their cluster's 99th percentile."""
    outliers = reports.cluster_outliers(*_read_profiles_and_model(spark, sf_dir))
    return outliers.select("scanner_id", "cluster_id", "distance", "cutoff")


CLUSTER_OUTLIERS_SQL = f"""
WITH {SCANNERS}, {ASSIGNED},
cutoffs AS (
    SELECT cluster_id, list(distance ORDER BY distance)[(99 * count(*) + 99) // 100] AS cutoff
    FROM assigned GROUP BY cluster_id
)
SELECT scanner_id, cluster_id, distance, cutoff
FROM assigned JOIN cutoffs USING (cluster_id) WHERE distance > cutoff
"""


def flag_threshold_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall of the flagged clusters for thresholds from 0% to 95%."""
    assigned = reports.assign_profile_points(*_read_profiles_and_model(spark, sf_dir))
    return reports.flag_threshold_curve(assigned)


FLAG_THRESHOLD_CURVE_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {CLUSTERS}
SELECT *, labelled / nullif(scanners, 0) AS label_precision,
       labelled / (SELECT nullif(count(*), 0) FROM profiles WHERE mirai) AS label_recall
FROM (
    SELECT bar::INT AS threshold_percent, count(cluster_id) AS clusters,
           coalesce(sum(size), 0)::BIGINT AS scanners,
           coalesce(sum(labelled), 0)::BIGINT AS labelled
    FROM range(0, 100, 5) bars(bar) LEFT JOIN clusters ON 100 * labelled > bar * size GROUP BY bar
)
"""


def model_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the contingency table and adjusted Rand index of the two stored models."""
    models = (
        read_model(spark, sf_dir, name) for name in ("ports_only", "bucket_ports")
    )
    return agreement.model_agreement(
        read_profiles(spark, sf_dir), *models
    ).withColumnsRenamed(
        {"first_cluster": "port_cluster", "second_cluster": "bucket_cluster"}
    )


MODEL_AGREEMENT_SQL = f"""
WITH {SCANNERS}, {ASSIGNED}, {BUCKET_ASSIGNED},
cells AS (
    SELECT p.cluster_id AS port_cluster, b.cluster_id AS bucket_cluster, count(*) AS scanners
    FROM assigned p JOIN bucket_assigned b USING (row_id) GROUP BY ALL
),
pairs AS (
    SELECT sum(scanners * (scanners - 1)) AS in_both, sum(scanners * (by_port - 1)) AS in_port,
           sum(scanners * (by_bucket - 1)) AS in_bucket, sum(scanners * (total - 1)) AS overall,
           in_port * in_bucket / greatest(overall, 1) AS expected
    FROM (
        SELECT scanners, sum(scanners) OVER (PARTITION BY port_cluster) AS by_port,
               sum(scanners) OVER (PARTITION BY bucket_cluster) AS by_bucket,
               sum(scanners) OVER () AS total
        FROM cells
    )
)
SELECT cells.*, coalesce((in_both - expected) / nullif((in_port + in_bucket) / 2 - expected, 0), 1)
           AS adjusted_rand
FROM cells, pairs
"""
