"""Clustering job: group scanners with similar behavior using k-means."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.operators.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    compare_clusterings,
    fit_feature_sets,
)
from scansift.plans.summary import FitSummary
from scansift.schemas import PORTS_COLUMN
from scansift.sources.outputs import validate_output_paths, write_centers
from scansift.sources.profile_csv import ALL_COLUMNS, scan_csv


@dataclass(frozen=True)
class ClusteringSummary(FitSummary):
    """Clustering job results. ``scores`` has one row per model, ``sizes`` one per cluster."""

    scanners: int
    invalid_lines: int
    without_numbers: int
    scores: DataFrame
    sizes: DataFrame


def run_port_clustering(
    spark: SparkSession,
    input_path: str,
    numeric_centers_path: str,
    port_centers_path: str,
    settings: KMeansSettings = DEFAULT_SETTINGS,
    replace: bool = False,
    columns: Sequence[str] = ALL_COLUMNS,
) -> ClusteringSummary:
    """Fit the numeric_ports and ports_only models on profile CSV files and save their centers.

    Scanners without a finite lifetime or packet count are excluded from numeric_ports only.
    """
    output_paths = {
        "numeric_ports": numeric_centers_path,
        "ports_only": port_centers_path,
    }
    validate_output_paths(spark, output_paths.values(), replace)
    loaded = scan_csv(
        spark, input_path, [PORTS_COLUMN, "lifetime", "packets"], columns
    ).checked()
    clusterings = fit_feature_sets(loaded.profiles, list(output_paths), settings)
    for name, path in output_paths.items():
        write_centers(spark, clusterings[name].model, path, replace)
    scores = compare_clusterings(clusterings)
    sizes = union_all(
        clustering.centers().select(F.lit(name).alias("name"), "cluster_id", "size")
        for name, clustering in clusterings.items()
    )
    return ClusteringSummary(
        scanners=loaded.valid_lines,
        invalid_lines=loaded.invalid_lines,
        without_numbers=loaded.valid_lines - clusterings["numeric_ports"].scanners,
        scores=scores,
        sizes=sizes,
        clusterings=clusterings,
    )
