"""Report job: identify scanner clusters with a high Mirai ratio and their countries of origin."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.operators.cluster_reports import (
    FLAG_THRESHOLD,
    cluster_distribution,
    full_cluster_report,
)
from scansift.operators.kmeans import (
    DEFAULT_SETTINGS,
    KMeansSettings,
    compare_clusterings,
    fit_feature_sets,
)
from scansift.operators.profiling import traffic_profile
from scansift.plans.summary import FitSummary
from scansift.schemas import LABEL_COLUMN, PROFILE_TYPES
from scansift.scratch import materialize
from scansift.session import run_concurrently
from scansift.sources.outputs import validate_output_paths, write_cluster_report
from scansift.sources.profile_csv import ALL_COLUMNS, scan_csv

INSPECTED_CLUSTER = 12


@dataclass(frozen=True)
class MiraiReport(FitSummary):
    """Report job results. ``clusters`` holds every cluster of both models, with size and center."""

    scanners: int
    invalid_lines: int
    labelled: int
    without_bucket: int
    statistics: DataFrame
    correlations: DataFrame
    packet_histogram: DataFrame
    scores: DataFrame
    label_ratios: DataFrame
    countries: DataFrame
    clusters: DataFrame


def run_mirai_report(
    spark: SparkSession,
    input_path: str,
    bucket_report_path: str,
    port_report_path: str,
    settings: KMeansSettings = DEFAULT_SETTINGS,
    threshold: float = FLAG_THRESHOLD,
    inspect: int = INSPECTED_CLUSTER,
    replace: bool = False,
    columns: Sequence[str] = ALL_COLUMNS,
) -> MiraiReport:
    """Fit bucket_ports and ports_only on profile CSVs and write a CSV of flagged clusters for each.

    The label is used only to score the clusters, never for fitting. The returned report also
    includes a traffic profile and a country breakdown of cluster ``inspect`` of ports_only.
    """
    output_paths = {"bucket_ports": bucket_report_path, "ports_only": port_report_path}
    validate_output_paths(spark, output_paths.values(), replace)
    loaded = scan_csv(spark, input_path, list(PROFILE_TYPES), columns).checked()
    profiles = loaded.profiles

    clusterings = fit_feature_sets(profiles, list(output_paths), settings, LABEL_COLUMN)
    scores = compare_clusterings(clusterings)

    def write_report(name: str) -> DataFrame:
        model = clusterings[name].model
        points = clusterings[name].points
        report = materialize(
            full_cluster_report(model.assign_points(points), model, threshold)
        )
        write_cluster_report(
            report.filter("flagged"), model.space.names, output_paths[name], replace
        )
        return report.select(F.lit(name).alias("name"), "*")

    clusters = union_all(run_concurrently(spark, write_report, output_paths).values())
    ratios = clusters.select("name", "cluster_id", "size", "mirai_ratio", "flagged")
    countries = cluster_distribution(profiles, clusterings["ports_only"].model, inspect)
    labelled, statistics, correlations, packet_histogram = traffic_profile(profiles)
    return MiraiReport(
        scanners=loaded.valid_lines,
        invalid_lines=loaded.invalid_lines,
        labelled=labelled,
        without_bucket=loaded.valid_lines - clusterings["bucket_ports"].scanners,
        statistics=statistics,
        correlations=correlations,
        packet_histogram=packet_histogram,
        scores=scores,
        label_ratios=ratios.filter(F.col("mirai_ratio") > 0).orderBy(
            "name", "cluster_id"
        ),
        countries=countries.orderBy("rank"),
        clusters=clusters,
        clusterings=clusterings,
    )
