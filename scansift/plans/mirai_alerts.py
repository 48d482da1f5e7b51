"""Mirai detection job: score clusters on one day's files, then alert on streaming reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.operators.cluster_reports import FLAG_THRESHOLD, full_cluster_report
from scansift.operators.kmeans import DEFAULT_SETTINGS, KMeansSettings, fit_feature_sets
from scansift.plans.summary import FitSummary
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize
from scansift.sources.outputs import validate_output_paths, load_model
from scansift.sources.profile_csv import ALL_COLUMNS, scan_csv
from scansift.sources.stored_table import MergeOnReadTable
from scansift.streaming.reports import TableJob, deduplicate_reports

MODELS = ("ports_only", "bucket_ports")

RATING_SCHEMA = (
    "name string, cluster_id bigint, size bigint, mirai_ratio double, flagged boolean"
)
ALERT_SCHEMA = (
    "model string, report_id bigint, scanner_id bigint, cluster_id bigint, size bigint, "
    "mirai_ratio double, alert boolean"
)


@dataclass(frozen=True)
class AlertModels(FitSummary):
    """Training summary. ``clusters`` holds each cluster's size, Mirai ratio, flag and center."""

    scanners: int
    invalid_lines: int
    clusters: DataFrame


def train_alert_models(
    spark: SparkSession,
    input_path: str,
    models_path: str,
    settings: KMeansSettings = DEFAULT_SETTINGS,
    threshold: float = FLAG_THRESHOLD,
    replace: bool = False,
    columns: Sequence[str] = ALL_COLUMNS,
) -> AlertModels:
    """Train both models on profile CSV files and save them with all their cluster scores."""
    validate_output_paths(spark, [models_path], replace)
    loaded = scan_csv(
        spark, input_path, [PORTS_COLUMN, "packets", LABEL_COLUMN], columns
    ).checked()
    clusterings = fit_feature_sets(loaded.profiles, MODELS, settings, LABEL_COLUMN)

    def score_clusters(name: str) -> DataFrame:
        model = clusterings[name].model
        points = clusterings[name].points
        report = full_cluster_report(model.assign_points(points), model, threshold)
        return report.select(F.lit(name).alias("name"), "*")

    clusters = union_all(map(score_clusters, MODELS))
    summary = AlertModels(
        clusterings, loaded.valid_lines, loaded.invalid_lines, clusters
    )
    summary.write(spark, models_path, replace)
    return summary


class MiraiAlerts(TableJob):
    """Assign each report to a cluster per saved model and set ``alert`` if the cluster is flagged.

    ``models_path`` is a directory written by :func:`train_alert_models`, or the report job's
    summary directory. Reports without a packet bucket produce no row for bucket_ports. The label
    of an incoming report is never read.
    """

    def __init__(self, spark: SparkSession, path: str, models_path: str) -> None:
        super().__init__(spark, path)
        self.table = MergeOnReadTable(
            spark, f"{path}/alerts", ALERT_SCHEMA, merge=lambda df: df
        )
        self._models = {
            name: load_model(spark, f"{models_path}/models/{name}") for name in MODELS
        }
        ratings = spark.read.schema(RATING_SCHEMA).json(
            f"{models_path}/clusters", mode="FAILFAST"
        )
        self._ratings = ratings.withColumnsRenamed(
            {"name": "model", "flagged": "alert"}
        )

    def changes(self, reports: DataFrame) -> DataFrame:
        nearest_centers = {
            name: model.nearest_to_profile() for name, model in self._models.items()
        }
        cluster_cols = (
            center["cluster_id"].alias(name) for name, center in nearest_centers.items()
        )
        return deduplicate_reports(reports, "scanner_id", *cluster_cols)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Force evaluation so the state store advances; with an empty model Spark would skip it.
        assignments = materialize(batch).unpivot(
            ["report_id", "scanner_id"], MODELS, "model", "cluster_id"
        )
        # Safe to broadcast: there is one row per cluster center, and model size is validated.
        scored = assignments.join(F.broadcast(self._ratings), ["model", "cluster_id"])
        self.table.upsert(scored, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
