"""Tracking job: cluster each day's reports and track the clusters across days."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import union_all
from scansift.operators.baskets import top_ports
from scansift.operators.centers import CENTER_SCHEMA, CenterModel
from scansift.operators.features import PORT_PREFIX, FeatureSpace, basket_points
from scansift.operators.feed import with_event_date
from scansift.operators.kmeans import KMeansSettings, fit_points
from scansift.operators.tracking import cluster_events, update_tracked_centers
from scansift.operators.trends import build_daily_baskets
from scansift.plans.deliveries import build_day_filter, find_days_with_new_rows
from scansift.schemas import LABEL_COLUMN
from scansift.session import run_concurrently
from scansift.sources.stored_table import StoredTable

# Use fewer clusters than usual because a day's smallest clusters are noisy, and more ports so that
# no cluster depends on one that may leave the vocabulary tomorrow. Subclusters need not converge.
TRACKING_SETTINGS = KMeansSettings(k=40, n_ports=100, max_iterations=5)

# Each day is summarised by k times this many subclusters, which are then grouped into clusters.
SUBCLUSTERS_PER_CLUSTER = 4

BASKET_SCHEMA = "day date, ports array<string>, scanners bigint, labelled bigint"
MODEL_SCHEMA = f"day date, {CENTER_SCHEMA}, size bigint"
EVENT_SCHEMA = (
    "day date, event string, cluster string, parent string, track string, "
    "reports bigint, mirai_ratio double, notable_ports array<string>"
)


class ClusterTracks:
    """Daily models, each with its own vocabulary, and cluster events, partitioned by day.

    A day depends only on itself and earlier days, so adding a day fits only that day and leaves
    earlier rows unchanged. Late-arriving reports trigger a refit of their own day; later days are
    regrouped but not refitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: KMeansSettings = TRACKING_SETTINGS,
    ) -> None:
        self._spark, self._settings = spark, settings
        self._baskets = StoredTable(spark, f"{path}/baskets", BASKET_SCHEMA)
        self._fine = StoredTable(spark, f"{path}/fine", MODEL_SCHEMA)
        self._models = StoredTable(spark, f"{path}/models", MODEL_SCHEMA)
        self._events = StoredTable(spark, f"{path}/events", EVENT_SCHEMA)

    def update(self, feed: DataFrame) -> list[str]:
        """Process the days that are new or have additional reports, and return their dates."""
        processed_counts = self._events.progress.get("taken", {})
        pending = find_days_with_new_rows(
            with_event_date(feed), F.col("day"), processed_counts
        )
        if not pending:
            return []
        reports = feed.where(build_day_filter("seen_at", pending))
        self._baskets.replace_days(build_daily_baskets(reports, LABEL_COLUMN), pending)
        fits = run_concurrently(self._spark, self._fit_fine, pending)
        self._fine.replace_days(union_all(fits.values()), pending)

        days = sorted(processed_counts | pending)
        stale_days = days[days.index(min(pending)) :]
        warm_start_days = days[: -len(stale_days)][-1:]
        models = self._regroup(warm_start_days, stale_days)
        baskets = {day: self._baskets.read([day]) for day in models}
        events = cluster_events(
            baskets, models, known_tracks=self._events.read(warm_start_days)
        )
        # Only this final commit marks the days as processed, so an interrupted run is reprocessed.
        self._events.replace_days(
            events.where(F.col("day") >= stale_days[0]),
            stale_days,
            taken=processed_counts | pending,
        )
        return list(pending)

    def read(self) -> DataFrame:
        """Return the stored output of :func:`~scansift.operators.tracking.cluster_events`."""
        return self._events.read()

    def _fit_fine(self, day: str) -> DataFrame:
        baskets = self._baskets.read([day])
        space = FeatureSpace(top_ports(baskets, self._settings.n_ports))
        settings = replace(self._settings, k=SUBCLUSTERS_PER_CLUSTER * self._settings.k)
        fit = fit_points(basket_points(baskets, space), space, settings)
        return _with_day_column(fit.centers(), day)

    def _regroup(
        self, warm_start_days: list[str], stale_days: list[str]
    ) -> dict[str, CenterModel]:
        models = {
            day: model
            for day, (model, _) in _load(self._models, warm_start_days).items()
        }
        for day, (subclusters, sizes) in _load(self._fine, stale_days).items():
            previous_model = models[max(models)] if models else None
            models[day] = update_tracked_centers(
                previous_model, subclusters, sizes, self._settings.k
            )
        center_dfs = (
            _with_day_column(models[day].center_rows(self._spark), day)
            for day in stale_days
        )
        self._models.replace_days(union_all(center_dfs), stale_days)
        return models


def _with_day_column(df: DataFrame, day: str) -> DataFrame:
    return df.withColumn("day", F.lit(day).cast("date"))


def _load(
    table: StoredTable, days: list[str]
) -> dict[str, tuple[CenterModel, np.ndarray]]:
    """Load the model and cluster sizes for each of the given days, oldest first."""
    models_by_day = {}
    for day, centers_pdf in (
        table.read(days).toPandas().sort_values("cluster_id").groupby("day")
    ):
        space = FeatureSpace(
            tuple(
                name.removeprefix(PORT_PREFIX) for name in centers_pdf.features.iloc[0]
            )
        )
        model = CenterModel(
            space,
            centers_pdf.cluster_id.to_numpy(),
            np.array(centers_pdf.center.tolist()),
        )
        models_by_day[day.isoformat()] = model, centers_pdf["size"].to_numpy()
    return models_by_day
