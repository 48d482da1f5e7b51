"""Streaming jobs that apply and update a clustering model."""

from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.numbers import exceeds_share
from scansift.operators.centers import CenterModel, center_coordinates, cluster_totals
from scansift.operators.cluster_reports import FLAG_THRESHOLD
from scansift.operators.features import weighted_points
from scansift.operators.feed import (
    with_event_date,
    delivery_date,
    distinct_days,
    event_date,
)
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize
from scansift.sources.stored_table import StoredTable
from scansift.streaming.reports import TableJob, deduplicate_reports

FLAGGED_SCHEMA = (
    "day date, cluster_id bigint, reports bigint, labelled bigint, mirai_ratio double"
)
STREAMING_CENTER_SCHEMA = "cluster_id bigint, feature string, value double, mass double"


class FlaggedClusters(TableJob):
    """Flag clusters whose share of labelled reports per ``day`` strictly exceeds ``threshold``.

    The aggregation state only holds counts per day and cluster, so each batch can overwrite the full
    result. This also unflags any cluster that drops back to the threshold or below.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: CenterModel,
        threshold: float = FLAG_THRESHOLD,
    ) -> None:
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/flagged", FLAGGED_SCHEMA)
        self._model, self._threshold = model, threshold

    def changes(self, reports: DataFrame) -> DataFrame:
        assigned = self._model.assign(
            with_event_date(reports).filter(self._model.space.has_vector())
        )
        return (
            deduplicate_reports(assigned, "day", "cluster_id", LABEL_COLUMN)
            .groupBy("day", "cluster_id")
            .agg(
                F.count("*").alias("reports"),
                F.count_if(LABEL_COLUMN).alias("labelled"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        labelled = F.col("labelled")
        reports = F.col("reports")
        flagged = batch.filter(exceeds_share(labelled, reports, self._threshold))
        self.table.replace(
            flagged.withColumn("mirai_ratio", labelled / reports), batch_id=batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True, eq=False)
class _FadingModel:
    """Cluster centers and their exponentially decayed weights (``masses``) as of ``day``."""

    model: CenterModel
    masses: np.ndarray
    day: date | None

    def absorb(
        self, points: DataFrame, day: date, half_life_days: float
    ) -> "_FadingModel":
        """Update each center to the decay-weighted mean of its history and that day's points."""
        previous_day = self.day or day
        as_of_day = max(previous_day, day)
        decayed = self.masses * 0.5 ** (
            (as_of_day - previous_day).days / half_life_days
        )
        recency_weight = 0.5 ** ((as_of_day - day).days / half_life_days)

        centers = self.model.centers
        totals = cluster_totals(self.model.assign_points(points), self.model)
        added = totals.sizes * recency_weight
        step_sizes = np.divide(
            added, decayed + added, out=np.zeros_like(added), where=added > 0
        )
        new_centers = centers + step_sizes[:, None] * (totals.means(centers) - centers)
        return _FadingModel(
            self.model.moved_to(new_centers), decayed + added, as_of_day
        )


class MovingCenters(TableJob):
    """Streaming k-means with exponential decay.

    The output has one row per ``cluster_id`` and ``feature``, with its ``value`` and the cluster's
    ``mass`` (decayed report count). A report's weight halves every ``half_life_days`` of event
    time, so decay is independent of the trigger interval and late reports are decayed on arrival.
    Each initial center has the weight of ``starting_mass`` reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: CenterModel,
        half_life_days: float = 3.0,
        starting_mass: float = 10.0,
    ) -> None:
        super().__init__(spark, path)
        self.table = StoredTable(spark, f"{path}/centers", STREAMING_CENTER_SCHEMA)
        self._start = _FadingModel(
            start, np.full(len(start.cluster_ids), starting_mass), None
        )
        self._half_life_days = half_life_days

    def changes(self, reports: DataFrame) -> DataFrame:
        # Cap the event date at the delivery date so one skewed clock cannot decay all later reports.
        day = F.least(event_date(), delivery_date()).alias("day")
        return deduplicate_reports(reports, day, PORTS_COLUMN, "packets", "lifetime")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        state = self._load()
        points = materialize(weighted_points(batch, state.model.space, ["day"]))
        for day in map(date.fromisoformat, distinct_days(points)):
            state = state.absorb(
                points.filter(F.col("day") == day), day, self._half_life_days
            )
        as_of_day = state.day and state.day.isoformat()
        self.table.replace(self._rows(state), batch_id=batch_id, day=as_of_day)

    def result(self) -> DataFrame:
        return self.table.read() if self.table.parts else self._rows(self._start)

    def model(self) -> CenterModel:
        """Return the current model for scoring."""
        return self._load().model

    def _rows(self, state: _FadingModel) -> DataFrame:
        centers_df = center_coordinates(
            state.model.center_rows(self.spark, mass=state.masses)
        )
        return centers_df.select(*self.table.schema.names)

    def _load(self) -> _FadingModel:
        day = self.table.progress.get("day")
        if day is None:
            return self._start
        centers_df = self.table.read()
        model = CenterModel.from_weights(
            centers_df.withColumnRenamed("value", "weight")
        )
        masses = sorted(centers_df.select("cluster_id", "mass").distinct().collect())
        return _FadingModel(
            model, np.array([mass for _, mass in masses]), date.fromisoformat(day)
        )
