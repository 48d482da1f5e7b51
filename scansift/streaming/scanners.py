"""Streaming jobs that maintain per-scanner profiles and sessions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.operators.feed import sessionize_reports, with_event_date, join_spells
from scansift.operators.joins import join_lookup
from scansift.operators.selection import explode_ports
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize
from scansift.sources.stored_table import MergeOnReadTable
from scansift.streaming.reports import TableJob, deduplicate_reports

RUNNING_PROFILE_SCHEMA = (
    "scanner_id bigint, reports bigint, packets bigint, bytes bigint, numports bigint, "
    "mirai boolean, last_seen timestamp_ntz"
)
PORT_SCHEMA = "scanner_id bigint, port string"
SESSION_SCHEMA = (
    "scanner_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, "
    "reports bigint, labelled bigint"
)


def _aggregate_profiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("scanner_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("reports", "packets", "bytes", "numports")
        ),
        F.max(LABEL_COLUMN).alias(LABEL_COLUMN),
        F.max("last_seen").alias("last_seen"),
    )


class RunningProfiles(TableJob):
    """Maintain each scanner's running totals, distinct port count, label and last-seen time.

    A scanner's ports are never collected into one list, and the state store only holds report IDs.
    Each batch stores the (scanner, port) pairs not seen in earlier batches, and each new pair
    increments that scanner's ``numports``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.table = MergeOnReadTable(
            spark,
            f"{path}/profiles",
            RUNNING_PROFILE_SCHEMA,
            _aggregate_profiles,
            key="scanner_id",
        )
        self._ports = MergeOnReadTable(
            spark, f"{path}/ports", PORT_SCHEMA, merge=lambda rows: rows
        )

    def changes(self, reports: DataFrame) -> DataFrame:
        last_seen = F.col("seen_at").alias("last_seen")
        return deduplicate_reports(
            reports,
            "scanner_id",
            PORTS_COLUMN,
            "packets",
            "bytes",
            LABEL_COLUMN,
            last_seen,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        reports = materialize(batch)
        new_ports = self._store_new_ports(reports, f"batch-{batch_id}")
        delta = reports.withColumns(
            {"reports": F.lit(1), "numports": F.lit(0)}
        ).unionByName(
            new_ports.withColumn("numports", F.lit(1)), allowMissingColumns=True
        )
        self.table.upsert(_aggregate_profiles(delta), batch_id=batch_id)
        self._ports.fold_if_due()

    def _store_new_ports(self, reports: DataFrame, part: str) -> DataFrame:
        port_lists = reports.select("scanner_id", PORTS_COLUMN)
        ports = explode_ports(port_lists, "scanner_id").distinct()
        # A replayed batch may have already committed its part, so exclude and overwrite it.
        if prior_parts := self._ports.parts.keys() - {part}:
            scanners = port_lists.select("scanner_id").distinct()
            seen = join_lookup(
                self._ports.read(prior_parts), scanners, ["scanner_id"], "left_semi"
            )
            ports = ports.join(seen, ports.columns, "left_anti")
        self._ports.commit({part: self._ports.stage(ports)})
        return self._ports.read([part])

    def result(self) -> DataFrame:
        return self.table.current()


class ActivitySpells(TableJob):
    """Sessionize each scanner's reports, splitting on inactivity longer than ``gap``.

    Each batch is sessionized independently, and the table merges sessions within ``gap`` of each
    other. A late report can therefore merge two stored sessions at any time, whereas a session
    window only allows this up to the watermark.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = timedelta(days=1)
    ) -> None:
        super().__init__(spark, path)
        merge = partial(join_spells, gap=gap)
        self.table = MergeOnReadTable(
            spark, f"{path}/spells", SESSION_SCHEMA, merge, key="scanner_id"
        )
        self._gap = gap

    def changes(self, reports: DataFrame) -> DataFrame:
        return deduplicate_reports(
            with_event_date(reports), "scanner_id", "seen_at", LABEL_COLUMN
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(sessionize_reports(batch, self._gap), batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.current()
