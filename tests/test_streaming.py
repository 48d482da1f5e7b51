"""Streaming output is independent of arrival order, batch boundaries, restarts and replays."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from scansift.operators.centers import CenterModel
from scansift.operators.features import FeatureSpace
from scansift.operators.watchlist import Watchlist
from scansift.plans.mirai_alerts import MiraiAlerts, train_alert_models
from scansift.queries import streams
from scansift.queries.stored_models import read_model
from scansift.sources.tables import read_feed, read_table
from scansift.streaming.archive import ReportArchive
from scansift.streaming.clusters import FlaggedClusters, MovingCenters
from scansift.streaming.ports import DailyTopPorts, WatchlistSupport
from scansift.streaming.reports import TableJob, read_report_stream
from scansift.streaming.scanners import ActivitySpells, RunningProfiles
from tests.helpers import assert_same_rows, read_rows, run_sql
from tests.made_up_tables import HEADER, START, write_table

TELNET_WEB_MODEL = CenterModel(
    FeatureSpace(("23", "2323", "80")),
    np.array([0, 1]),
    np.array([[1.0, 0, 0], [0, 0, 1.0]]),
)


class ReportFileSource:
    """A file-based report stream that reads each file as one micro-batch."""

    def __init__(self, spark, input_dir: Path) -> None:
        input_dir.mkdir()
        self.folder, self.files = input_dir, 0
        self.stream = read_report_stream(spark, str(input_dir), batch_bytes=1)

    def deliver(self, reports: list[dict]) -> None:
        self.files += 1
        staging_path = self.folder / ".draft"
        write_table(staging_path, "profile_feed", reports)
        staging_path.rename(self.folder / f"{self.files}.parquet")

    def await_processing(self, query) -> None:
        while (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            < self.files
        ):
            query.processAllAvailable()


@pytest.fixture
def inbox(spark, tmp_path) -> ReportFileSource:
    return ReportFileSource(spark, tmp_path / "inbox")


def make_report(
    report_id: int, hours: float = 0, ports: str = "23", mirai: bool | None = None
) -> dict:
    timestamp = START + timedelta(hours=hours)
    base_row = {
        "report_id": report_id,
        "scanner_id": 1,
        "seen_at": timestamp,
        "sent_at": timestamp,
    }
    return base_row | {"ports_scanned_str": ports, "mirai": mirai}


def fail_after_batch_write(job: TableJob, stream_df) -> None:
    """Fail right after a micro-batch is written so that Spark replays it on restart."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise OSError("stopped")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(stream_df)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ReportArchive, streams.STREAM_ARCHIVE_REPORTS_SQL),
        (DailyTopPorts, streams.STREAM_DAILY_TOP_PORTS_SQL),
        (WatchlistSupport, streams.STREAM_WATCHLIST_SUPPORT_SQL),
        (FlaggedClusters, streams.STREAM_FLAGGED_CLUSTERS_SQL),
        (RunningProfiles, streams.STREAM_SCANNER_PROFILES_SQL),
        (ActivitySpells, streams.STREAM_ACTIVITY_SPELLS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_batch_query_after_restarts(
    spark, odd_dir, inbox, tmp_path, kind, sql
):
    def create_job():
        path = str(tmp_path / "job")
        if kind is WatchlistSupport:
            return kind(
                spark, path, Watchlist(read_table(spark, odd_dir, "port_watchlist"))
            )
        if kind is FlaggedClusters:
            return kind(spark, path, read_model(spark, odd_dir))
        return kind(spark, path)

    unordered_reports = read_rows(odd_dir, "profile_feed")
    inbox.deliver(unordered_reports[:400])
    create_job().catch_up(inbox.stream)
    inbox.deliver(unordered_reports[300:700])
    if issubclass(kind, TableJob):
        fail_after_batch_write(create_job(), inbox.stream)
    inbox.deliver(unordered_reports[600:] + unordered_reports[:50])

    expected = run_sql(odd_dir, sql)
    result_df = create_job().catch_up(inbox.stream)
    assert_same_rows(result_df.select(expected.columns), expected.fetchall())


def test_hot_key_is_deduplicated_before_state_store(spark, inbox, tmp_path):
    inbox.deliver([make_report(1)] * 5000 + [make_report(2)])
    query = ReportArchive(spark, str(tmp_path / "job")).start(
        inbox.stream, "100 milliseconds"
    )
    try:
        inbox.await_processing(query)
    finally:
        query.stop()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_archive_is_partitioned_by_day(spark, inbox, tmp_path):
    inbox.deliver(
        [make_report(1, 23.999), make_report(2, 24), make_report(3) | {"seen_at": None}]
    )
    ReportArchive(spark, str(tmp_path / "job")).catch_up(inbox.stream)
    partitions = sorted(
        path.name for path in (tmp_path / "job" / "reports").glob("day=*")
    )
    assert partitions == [
        "day=2024-02-22",
        "day=2024-02-23",
        "day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_late_report_merges_two_sessions(spark, inbox, tmp_path):
    job = ActivitySpells(spark, str(tmp_path / "job"))
    inbox.deliver([make_report(1, 0), make_report(2, 48), make_report(3, 72.001)])
    assert job.catch_up(inbox.stream).count() == 3
    inbox.deliver([make_report(4, 24, mirai=True)])
    assert_same_rows(
        job.catch_up(inbox.stream).select("reports", "labelled"), [(3, 1), (1, 0)]
    )


def test_cluster_is_unflagged_while_query_is_running(spark, inbox, tmp_path):
    job = FlaggedClusters(spark, str(tmp_path / "job"), TELNET_WEB_MODEL)
    query = job.start(inbox.stream, every="100 milliseconds")
    try:
        inbox.deliver(
            [make_report(0, mirai=True), make_report(1), make_report(2), make_report(3)]
        )
        inbox.await_processing(query)
        assert_same_rows(job.result(), [(START.date(), 0, 4, 1, 0.25)])
        inbox.deliver([make_report(4)])
        inbox.await_processing(query)
        assert job.result().isEmpty()
    finally:
        query.stop()


def test_center_weights_decay_by_event_time_across_restarts(spark, inbox, tmp_path):
    def update_telnet_center(reports: list[dict]) -> tuple[float, float]:
        inbox.deliver(reports)
        job = MovingCenters(
            spark, str(tmp_path / "job"), TELNET_WEB_MODEL, 1, starting_mass=2
        )
        centers_df = job.catch_up(inbox.stream)
        assert job.model().centers[1].tolist() == [0, 0, 1]
        return centers_df.filter("cluster_id = 0 AND feature = 'Port2323'").first()[2:]

    ports = "23-2323"
    assert update_telnet_center(
        [make_report(1, 0, ports), make_report(2, 0, ports)]
    ) == (0.5, 4)
    # After a day the weight decays from 4 to 2, equal to the new reports'. Report 1 is a duplicate.
    assert update_telnet_center(
        [make_report(3, 24), make_report(4, 24), make_report(1, 0, ports)]
    ) == (0.25, 4)
    # Two reports arriving a day late have a combined weight of 1.
    assert update_telnet_center(
        [make_report(5, 0, ports), make_report(6, 0, ports)]
    ) == pytest.approx((0.4, 5))


def test_far_future_event_time_does_not_block_center_updates(spark, inbox, tmp_path):
    job = MovingCenters(
        spark, str(tmp_path / "job"), TELNET_WEB_MODEL, 1, starting_mass=1
    )
    inbox.deliver([make_report(1) | {"seen_at": START.replace(year=2038)}])
    job.catch_up(inbox.stream)
    inbox.deliver([make_report(2, 0, "23-2323"), make_report(3, 0, "23-2323")])
    centers_df = job.catch_up(inbox.stream)
    assert centers_df.filter("cluster_id = 0 AND feature = 'Port2323'").first()[2:] == (
        0.5,
        4,
    )


def test_saved_models_emit_alerts_once_per_report(spark, inbox, tmp_path):
    scanners = (
        [("23", "true")] * 2
        + [("23", "")] * 3
        + [("80", "true")]
        + [("80", "false")] * 4
    )
    lines = [
        HEADER,
        "not a profile",
        *(f"1,{port},7,,,,,{label}," for port, label in scanners),
    ]
    (tmp_path / "day.csv").write_text("\n".join(lines))
    training_summary = train_alert_models(
        spark, f"{tmp_path}/day.csv", f"{tmp_path}/models"
    )
    assert (training_summary.scanners, training_summary.invalid_lines) == (10, 1)

    def create_job():
        return MiraiAlerts(spark, f"{tmp_path}/job", f"{tmp_path}/models")

    telnet_report = make_report(1, ports="23-22") | {"packets": 6, "seen_at": None}
    web_report = make_report(2, ports="80", mirai=True)
    inbox.deliver([telnet_report])
    fail_after_batch_write(create_job(), inbox.stream)
    inbox.deliver([web_report, telnet_report, web_report])
    assert_same_rows(
        create_job().catch_up(inbox.stream).drop("scanner_id", "cluster_id"),
        [
            ("ports_only", 1, 5, 0.4, True),
            ("bucket_ports", 1, 5, 0.4, True),
            ("ports_only", 2, 5, 0.2, False),
        ],
    )


def test_updated_centers_fit_holdout_data_better(spark, medium_dir, inbox, tmp_path):
    cutoff = START + timedelta(days=12)
    inbox.deliver(
        [
            row
            for row in read_rows(medium_dir, "profile_feed")
            if row["sent_at"] < cutoff
        ]
    )
    initial_model = read_model(spark, medium_dir)
    job = MovingCenters(spark, str(tmp_path / "job"), initial_model)
    job.catch_up(inbox.stream)

    holdout_df = read_feed(spark, medium_dir).filter(
        f"sent_at >= TIMESTAMP_NTZ '{cutoff}'"
    )
    initial_distance = initial_model.assign(holdout_df).agg({"distance": "avg"}).first()
    updated_distance = job.model().assign(holdout_df).agg({"distance": "avg"}).first()
    assert updated_distance[0] < 0.9 * initial_distance[0]
