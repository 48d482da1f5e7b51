import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

from pyspark.ml.clustering import KMeans

from scansift.operators.kmeans import KMeansSettings
from scansift.plans.cluster_tracks import ClusterTracks
from scansift.sources.tables import read_feed
from tests.helpers import assert_same_rows, make_table_df, read_rows
from tests.made_up_tables import START


def test_detects_cluster_lifecycle_events(spark, tmp_path):
    """With k=3, web scanners split into two clusters only on the day with one other scanner group."""
    telnet = "23-2323-26-1023"
    mail = "25-465-587-110"
    outbreak = "7001-7002-7003-7004"
    web = ["80-443-8000-8080", "80-443-8000-8080-8443"]
    ports_by_day = {
        0: [telnet, mail, *web],
        1: [telnet, *web],
        4: [telnet, outbreak, *web],
    }
    scans = [
        (day, ports)
        for day, port_sets in ports_by_day.items()
        for ports in port_sets * 20
    ]
    reports = [
        {
            "report_id": index,
            "seen_at": START + timedelta(days=day),
            "ports_scanned_str": ports,
        }
        for index, (day, ports) in enumerate(scans)
    ]
    job = ClusterTracks(spark, str(tmp_path), KMeansSettings(k=3))
    job.update(make_table_df(spark, "profile_feed", reports))

    rows = job.read().collect()
    events = [
        ((row.day - START.date()).days, row.event, row.notable_ports[0]) for row in rows
    ]
    assert sorted(events) == [
        (0, "initial", "1023"),
        (0, "initial", "110"),
        (0, "initial", "443"),
        (1, "continued", "1023"),
        (1, "split", "443"),
        (1, "split", "443"),
        (1, "vanished", "110"),
        (4, "appeared", "7001"),
        (4, "continued", "1023"),
        (4, "merged", "443"),
        (4, "merged", "443"),
    ]
    telnet_rows = [row for row in rows if row.notable_ports[0] == "1023"]
    assert {row.track for row in telnet_rows} == {
        min(row.cluster for row in telnet_rows)
    }


def test_events_cover_all_reports_and_clusters(spark, odd_dir, tmp_path):
    job = ClusterTracks(spark, str(tmp_path), KMeansSettings(k=6))
    job.update(read_feed(spark, odd_dir))
    events = job.read().collect()
    clusters = {row.cluster: row for row in events if row.cluster}
    daily_counts = Counter()
    for row in clusters.values():
        daily_counts[row.day] += row.reports
    event_times = {
        row["report_id"]: row["seen_at"] for row in read_rows(odd_dir, "profile_feed")
    }
    assert daily_counts == Counter(
        seen_at.date() for seen_at in event_times.values() if seen_at
    )

    expected_parents = {
        name for name, row in clusters.items() if row.day < max(daily_counts)
    }
    assert {row.parent for row in events if row.parent} == expected_parents


def test_stable_population_keeps_tracks_and_incremental_update_preserves_history(
    spark, small_dir, tmp_path
):
    population = [row["ports_scanned_str"] for row in read_rows(small_dir)]
    reports = [
        {
            "report_id": i,
            "seen_at": START + timedelta(days=i // 4000),
            "ports_scanned_str": ports,
        }
        for i, ports in enumerate(random.Random(1).choices(population, k=16_000))
    ]
    job = ClusterTracks(spark, str(tmp_path))
    job.update(make_table_df(spark, "profile_feed", reports[:12_000]))
    existing_rows = job.read().collect()

    job = ClusterTracks(spark, str(tmp_path))
    feed_df = make_table_df(spark, "profile_feed", reports)
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        assert (job.update(feed_df), job.update(feed_df), fit_spy.call_count) == (
            ["2024-02-25"],
            [],
            1,
        )
    assert_same_rows(job.read().filter("day < '2024-02-25'"), existing_rows)

    later_events = job.read().filter("event != 'initial'").collect()
    assert sum(row.event == "continued" for row in later_events) >= 0.9 * len(
        later_events
    )
    assert sum(row.track.startswith("2024-02-22") for row in later_events) >= 0.9 * len(
        later_events
    )
