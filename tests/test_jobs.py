"""End-to-end tests for the batch jobs, including failure recovery and reruns."""

import csv
import json
from collections import defaultdict
from datetime import date, timedelta
from unittest.mock import patch

import numpy as np
import pytest

from scansift.cli import main
from scansift.functions.numbers import Support
from scansift.operators.feed import delivery_date
from scansift.plans.current_profiles import CurrentProfiles
from scansift.plans.daily_port_sets import DailyPortSets
from scansift.plans.profile_loading import ProfileStore
from scansift.queries import csv_jobs
from scansift.queries.feed import INCREMENTAL_PORT_SETS_SQL, MERGE_PROFILE_FEED_SQL
from scansift.sources.outputs import load_model, read_centers, read_itemsets
from scansift.sources.profile_csv import read_lines
from scansift.sources.stored_table import MergeOnReadTable, StoredTable
from scansift.sources.tables import read_feed, read_profiles, read_table, table_path
from tests.helpers import (
    assert_same_rows,
    make_table_df,
    reference_silhouette,
    reference_top_ports,
    reference_vectors,
    read_rows,
    run_sql,
    spread,
    squared_distances,
)
from tests.made_up_tables import HEADER, START, write_table


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory) -> str:
    """Write the edge-case profile lines to CSV files and return their directory."""
    output_dir = tmp_path_factory.mktemp("csv")
    lines_by_file = defaultdict(list)
    for row in sorted(
        read_rows(odd_dir, "profile_lines"), key=lambda row: row["line_no"]
    ):
        lines_by_file[row["file_name"]].append(row["line"] + "\n")
    for name, lines in lines_by_file.items():
        (output_dir / name).write_text("".join(lines), encoding="utf-8")
    return str(output_dir)


def valid_lines(data_dir: str) -> list[dict]:
    result = run_sql(data_dir, csv_jobs.LOAD_PROFILE_CSV_SQL)
    return [dict(zip(result.columns, row, strict=True)) for row in result.fetchall()]


def test_cli_mine(spark, odd_dir, csv_dir, tmp_path, capsys):
    pairs_path = str(tmp_path / "pairs")
    triples_path = str(tmp_path / "triples")
    main(["mine", csv_dir, pairs_path, triples_path])
    assert f"scanners: {len(valid_lines(odd_dir))}\n" in capsys.readouterr().out
    expected = run_sql(odd_dir, csv_jobs.PORT_SET_MINING_JOB_SQL).fetchall()
    for path, itemset_size in [(pairs_path, 2), (triples_path, 3)]:
        itemsets = [
            (ports.split("-"), count)
            for ports, size, count in expected
            if size == itemset_size
        ]
        assert_same_rows(read_itemsets(spark, path), itemsets)

    with pytest.raises(SystemExit):
        main(["mine", csv_dir, pairs_path, triples_path])
    main(
        ["mine", csv_dir, pairs_path, triples_path, "--min-count", "5000", "--replace"]
    )
    assert read_itemsets(spark, pairs_path, triples_path).isEmpty()


def test_cli_cluster(spark, csv_dir, tmp_path, capsys):
    paths = {str(tmp_path / "numeric"): "lifetime", str(tmp_path / "ports"): "Port"}
    main(["cluster", csv_dir, *paths, "--k", "4"])
    assert "silhouette" in capsys.readouterr().out
    for path, first_feature in paths.items():
        centers = read_centers(spark, path).collect()
        assert [row.cluster_id for row in centers] == [0, 1, 2, 3]
        assert centers[0].features[0].startswith(first_feature)


def test_cli_report(spark, csv_dir, tmp_path, capsys):
    paths = [tmp_path / "bucket", tmp_path / "ports"]
    main(["report", csv_dir, *map(str, paths), "--k", "15", "--threshold", "0.12"])
    stdout = capsys.readouterr().out
    for section in (
        "bucket",
        "statistics",
        "correlations",
        "histogram",
        "scores",
        "countries",
    ):
        assert f"{section}:" in stdout
    for path in paths:
        (file,) = path.glob("*.csv")
        flagged = list(csv.DictReader(file.read_text(encoding="utf-8").splitlines()))
        assert 0.12 < min(float(row["mirai_ratio"]) for row in flagged) <= 0.2

    clusters = spark.read.json(f"{paths[0]}.summary/clusters").where(
        "name = 'ports_only'"
    )
    model = load_model(spark, f"{paths[0]}.summary/models/ports_only")
    centers = [row.center for row in clusters.orderBy("cluster_id").collect()]
    assert centers == model.centers.tolist()


def test_cli_train_score_and_stream(spark, odd_dir, csv_dir, tmp_path):
    model_path = str(tmp_path / "model")
    feed_path = table_path(odd_dir, "profile_feed")
    main(["train", csv_dir, model_path, "--k", "3"])
    main(["score", feed_path, model_path, str(tmp_path / "scored")])
    scored_df = spark.read.parquet(str(tmp_path / "scored"))
    assert {row.cluster_id for row in scored_df.collect()} == {0, 1, 2}
    main(["stream", "flagged", feed_path, str(tmp_path / "flagged"), model_path])
    assert (tmp_path / "flagged" / "checkpoint" / "commits" / "0").exists()


def test_cli_daily_jobs(spark, odd_dir, csv_dir, tmp_path, capsys):
    profiles_path, feed_path = (
        table_path(odd_dir, name) for name in ("scanner_profiles", "profile_feed")
    )
    main(["load", csv_dir, str(tmp_path / "loaded")])
    main(
        [
            "merge-feed",
            profiles_path,
            feed_path,
            str(tmp_path / "current"),
            "--through",
            "2024-02-22",
        ]
    )
    main(["mine-feed", feed_path, str(tmp_path / "sets"), "--through", "2024-02-20"])
    load_output, merge_output, mine_output = capsys.readouterr().out.splitlines()
    assert load_output.startswith(f"profiles: {len(valid_lines(odd_dir))},")
    assert merge_output == "merged deliveries: 2024-02-20 2024-02-21 2024-02-22"
    assert mine_output == "mined days: 2024-02-22"


def test_cli_query(spark, odd_dir, capsys):
    main(["query", "scanner_totals", odd_dir])
    assert "distinct_ports" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("query", "models"),
    [
        (csv_jobs.port_clustering_job, {"numeric_ports": 0.01, "ports_only": 0.2}),
        (csv_jobs.mirai_cluster_report_job, {"bucket_ports": 0.2, "ports_only": 0.2}),
    ],
)
def test_reported_metrics_are_consistent_with_cluster_centers(
    spark, small_dir, query, models
):
    rows = valid_lines(small_dir)
    result = query(spark, small_dir).toPandas()
    ports = reference_top_ports(rows)
    labels = np.array([row["mirai"] is True for row in rows])
    leading_features = {
        "numeric_ports": ["lifetime", "Packets"],
        "bucket_ports": ["Packets_B10"],
    }
    assert set(result.model) == models.keys()
    for name, model_pdf in result.groupby("model"):
        features = leading_features.get(name, []) + [f"Port{port}" for port in ports]
        centers = model_pdf.pivot(
            index="cluster_id", columns="feature", values="value"
        )[features]
        clusters = model_pdf.groupby("cluster_id").first()
        vectors = reference_vectors(rows, name, ports)
        finite_mask = np.isfinite(vectors).all(axis=1)
        distances = squared_distances(vectors[finite_mask], centers.to_numpy())
        assignments = distances.round(9).argmin(axis=1)

        assert set(clusters.fitted) == {finite_mask.sum()}
        assert (
            clusters["size"].tolist()
            == np.bincount(assignments, minlength=len(centers)).tolist()
        )
        assert distances.min(axis=1).sum() <= models[name] * spread(
            vectors[finite_mask]
        )
        if "silhouette" in clusters:
            assert np.allclose(
                clusters.silhouette,
                reference_silhouette(vectors[finite_mask], assignments),
            )
        else:
            ratios = np.bincount(assignments, labels[finite_mask]) / clusters["size"]
            assert np.allclose(clusters.mirai_ratio, ratios)
            assert (clusters.flagged == (ratios > 0.2)).all()


def test_every_line_is_loaded_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    lines = read_table(spark, odd_dir, "profile_lines")
    for batch_df in (lines.where("file_name < 'm'"), lines, lines):
        ProfileStore(spark, str(tmp_path)).load(batch_df)
    store = ProfileStore(spark, str(tmp_path))
    data_lines = lines.where("line_no > 1")
    assert_same_rows(
        store.profiles(), run_sql(odd_dir, csv_jobs.LOAD_PROFILE_CSV_SQL).fetchall()
    )
    assert store.profiles().count() + store.quarantine().count() == data_lines.count()
    assert store.quarantine().drop("problem").exceptAll(data_lines).isEmpty()


def test_merge_resumes_from_first_uncommitted_delivery(spark, odd_dir, tmp_path):
    feed = read_feed(spark, odd_dir)
    table = CurrentProfiles(spark, str(tmp_path))
    table.start(read_profiles(spark, odd_dir))

    def fail_on_fourth_delivery(self, changes, **progress):
        if len(progress["deliveries"]) == 4:
            raise OSError("stopped")
        StoredTable.commit(self, changes, **progress)

    with patch.object(
        MergeOnReadTable, "commit", fail_on_fourth_delivery
    ), pytest.raises(OSError):
        table.merge(feed)

    table = CurrentProfiles(spark, str(tmp_path))
    committed_deliveries = table.deliveries
    assert len(committed_deliveries) == 3
    assert table.read().groupBy("scanner_id").count().where("count > 1").isEmpty()
    table.start(read_profiles(spark, odd_dir))
    assert min(table.merge(feed)) > max(committed_deliveries)
    assert table.merge(feed) == []
    expected = run_sql(odd_dir, MERGE_PROFILE_FEED_SQL).fetchall()
    assert_same_rows(table.read().drop("seen_at"), expected)
    assert_same_rows(
        table.undated_reports(), feed.where("seen_at IS NULL").distinct().collect()
    )


def test_merge_handles_out_of_order_deliveries(spark, odd_dir, tmp_path):
    feed = read_feed(spark, odd_dir)
    table = CurrentProfiles(spark, str(tmp_path))
    table.merge(feed.where(delivery_date().isin(date(2024, 2, 24), date(2024, 3, 1))))
    table.start(read_profiles(spark, odd_dir))
    assert max(table.merge(feed, through=date(2024, 2, 27))) == "2024-02-27"
    table.merge(feed)
    expected = run_sql(odd_dir, MERGE_PROFILE_FEED_SQL).fetchall()
    assert_same_rows(table.read().drop("seen_at"), expected)


@pytest.fixture
def late_feed(spark):
    """Return a small two-day feed whose late-arriving reports lower support on the first day."""
    events = [(0, 0, "23-2323")] * 2 + [(1, 1, "80-443")] * 2 + [(0, 2, None)] * 3
    reports = [
        {
            "report_id": report_id,
            "seen_at": START + timedelta(days=seen_day),
            "sent_at": START + timedelta(days=sent_day),
            "ports_scanned_str": text,
        }
        for report_id, (seen_day, sent_day, text) in enumerate(events)
    ]
    return make_table_df(spark, "profile_feed", reports * 2)


def test_late_reports_retract_itemset_and_recompute_only_affected_day(
    spark, late_feed, tmp_path
):
    job = DailyPortSets(spark, str(tmp_path), Support(share=0.5))
    day1, day2 = date(2024, 2, 22), date(2024, 2, 23)
    assert job.update(late_feed, through=day2) == ["2024-02-22", "2024-02-23"]
    assert_same_rows(
        job.read(), [(day1, ["23", "2323"], 2, 2), (day2, ["443", "80"], 2, 2)]
    )
    assert job.update(late_feed) == ["2024-02-22"]
    assert job.update(late_feed) == []
    assert_same_rows(job.read(), [(day2, ["443", "80"], 2, 2)])


def test_daily_mining_recovers_from_failure_after_ingestion(spark, late_feed, tmp_path):
    mining_failure = patch(
        "scansift.plans.daily_port_sets.frequent_sets", side_effect=OSError("stopped")
    )
    with mining_failure, pytest.raises(OSError):
        DailyPortSets(spark, str(tmp_path), Support(share=0.5)).update(late_feed)
    job = DailyPortSets(spark, str(tmp_path), Support(share=0.5))
    job.update(late_feed)
    assert_same_rows(job.read(), [(date(2024, 2, 23), ["443", "80"], 2, 2)])


def test_partial_deliveries_cause_no_data_loss_or_duplicates(spark, odd_dir, tmp_path):
    feed = read_feed(spark, odd_dir)
    partial_feed = feed.where(
        "sent_at < TIMESTAMP_NTZ '2024-02-28 11:00:00' AND report_id % 3 > 0"
    )
    table = CurrentProfiles(spark, f"{tmp_path}/a")
    mining_job = DailyPortSets(spark, f"{tmp_path}/b")
    table.start(read_profiles(spark, odd_dir))
    for batch_df in (partial_feed, feed):
        table.merge(batch_df)
        mining_job.update(batch_df)
    expected_profiles, expected_itemsets = (
        run_sql(odd_dir, sql)
        for sql in (MERGE_PROFILE_FEED_SQL, INCREMENTAL_PORT_SETS_SQL)
    )
    assert_same_rows(table.read().drop("seen_at"), expected_profiles.fetchall())
    assert_same_rows(
        table.undated_reports(), feed.where("seen_at IS NULL").distinct().collect()
    )
    assert_same_rows(
        mining_job.read(),
        [(day, p.split("-"), *rest) for day, p, *rest in expected_itemsets.fetchall()],
    )


def test_partially_written_file_is_reloaded(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    content = f"{HEADER}\n1,23,,,,,,,Aria\n2,80,,,,,,,Belia\n\n3,22,,,,,,,\n"
    landing_dir.mkdir()
    (landing_dir / "done.csv").write_text(f"{HEADER}\n9,53,,,,,,,\n")
    store = ProfileStore(spark, str(tmp_path / "store"))
    for end_offset in (
        content.index("80"),
        content.index("lia"),
        len(content),
        len(content),
    ):
        (landing_dir / "growing.csv").write_text(content[:end_offset])
        store.load(read_lines(spark, str(landing_dir)))
    expected = [(1, "Aria"), (2, "Belia"), (3, None), (9, None)]
    assert_same_rows(store.profiles().select("scanner_id", "country"), expected)
    assert_same_rows(
        store.quarantine().select("line_no", "problem"), [(4, "blank_line")]
    )


def test_cli_mine_accepts_ports_only_csv_and_writes_all_frequent_ports(spark, tmp_path):
    ports = [str(port) for port in range(300)]
    (tmp_path / "day.csv").write_text(
        "\n".join(["note,Ports_Scanned_Str", *(f"x,{p}" for p in ports)])
    )
    paths = [f"{tmp_path}/{name}" for name in ("day.csv", "pairs", "triples")]
    with pytest.raises(SystemExit):
        main(["mine", *paths])
    main(["mine", *paths, "--min-count", "1", "--columns", "ports_scanned_str"])
    frequent_ports_df = spark.read.json(f"{tmp_path}/pairs.summary/frequent_ports")
    assert_same_rows(frequent_ports_df, [(port, 1) for port in ports])
    counts = json.loads((tmp_path / "pairs.summary" / "counts.json").read_text())
    assert counts == {"scanners": 300, "invalid_lines": 0}


def test_cli_predict_applies_saved_rules_and_evaluates_predictions(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "ports_scanned_str\n" + "1-2-3\n1-2\n1\n1\n2\n2\n2\n"
    )
    events = [
        (1, 0, "1"),
        (1, 1, "2"),
        (2, 0, "2-1"),
        (2, 0, "9"),
        (2, None, "3"),
        (3, 0, "1-3"),
    ]
    reports = [
        {
            "report_id": report_id,
            "scanner_id": scanner_id,
            "seen_at": None if day is None else START + timedelta(days=day),
            "ports_scanned_str": text,
        }
        for report_id, (scanner_id, day, text) in enumerate(events)
    ]
    write_table(tmp_path / "feed.parquet", "profile_feed", reports[::-1] * 2)
    main(["learn-rules", f"{tmp_path}/day.csv", f"{tmp_path}/rules"])
    main(
        [
            "predict",
            *(f"{tmp_path}/{name}" for name in ("feed.parquet", "rules", "out")),
        ]
    )
    expected = [(1, "2", 0.5, True), (2, "3", 0.5, False), (3, "2", 1.0, None)]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)
