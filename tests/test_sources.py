"""Tests for reading CSV files, writing output directories and updating stored tables."""

import csv
import gzip
from datetime import date
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.operators.centers import CenterModel
from scansift.operators.features import FeatureSpace
from scansift.schemas import PROFILE_TYPES
from scansift.session import default_settings
from scansift.sources import outputs
from scansift.sources.profile_csv import parse_lines, read_lines, scan_csv
from scansift.sources.stored_table import MergeOnReadTable, StoredTable
from tests.helpers import assert_same_rows
from tests.made_up_tables import HEADER

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
DAILY_SCHEMA = "day date, n bigint"

MODEL = CenterModel(
    FeatureSpace(("23", "icmp", "ICMP", ' a,"b '), ("Packets_B10",)),
    np.array([0, 60]),
    np.array([[9.0, 1 / 3, 0.0, 1.0, 1e-17], [0.1, 0.0, 0.5, 0.0, 1.0]]),
)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)]
    (tmp_path / "a.csv").write_text("\ufeff" + "\r\n".join(lines), encoding="utf-8")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert_same_rows(
        [(Path(name).name, line_no, line) for name, line_no, line in rows],
        [
            (name, *line)
            for name in ("a.csv", "b.csv.gz")
            for line in enumerate(lines, start=1)
        ],
    )


def test_split_scan_skips_first_header_and_counts_repeats_as_invalid(spark, tmp_path):
    valid_lines = [f"{scanner_id},23,,,,,,," for scanner_id in range(500)]
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, *valid_lines, HEADER, "", *valid_lines])
    )
    (tmp_path / "headless.csv").write_text("\n".join(valid_lines[:3]))
    (tmp_path / "empty.csv").touch()
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        result = scan_csv(spark, str(tmp_path))
    assert (result.valid_lines, result.invalid_lines, result.profiles.count()) == (
        1000,
        4,
        1000,
    )


def test_invalid_lines_have_rejection_reasons(spark, tmp_path):
    # Synthetic test data with intentionally malformed lines.
    expected_errors = {
        "1,23,5,6,1.0,1,1,true,Aria": None,
        "": "blank_line",
        '1,23,5,6,1.0,1,1,true,"Aria': "broken_quoting",
        "1,23,5": "field_count",
        ",23,5,6,1.0,1,1,true,Aria": "missing_scanner_id",
        "1,23,12k,6,1.0,1,1,true,Aria": "bad_packets",
        "1,23,5,6,1.0,1,1,unknown,Aria": "bad_mirai",
        HEADER: "bad_scanner_id",
    }
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *expected_errors]))
    (tmp_path / "b.csv").write_text("no header\nlost")
    parsed_df = parse_lines(read_lines(spark, str(tmp_path))).select("line", "problem")
    assert dict(parsed_df.collect()) == expected_errors | {"lost": "unusable_header"}


def test_reads_csv_without_ids_and_keeps_ports_as_strings(spark, tmp_path):
    path = tmp_path / "day.csv"
    path.write_text(
        f"{HEADER.partition(',')[2]}\n2000-11-23,4,160,1.0,2,1,True,CN\n23,x,,,,,,\n"
    )
    assert scan_csv(spark, str(path)).valid_lines == 0
    result = scan_csv(spark, str(path), columns=list(PROFILE_TYPES))
    assert (result.valid_lines, result.invalid_lines) == (1, 1)
    assert_same_rows(result.profiles, [("2000-11-23", 4, 160, 1.0, 2, 1, True, "CN")])


@pytest.mark.parametrize(
    "sets", [[], [(["23", "2323"], 2**40), (['a,"b', "x\ny", " "], 1)]]
)
def test_itemsets_round_trip(spark, tmp_path, sets):
    path = str(tmp_path / "sets")
    outputs.write_itemsets(create_local_df(spark, sets, outputs.ITEMSET_SCHEMA), path)
    assert spark.read.text(path).count() == len(sets)
    assert_same_rows(outputs.read_itemsets(spark, path), sets)


def test_model_round_trip_is_lossless(spark, tmp_path):
    outputs.save_model(spark, MODEL, str(tmp_path / "model"))
    loaded = outputs.load_model(spark, str(tmp_path / "model"))
    assert loaded.space == MODEL.space
    assert loaded.cluster_ids.tolist() == MODEL.cluster_ids.tolist()
    assert loaded.centers.tolist() == MODEL.centers.tolist()


@pytest.mark.parametrize("clusters", [0, 2])
def test_cluster_report_is_single_standard_csv_with_header(spark, tmp_path, clusters):
    report = MODEL.center_rows(
        spark, size=np.array([3, 2**40]), mirai_ratio=np.array([1 / 3, 1])
    )
    report = report.limit(clusters)
    path = tmp_path / "report"
    outputs.write_cluster_report(report, MODEL.space.names, str(path))

    (file,) = path.glob("*.csv")
    header, *lines = csv.reader(file.read_text().splitlines())
    assert header == ["cluster_id", "size", "mirai_ratio", *MODEL.space.names]
    assert [line[0] for line in lines] == ["0", "60"][:clusters]
    loaded_report = outputs.read_cluster_report(spark, str(path))
    assert_same_rows(loaded_report.select(report.columns), report.collect())


def test_overwrite_backs_up_old_output_and_preserves_it_on_failure(spark, tmp_path):
    path = str(tmp_path / "sets")
    old_df, new_df = (
        create_local_df(spark, [(["23"], n)], outputs.ITEMSET_SCHEMA) for n in (1, 2)
    )
    outputs.write_itemsets(old_df, path)
    with pytest.raises(FileExistsError):
        outputs.write_itemsets(new_df, path)
    with pytest.raises(OSError, match="full"), outputs.output_folder(
        spark, path, replace=True
    ):
        raise OSError("disk full")
    assert_same_rows(outputs.read_itemsets(spark, path), old_df.collect())

    outputs.write_itemsets(new_df, path, replace=True)
    (backup_path,) = tmp_path.glob("sets.replaced-*")
    assert_same_rows(outputs.read_itemsets(spark, path), new_df.collect())
    assert_same_rows(outputs.read_itemsets(spark, str(backup_path)), old_df.collect())


def test_failed_initial_write_does_not_block_retry(spark, tmp_path):
    path = str(tmp_path / "model")
    with patch.object(outputs, "write_vocabulary", side_effect=OSError), pytest.raises(
        OSError
    ):
        outputs.save_model(spark, MODEL, path)
    outputs.save_model(spark, MODEL, path)
    assert outputs.load_model(spark, path).space == MODEL.space


def test_staged_rows_are_invisible_until_committed(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA)
    staged_dir = table.stage(create_local_df(spark, [(MONDAY, 1)], DAILY_SCHEMA))
    assert StoredTable(spark, str(tmp_path), DAILY_SCHEMA).read().isEmpty()
    assert len(table.unused_folders()) == 1

    table.commit({"first": staged_dir}, note="done")
    reopened = StoredTable(spark, str(tmp_path), DAILY_SCHEMA)
    assert_same_rows(reopened.read(), [(MONDAY, 1)])
    assert reopened.progress == {"note": "done"} and not reopened.unused_folders()


def test_replace_days_overwrites_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), DAILY_SCHEMA)
    table.replace_days(
        create_local_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA), []
    )
    table.replace_days(create_local_df(spark, [], DAILY_SCHEMA), [MONDAY.isoformat()])
    assert_same_rows(table.read(), [(TUESDAY, 2)])


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), DAILY_SCHEMA) for _ in range(2)
    )
    first_writer.commit({})
    with pytest.raises(FileExistsError):
        second_writer.commit({})


def test_upserts_are_compacted_without_rewriting_base_part(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, max_parts=3
    )
    table.upsert(spark.range(50_000).withColumn("n", F.lit(0)))
    (base_part,) = table.parts.values()
    for count in range(1, 7):
        table.upsert(spark.range(1).withColumn("n", F.lit(1)))
        assert_same_rows(table.current().filter("id < 2"), [(0, count), (1, 0)])
        assert len(table.parts) <= 3 and base_part in table.parts.values()
