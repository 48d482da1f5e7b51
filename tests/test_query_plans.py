"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from scansift.operators.baskets import port_counts, weighted_baskets
from scansift.operators.features import feature_set_points
from scansift.operators.trends import build_daily_baskets, rank_daily_top_ports
from scansift.plans.current_profiles import CurrentProfiles
from scansift.plans.deliveries import filter_by_deliveries
from scansift.queries.catalog import discover_queries
from scansift.session import default_settings
from scansift.sources.profile_csv import read_header_lines, parse_lines, scan_csv
from scansift.sources.tables import read_feed, read_profiles, read_table, table_path
from tests.helpers import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def plan_of(spark, small_dir):
    return lambda name: get_physical_plan(discover_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    "name",
    [
        "assemble_features",
        "assign_clusters",
        "bucketize_packets",
        "cluster_members",
        "encode_top_ports",
        "filter_by_ports",
        "scanner_port_index",
        "split_ports",
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("heavy_scanners")
    assert "GreaterThan(packets,100000)" in plan
    assert "ReadSchema: struct<scanner_id:bigint,packets:bigint>" in plan
    assert "struct<ports_scanned_str:string,mirai:boolean>" in plan_of(
        "cluster_label_ratio"
    )


def test_delivery_filter_is_pushed_down(spark, small_dir):
    plan = get_physical_plan(
        filter_by_deliveries(read_feed(spark, small_dir), ["2024-02-24"])
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(sent_at,2024-02-24", plan)


@pytest.mark.parametrize(
    "name",
    ["assemble_features", "correlations", "describe_columns", "packet_histogram"],
)
def test_statistics_and_feature_queries_use_single_scan(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of("busiest_scanners")
    top_ports_df = rank_daily_top_ports(
        port_counts(build_daily_baskets(read_feed(spark, small_dir)), ["day"])
    )
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_ports_df))


def test_port_lists_are_parsed_only_after_aggregation(spark, small_dir):
    plan = get_physical_plan(
        port_counts(weighted_baskets(read_profiles(spark, small_dir)))
    )
    assert "split(" not in plan.partition("hashpartitioning(ports_scanned_str")[2]
    assert "partial_count" in plan


def test_filters_do_not_repeat_expensive_expressions(spark, small_dir, plan_of):
    assert plan_of("cluster_outliers").count("ArrowEvalPython") == 2
    parsed_df = parse_lines(read_table(spark, small_dir, "profile_lines"))
    assert (
        get_physical_plan(parsed_df.filter(F.isnull("problem"))).count("regexp_replace")
        == 1
    )


def test_header_filter_is_applied_at_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_text("header\nline")
    plan = get_physical_plan(read_header_lines(spark, str(tmp_path)))
    assert re.search(r"DataFilters: \[\(file_block_start#\d+L = 0", plan)


def test_parsed_profiles_support_column_pruning(spark, small_dir):
    profiles = scan_csv(spark, table_path(small_dir, "profile_lines")).profiles
    assert "struct<packets:bigint,is_valid:boolean>" in get_physical_plan(
        profiles.select("packets")
    )


def test_points_with_continuous_features_are_not_aggregated(spark):
    profiles = spark.range(1000).selectExpr(
        "'23' ports_scanned_str", "id packets", "1d lifetime"
    )
    points, _ = feature_set_points(profiles, ["numeric_ports"])["numeric_ports"]
    assert "Exchange" not in get_physical_plan(points)


def test_reading_current_profiles_merges_only_changed_scanners(
    spark, small_dir, tmp_path
):
    table = CurrentProfiles(spark, str(tmp_path))
    table.start(read_profiles(spark, small_dir))
    table.merge(
        filter_by_deliveries(read_feed(spark, small_dir), ["2024-02-24"]).drop(
            "delivery"
        )
    )
    plan = get_physical_plan(table.read())
    assert re.findall(r"BroadcastHashJoin .* (Left\w+)", plan) == [
        "LeftSemi",
        "LeftAnti",
    ]
    assert plan.count("Exchange hashpartitioning") == 1
