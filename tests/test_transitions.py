"""Tests for cluster transitions of low-volume and high-volume (hot key) scanners."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from scansift.operators import report_clusters
from scansift.operators.centers import CenterModel
from scansift.operators.features import FeatureSpace
from scansift.operators.report_clusters import cluster_transitions
from tests.helpers import assert_same_rows, make_table_df, get_physical_plan
from tests.made_up_tables import START

MODEL = CenterModel(FeatureSpace(("23", "80"), ()), np.arange(3), np.eye(3)[:, 1:])
EXPECTED_CLUSTERS = {None: 0, "": 0, "23": 1, "80-icmp": 2}
BUSY, MUCH_COPIED = 1000, 1001


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return unordered reports with duplicates, tied and null timestamps, and null IDs."""
    rng = random.Random(1)
    timestamps = [None, *(START + timedelta(hours=hour) for hour in range(5))]
    scanner_ids = [*range(200)] * 4 + [BUSY] * 300 + [MUCH_COPIED, None] * 6 + [2000]
    reports = [
        {
            "report_id": None if index < 10 else index,
            "scanner_id": scanner_id,
            "seen_at": START if scanner_id == MUCH_COPIED else rng.choice(timestamps),
            "ports_scanned_str": rng.choice([*EXPECTED_CLUSTERS]),
        }
        for index, scanner_id in enumerate(scanner_ids)
    ]
    reports += reports[::7] + [reports[scanner_ids.index(MUCH_COPIED)]] * 300
    return rng.sample(reports, len(reports))


def reference_transitions(rows: list[dict]) -> list[tuple]:
    by_scanner = defaultdict(set)
    for row in rows:
        if row["seen_at"]:
            cluster_id = EXPECTED_CLUSTERS[row["ports_scanned_str"]]
            by_scanner[row["scanner_id"]].add(
                (row["seen_at"], row["report_id"] or -1, cluster_id)
            )
    transitions = Counter(
        (a[2], b[2])
        for history in by_scanner.values()
        for a, b in pairwise(sorted(history))
    )
    outgoing_counts = Counter(source for source, _ in transitions.elements())
    return [
        (*pair, count, count / outgoing_counts[pair[0]])
        for pair, count in transitions.items()
    ]


@pytest.mark.parametrize("is_busy", [False, True])
def test_transitions_are_independent_of_hot_key_detection(
    spark, rows, as_if_huge, is_busy
):
    with patch.object(report_clusters, "_is_busy", return_value=F.lit(is_busy)):
        transitions_df = cluster_transitions(
            make_table_df(spark, "profile_feed", rows), MODEL
        )
    assert_same_rows(transitions_df, reference_transitions(rows))


def test_only_hot_keys_are_shuffled_more_than_once(spark, rows):
    original_fn = report_clusters._moves_by_range
    with patch.object(
        report_clusters, "_moves_by_range", wraps=original_fn
    ) as range_spy:
        transitions_df = cluster_transitions(
            make_table_df(spark, "profile_feed", rows), MODEL
        )
    assert (
        get_physical_plan(transitions_df).count("Exchange hashpartitioning(scanner_id")
        == 1
    )
    range_partitioned_ids = {
        row.scanner_id for row in range_spy.call_args.args[0].collect()
    }
    assert {BUSY, MUCH_COPIED} <= range_partitioned_ids
    assert len(range_partitioned_ids) < 50
    assert_same_rows(transitions_df, reference_transitions(rows))


def test_null_timestamps_produce_no_transitions(spark):
    undated_reports = [
        {"report_id": report_id, "scanner_id": 1} for report_id in range(3)
    ]
    assert (
        cluster_transitions(
            make_table_df(spark, "profile_feed", undated_reports), MODEL
        ).count()
        == 0
    )
