import random
from collections import Counter
from fractions import Fraction
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.functions.numbers import Support
from scansift.operators import signatures, similarity
from scansift.operators.baskets import weighted_baskets
from scansift.operators.components import connected_components
from scansift.operators.density import Neighbourhoods, density_clusters
from scansift.operators.lookalikes import label_lookalikes
from scansift.queries.mining import approx_mirai_lookalikes
from tests.helpers import (
    assert_same_rows,
    make_baskets,
    jaccard,
    port_set,
    make_profiles,
    read_rows,
)

with_and_without_shells = pytest.mark.parametrize(
    "shells_from", [0, similarity.SHELLS_FROM]
)


def generate_noisy_port_sets(seed: int) -> list[str]:
    """Generate sets of varying size over 45 ports by adding random noise to a few base sets."""
    rng = random.Random(seed)
    all_ports = [str(port) for port in range(45)]
    patterns = []
    for size in (2, 3, 5, 7, 10, 12, 13, 16, 24, 24, 38):
        base_ports = set(rng.sample(all_ports, size))
        for _ in range(35):
            toggled_ports = rng.sample(all_ports, rng.randint(0, 1 + size // 3))
            patterns.append(
                "-".join(sorted(base_ports.symmetric_difference(toggled_ports)))
            )
    return patterns


def reference_density_clusters(patterns, min_count: int) -> list[tuple]:
    counts = Counter(pattern for pattern in patterns if pattern)
    port_sets = {pattern: port_set(pattern) for pattern in counts}
    neighbours = {
        left: [
            right for right, b in port_sets.items() if 3 * len(a & b) >= 2 * len(a | b)
        ]
        for left, a in port_sets.items()
    }
    cores = {
        p
        for p in port_sets
        if sum(counts[other] for other in neighbours[p]) >= min_count
    }
    cluster_ids = {}
    for root in sorted(cores):
        stack = [root]
        while stack:
            if (core := stack.pop()) not in cluster_ids:
                cluster_ids[core] = root
                stack += cores.intersection(neighbours[core])
    rows = []
    for pattern, count in counts.items():
        cluster = min(
            (cluster_ids[p] for p in neighbours[pattern] if p in cores), default=None
        )
        role = "core" if pattern in cores else "border" if cluster else "noise"
        rows.append((pattern, count, role, cluster))
    return rows


def assert_valid_lookalikes(actual: list[tuple], rows: list[dict]) -> None:
    counts = Counter(port_set(row) for row in rows if port_set(row))
    labelled = {port_set(row) for row in rows if row["mirai"]}
    expected = {
        ports
        for ports in counts.keys() - labelled
        if any(
            len(ports & other) >= Fraction(7, 10) * len(ports | other)
            for other in labelled
        )
    }
    assert expected and Counter(ports for ports, *_ in actual) == Counter(expected)
    for ports, scanners, match, score in actual:
        assert scanners == counts[ports] and match in labelled
        assert score == pytest.approx(jaccard(ports, match)) and score >= 0.7


@with_and_without_shells
def test_density_clusters_equal_brute_force(spark, shells_from):
    patterns = generate_noisy_port_sets(seed=1)
    expected = reference_density_clusters(patterns, min_count=22)
    assert {role for _, _, role, _ in expected} == {"core", "border", "noise"}
    with patch.object(similarity, "SHELLS_FROM", shells_from):
        actual_df = density_clusters(
            make_baskets(spark, patterns), support=Support(at_least=22)
        )
    assert_same_rows(actual_df, expected)


def test_hubs_are_connected_when_only_some_members_are_linked(spark):
    """Only b and d connect hubs 1 and 2. No set has an edge to hub 3."""
    members = [("a", "1"), ("b", "1"), ("c", "2"), ("d", "2"), ("e", "3"), ("f", "3")]
    graph = Neighbourhoods(
        create_local_df(spark, members, "set_id string, hub string"),
        create_local_df(
            spark,
            [("b", "2", 1), ("d", "1", 1)],
            "set_id string, hub string, factor int",
        ),
    )
    components_df = connected_components(graph.links(graph.members.select("set_id")))
    assert_same_rows(components_df, [(set_id, "a") for set_id in "abcd"])


@with_and_without_shells
def test_lookalikes_equal_brute_force(spark, shells_from):
    port_ranges = [
        "-".join(map(str, range(start, start + 3000))) for start in (100, 600, 700)
    ]
    patterns = port_ranges + generate_noisy_port_sets(seed=2)
    profiles_df = make_profiles(
        spark, patterns, mirai=[i % 9 == 0 for i in range(len(patterns))]
    )
    with patch.object(similarity, "SHELLS_FROM", shells_from):
        rows = label_lookalikes(weighted_baskets(profiles_df, label="mirai")).collect()
    actual = [
        (frozenset(ports), n, frozenset(match), score)
        for ports, n, match, score in rows
    ]
    assert_valid_lookalikes(actual, [row.asDict() for row in profiles_df.collect()])


def test_lookalikes_on_large_data_code_paths(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(signatures, "CROWDED_FROM", 2)
    test_lookalikes_equal_brute_force(spark, shells_from=0)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_lookalikes_query(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = approx_mirai_lookalikes(spark, data_dir).collect()
    actual = [
        (port_set(ports), n, port_set(match), score) for ports, n, match, score in rows
    ]
    assert_valid_lookalikes(actual, read_rows(data_dir))


def test_near_duplicates_skip_pairwise_comparison(spark):
    base_pattern = "-".join(map(str, range(30)))
    near_duplicates = [
        f"{base_pattern}-{extra_port}" for extra_port in range(1000, 4000)
    ]
    sets_df = make_baskets(
        spark, [base_pattern, base_pattern, *near_duplicates]
    ).select(
        F.xxhash64("ports").alias("set_id"),
        "ports",
        F.size("ports").alias("size"),
        "scanners",
    )
    matches = similarity.LargeSetIndex(sets_df, 0.7).search(F.lit(True), F.lit(True))
    assert matches.candidates.count() == 0
    assert matches.certain.count() == 2 * 3001


@pytest.mark.parametrize(
    ("threshold", "crowded_from"), [(2 / 3, 0), (0.7, 90), (0.9, 0)]
)
def test_candidates_include_all_similar_pairs(
    spark, monkeypatch, threshold, crowded_from
):
    monkeypatch.setattr(signatures, "CROWDED_FROM", crowded_from)
    port_ranges = [
        "-".join(map(str, range(start, 900))) for start in (0, 80, 270, 300, 301)
    ]
    patterns = {*generate_noisy_port_sets(seed=3), *port_ranges} - {""}
    expected = {
        (left, right)
        for (left, a), (right, b) in product(
            [(p, port_set(p)) for p in patterns], repeat=2
        )
        if max(len(a), len(b)) > similarity.SMALL_SIZE and jaccard(a, b) >= threshold
    }
    assert expected <= set(
        map(tuple, find_candidate_pairs(spark, patterns, threshold).collect())
    )


def test_prunes_most_dissimilar_pairs_without_rare_ports(spark):
    rng = random.Random(4)
    patterns = {"-".join(map(str, rng.sample(range(50), 16))) for _ in range(1500)}
    assert (
        find_candidate_pairs(spark, patterns, 2 / 3).count() < 0.04 * len(patterns) ** 2
    )


def find_candidate_pairs(spark, patterns, threshold):
    rows = [
        (pattern, sorted(port_set(pattern)), len(port_set(pattern)), 1)
        for pattern in patterns
    ]
    sets_df = create_local_df(
        spark, rows, "set_id string, ports array<string>, size int, scanners long"
    )
    return (
        similarity.LargeSetIndex(sets_df, threshold)
        .search(F.lit(True), F.lit(True))
        .candidates
    )
