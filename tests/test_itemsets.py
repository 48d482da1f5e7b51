import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from scansift.functions.numbers import Support
from scansift.operators import itemsets, pairs
from scansift.operators.baskets import top_ports, weighted_baskets
from scansift.operators.itemsets import association_rules, frequent_pairs, frequent_sets
from scansift.operators.selection import with_ports
from scansift.sources.tables import read_profiles
from tests.helpers import assert_same_rows, make_baskets, port_set, make_profiles

SAMPLE_PORT_STRINGS = [
    "23-2323",
    "23-2323",
    "23-80-2323",
    "23-80-2323",
    "23-80-8080",
    "80-8080",
    "23",
    "22-445-3389",
]


def collect_itemset_counts(itemsets_df) -> dict[tuple[str, ...], int]:
    rows = itemsets_df.collect()
    counts = {tuple(row.ports): row.scanners for row in rows}
    assert len(counts) == len(rows)
    return counts


def brute_force_itemsets(port_strings, min_count: int) -> dict[tuple[str, ...], int]:
    counts = Counter(
        subset
        for ports in map(port_set, port_strings)
        for size in range(1, len(ports) + 1)
        for subset in combinations(sorted(ports), size)
    )
    return {subset: count for subset, count in counts.items() if count >= min_count}


def generate_port_strings(rng: random.Random, num_rows: int) -> list[str]:
    return [
        "-".join(rng.sample("abcdefghijkl", rng.choice([0, 2, 3, 3, 8])))
        for _ in range(num_rows)
    ]


def test_frequent_itemsets_match_known_counts(spark):
    assert collect_itemset_counts(
        frequent_sets(make_baskets(spark, SAMPLE_PORT_STRINGS), Support(at_least=2))
    ) == {
        ("23",): 6,
        ("2323",): 4,
        ("80",): 4,
        ("8080",): 2,
        ("23", "2323"): 4,
        ("23", "80"): 3,
        ("2323", "80"): 2,
        ("80", "8080"): 2,
        ("23", "2323", "80"): 2,
    }


def test_association_rule_matches_known_metrics(spark):
    rules = association_rules(
        frequent_sets(make_baskets(spark, SAMPLE_PORT_STRINGS), Support(at_least=4)), 1
    )
    assert_same_rows(rules, [(["2323"], "23", 4, 0.5, 1.0, 4 / 3)])


def test_top_ports_breaks_ties_by_byte_order(spark):
    assert top_ports(make_baskets(spark, SAMPLE_PORT_STRINGS), 2) == ("23", "2323")


def test_support_threshold_is_inclusive(spark):
    baskets = make_baskets(spark, ["1-2"] * 5000 + ["3-4"] * 4999)
    assert_same_rows(
        frequent_pairs(baskets, Support(at_least=5000)), [("1", "2", 5000, 9999)]
    )


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(st.none() | st.text("abcd--", max_size=9), min_size=10, max_size=40),
    st.integers(1, 3),
)
def test_itemsets_match_brute_force_for_arbitrary_input(spark, port_strings, min_count):
    itemsets_df = frequent_sets(
        make_baskets(spark, port_strings), Support(at_least=min_count), max_size=None
    )
    assert collect_itemset_counts(itemsets_df) == brute_force_itemsets(
        port_strings, min_count
    )


@pytest.mark.parametrize("min_count", [6, 9, 12])
def test_probing_wide_baskets_finds_all_itemsets(spark, min_count):
    port_strings = generate_port_strings(random.Random(min_count), 60)
    with patch.object(pairs, "NARROW_WIDTH", 3):
        itemsets_df = frequent_sets(
            make_baskets(spark, port_strings),
            Support(at_least=min_count),
            max_size=None,
        )
    assert collect_itemset_counts(itemsets_df) == brute_force_itemsets(
        port_strings, min_count
    )


def test_grouped_mining_uses_per_group_support_thresholds(spark, as_if_huge):
    rng = random.Random(1)
    groups = {
        "small": generate_port_strings(rng, 20),
        "large": generate_port_strings(rng, 60),
        None: ["a-b"] * 9,
    }
    countries = [
        country for country, port_strings in groups.items() for _ in port_strings
    ]
    profiles = make_profiles(spark, sum(groups.values(), []), country=countries)
    with patch.object(pairs, "NARROW_WIDTH", 3):
        itemsets_df = frequent_sets(
            weighted_baskets(profiles, ["country"]), Support(0.1), 3, ["country"]
        )
    expected = [
        (country, list(ports), len(ports), count, len(port_strings))
        for country, port_strings in groups.items()
        for ports, count in brute_force_itemsets(
            port_strings, len(port_strings) // 10
        ).items()
        if country and len(ports) <= 3
    ]
    assert_same_rows(itemsets_df, expected)


def make_country_baskets(spark, groups):
    countries = [
        country for country, port_strings in groups.items() for _ in port_strings
    ]
    profiles = make_profiles(spark, sum(groups.values(), []), country=countries)
    return weighted_baskets(profiles, ["country"])


def test_infrequent_ports_are_pruned_per_group_before_pairing(spark):
    groups = {"north": ["a-b", "a-b-c", "a-b-d"], "south": ["c-d", "a-c-d", "b-c-d"]}
    with patch.object(itemsets, "PairCounter", wraps=pairs.PairCounter) as counter_spy:
        pairs_df = frequent_pairs(
            make_country_baskets(spark, groups), Support(at_least=2), ["country"]
        )
    assert_same_rows(pairs_df, [("a", "b", "north", 3, 3), ("c", "d", "south", 3, 3)])
    pruned_baskets = counter_spy.call_args.args[0].select("country", "ports").distinct()
    assert_same_rows(pruned_baskets, [("north", ["a", "b"]), ("south", ["c", "d"])])


def test_segment_pairs_match_brute_force_for_edge_case_groups(spark):
    sweep = "-".join(["a", "b", *map(str, range(pairs.NARROW_WIDTH))])
    groups = {
        "mixed": [*generate_port_strings(random.Random(2), 60), sweep, None, ""],
        "sweepers": [sweep, sweep, "a-c"],
        "portless": [None, "", "--"],
        "alone": ["a-b"],
        "": ["b-a", "-a-b-a-", None],
        None: ["a-b", "a-b", "y-z", "y-z", None],
    }
    counts_by_country = {
        country: Counter(
            pair
            for text in port_strings
            for pair in combinations(sorted(port_set(text)), 2)
        )
        for country, port_strings in groups.items()
    }
    global_counts = sum(counts_by_country.values(), Counter())
    total = sum(map(len, groups.values()))
    expected = [
        (
            country,
            *pair,
            n,
            n / size,
            n / global_counts[pair],
            n / size / (global_counts[pair] / total),
        )
        for country, size in zip(groups, map(len, groups.values()), strict=True)
        for pair, n in counts_by_country[country].items()
        if country is not None and n >= max(2, size / 10)
    ]
    baskets = make_country_baskets(spark, groups)
    assert_same_rows(
        itemsets.segment_pairs(baskets, "country", Support(0.1, 2)), expected
    )


def test_full_port_sweeps_are_counted_without_enumerating_pairs(spark):
    """All 65,535 ports are frequent, so enumerating one sweep would produce two billion pairs."""
    ports = [str(port) for port in range(1, 65536)]
    port_strings = ["-".join(ports)] * 2 + ports + ["23-2323", "80-65535", "80-65535"]
    pairs_df = frequent_pairs(
        make_baskets(spark, port_strings), Support(at_least=3)
    ).drop("population")
    assert_same_rows(pairs_df, [("23", "2323", 3), ("65535", "80", 4)])


def test_finds_pairs_that_occur_only_in_port_sweeps(spark):
    sweep = "-".join(map(str, range(300)))
    assert (
        frequent_pairs(make_baskets(spark, [sweep] * 3), Support(at_least=3)).count()
        == 44_850
    )


def test_itemsets_match_mllib_fpgrowth(spark, small_dir):
    profiles = read_profiles(spark, small_dir)
    min_count = 30
    fp_growth = FPGrowth(
        itemsCol="ports", minSupport=(min_count - 0.5) / profiles.count()
    )
    expected = fp_growth.fit(with_ports(profiles)).freqItemsets.select(
        F.sort_array("items"), "freq"
    )
    itemsets_df = frequent_sets(
        weighted_baskets(profiles), Support(at_least=min_count), max_size=None
    )
    assert_same_rows(itemsets_df.select("ports", "scanners"), expected.collect())
