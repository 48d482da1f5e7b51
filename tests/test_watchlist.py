import pytest

from scansift.operators.baskets import weighted_baskets
from scansift.operators.watchlist import Watchlist
from tests.helpers import assert_same_rows, make_table_df, make_profiles

WATCHLIST_SETS = {
    1: None,
    2: "23",
    3: "2323-23",
    4: "23-2323-23",
    5: "1-65535-80",
    6: "23-icmp",
}
FULL_SWEEP = "-".join(map(str, range(1, 65536)))


@pytest.fixture(params=["small", "large"])
def watchlist(spark, request) -> Watchlist:
    if request.param == "large":
        request.getfixturevalue("as_if_huge")
    rows = [
        {"set_id": set_id, "ports_str": ports}
        for set_id, ports in WATCHLIST_SETS.items()
    ]
    return Watchlist(make_table_df(spark, "port_watchlist", rows))


@pytest.fixture
def profiles(spark):
    return make_profiles(spark, [None, "023", "23-80", "2323-23", FULL_SWEEP])


def test_support_includes_zero_counts_and_empty_set_matches_all_scanners(
    watchlist, profiles
):
    assert_same_rows(
        watchlist.support(weighted_baskets(profiles)),
        [(1, 0, 5), (2, 1, 3), (3, 2, 2), (4, 2, 2), (5, 3, 1), (6, 2, 0)],
    )


def test_tag_selects_largest_set_and_breaks_ties_by_lowest_id(watchlist, profiles):
    assert_same_rows(
        watchlist.tag(profiles).select("scanner_id", "matches", "best_set_id"),
        [(0, 0, None), (1, 0, None), (2, 1, 2), (3, 3, 3), (4, 4, 5)],
    )
