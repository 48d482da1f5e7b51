import random
from itertools import combinations

import pytest
import xxhash

from scansift.frames import create_local_df
from scansift.llm.queries import read_corpus_table, simhash_groups
from scansift.llm.simhash import (
    SimHashSettings,
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    make_documents,
    lower,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

ALL_BITS = 2**64 - 1
ROWS = [
    *(
        (n, f"{generate_prose(n % 4, 400)} {generate_prose(n, n % 7)}", "web")
        for n in range(60)
    ),
    (70, "two words", "web"),
    (71, "TWO\n\twords ", "web"),
    (72, "an even shingle count", "web"),
    *make_edge_case_rows(),
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= radius
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    )
    docs_with_id = [(n, fp) for n, fp in doc_fingerprints if n is not None]
    return [
        (
            n,
            fp,
            min(
                (m for m, other_fp in docs_with_id if other_fp in components[fp]),
                default=None,
            ),
        )
        for n, fp in doc_fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, covering_masks(3)[3]])
def test_masks_cover_all_bit_flips_within_hamming_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert all(
        mask & fixed == fixed != mask and -(2**63) <= mask < 2**63 for mask in masks
    )
    for bits in combinations(
        [1 << bit for bit in range(64) if not fixed >> bit & 1], radius
    ):
        assert not all(mask & sum(bits) for mask in masks)


@pytest.mark.parametrize(
    "settings", [SimHashSettings(), SimHashSettings(radius=2, max_bucket=4)]
)
def test_edges_yield_same_connected_components_as_brute_force(spark, settings):
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(3)]
    flips = [rng.sample(range(0, 64, 3), rng.randint(1, 6)) for _ in range(700)]
    fingerprints = {
        (rng.choice(centers) ^ sum(1 << bit for bit in bits)) - 2**63 for bits in flips
    }
    edges = find_near_duplicate_edges(
        create_local_df(spark, zip(fingerprints), "fingerprint long"), settings
    ).collect()
    expected = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, settings.radius)
    )
    assert reference_components(fingerprints, edges) == expected
    assert 10 < len(set(expected.values())) < len(fingerprints) - 100


def test_groups_match_brute_force_without_broadcast(spark, as_if_huge):
    actual = near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, ROWS))
    ).collect()
    assert sort_rows(
        (n, fp & ALL_BITS, group_id) for n, fp, group_id in actual
    ) == sort_rows(reference_groups(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, ROWS))
    )
    assert_passed_through(deduped_df)
    expected = {
        row[:2]
        for row, (n, _, group_id) in zip(ROWS, reference_groups(ROWS))
        if n == group_id
    }
    assert sort_rows(deduped_df.select("doc_id", "text")) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_tables(spark, small_dir):
    expected = reference_groups(read_corpus_table(spark, small_dir).collect())
    assert sort_rows(simhash_groups(spark, small_dir)) == sort_rows(
        (n, f"{fp:016x}", group_id) for n, fp, group_id in expected
    )
