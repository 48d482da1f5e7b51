import hashlib
import random
import re

import pytest

from scansift.frames import create_local_df
from scansift.llm.decontamination import (
    OverlapSettings,
    drop_contaminated,
    find_overlap,
    winnow,
)
from scansift.llm.queries import benchmark_overlap, read_corpus_table
from scansift.llm.text import split_words, text_or_empty
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    make_documents,
    lower,
    make_edge_case_rows,
    plan_of,
    generate_prose,
    with_conflicting_columns,
)

QUESTION = generate_prose(100, 40).split()
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION)),
    (9, " ".join(QUESTION[5:25])),
    (9, " ".join(QUESTION[5:25])),
    (2, "Xyzzy"),
    (3, "again and again"),
    (4, "again " * 20),
    (5, "..."),
    (6, None),
    (None, "plugh plover"),
]
ROWS = [
    (1, " ".join(QUESTION[3:15])),
    (2, " ".join(QUESTION[3:16])),
    (3, "--".join(QUESTION).replace("a", "A")),
    (4, " ".join([*QUESTION[:13], *["filler"] * 247])),
    (5, " ".join([*["filler"] * 248, *QUESTION[-13:]])),
    (6, f"{generate_prose(6, 20_000)} {' '.join(QUESTION)}"),
    (7, "xyzzy, plugh plover and XYZZY"),
    (8, "again " * 50),
    *make_edge_case_rows(),
]


def tokenize_normalized(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def reference_overlap(rows, items, window=13):
    """Yield each document's ID, word count, matched word positions and matched item IDs."""
    ngram_index = {}
    for item_id, text in items:
        words = tokenize_normalized(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[start : start + window], set()).add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_normalized(text)
        hits = set()
        ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    ids |= matched_ids - {None}
        yield doc_id, len(words), sorted(hits), sorted(ids)


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def assert_equals_brute_force(spark, rows, items, settings=OverlapSettings()):
    result = find_overlap(
        make_documents(spark, rows), make_benchmark(spark, items), settings
    ).collect()
    positions = [
        [n for span in row.spans for n in range(span.start, span.end)] for row in result
    ]
    assert [row.n_hit for row in result] == list(map(len, positions))
    actual = (
        (row.doc_id, row.n_words, hits, row.item_ids)
        for row, hits in zip(result, positions)
    )
    assert sort_rows(actual) == sort_rows(
        reference_overlap(rows, items, settings.window)
    )


def test_edge_cases_match_brute_force_without_broadcast(spark, as_if_huge):
    assert_equals_brute_force(spark, ROWS, BENCHMARK_ITEMS)


@pytest.mark.parametrize(
    "settings", [OverlapSettings(), OverlapSettings(window=9, gram=2)]
)
def test_small_vocabulary_matches_brute_force_despite_hash_ties(spark, settings):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 40)]
    rows = [(n, " ".join(rng.choices("aaabbbc", k=n))) for n in range(200)]
    assert_equals_brute_force(spark, rows, items, settings)


def test_contamination_threshold_is_five_percent(spark):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    items = make_benchmark(spark, BENCHMARK_ITEMS)
    overlap_df = find_overlap(docs, items)
    assert_passed_through(overlap_df, "n_words spans contaminated")
    contaminated = {2, 3, 4, 7, 8, 9008}
    assert {
        row.doc_id for row in overlap_df.filter("contaminated").collect()
    } == contaminated
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id")) == sort_rows(
        row[:1] for row in ROWS if row[0] not in contaminated
    )


def test_overlap_counts_do_not_shuffle_text(spark, small_dir, as_if_huge):
    plan = plan_of(benchmark_overlap(spark, small_dir))
    above_shuffle, shuffle, _ = plan.partition("Exchange")
    assert shuffle and not re.search(r"\btext#", above_shuffle)


def test_empty_tables(spark):
    assert_equals_brute_force(spark, [], BENCHMARK_ITEMS)
    assert_equals_brute_force(spark, ROWS[:3], [])


def test_winnowing_has_expected_density_and_bounded_gaps(spark):
    docs = make_documents(spark, [(1, generate_prose(8, 4000))])
    words = docs.select(split_words(text_or_empty("text")).alias("words"))
    positions = [row.at for row in winnow(words, [13], 7).select("at").collect()]
    assert positions == sorted(set(positions))
    assert len(positions) == pytest.approx(4000 * 2 / 8, rel=0.1)
    assert max(curr - prev for prev, curr in zip(positions, positions[1:])) <= 7


def test_benchmark_overlap_matches_brute_force_on_sample_data(spark, medium_dir):
    tables = (
        read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "benchmark")
    )
    expected = []
    for doc_id, n_words, hits, ids in reference_overlap(
        *(table.collect() for table in tables)
    ):
        digest = hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                len(ids),
                digest,
                20 * len(hits) >= max(n_words, 1),
            )
        )
    assert sort_rows(benchmark_overlap(spark, medium_dir)) == sort_rows(expected)
    assert any(row[-1] for row in expected)
