import math
import re
from collections import Counter
from pathlib import Path

import pytest

from scansift.llm.quality_rules import (
    NgramRatios,
    Thresholds,
    apply_quality_rules,
    fit_ngram_ratios,
    fit_thresholds,
)
from scansift.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    make_documents,
    generate_low_quality_text,
    make_edge_case_rows,
    plan_of,
    generate_prose,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
NEUTRAL_RATIOS = NgramRatios([0.0])


def reference_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, t in enumerate(trigrams)
            if trigram_counts[t] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    counts = len(words), len("".join(words)), n_symbols, len(lines) - len(set(lines))
    return doc_id, *counts, n_repeat_words, failed


def make_numbered_words(count: int) -> str:
    return " ".join(f"w{n}" for n in range(count))


def test_counts_and_threshold_boundaries(spark):
    rows = [
        (1, make_numbered_words(49)),
        (2, make_numbered_words(50)),
        (3, f"{make_numbered_words(45)} {make_numbered_words(15)}"),
        (4, f"{make_numbered_words(44)} {make_numbered_words(15)}"),
        (5, "a <b>\n\n \n \na <b>\na <b>\r\na <b>"),
        (6, "a a a a"),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows)), NEUTRAL_RATIOS
    )
    assert sort_rows(result_df.select(COUNT_COLUMNS)) == sort_rows(
        reference_counts(*row) for row in rows
    )
    assert {
        row.doc_id for row in result_df.filter("doc_id < 9 and kept").collect()
    } == {2, 3}
    assert_passed_through(result_df, "n_words kept")


def test_log_ratios_match_hand_computed_values(spark):
    trusted_df = make_documents(spark, [(1, "a b")])
    raw_df = make_documents(spark, [(1, "a b"), (2, "a c")])
    ratios = fit_ngram_ratios(trusted_df, raw_df, smoothing=1)
    # Half the raw n-grams are trusted: "a" occurs as expected; "b" and "a b" once vs. 0.5 expected.
    actual = [
        row.log_ratio
        for row in apply_quality_rules(raw_df, ratios).orderBy("doc_id").collect()
    ]
    assert actual == pytest.approx(
        [2 * math.log(2 / 1.5) / 3, 2 * math.log(1 / 1.5) / 3], abs=1e-4
    )


def test_log_ratio_threshold_is_inclusive(spark):
    docs = make_documents(spark, [(1, make_numbered_words(50))])
    for threshold, expected in ((-0.25, True), (-0.249, False)):
        result_df = apply_quality_rules(
            docs, NgramRatios([-0.25]), Thresholds(min_log_ratio=threshold)
        )
        assert result_df.first().kept == expected


def test_rejects_low_quality_text_and_keeps_untrusted_prose(spark):
    rows = [
        (n, generate_low_quality_text(n, 200) if n % 5 == 0 else generate_prose(n, 200))
        for n in range(1000)
    ]
    docs = make_documents(spark, rows)
    result_df = apply_quality_rules(
        docs, fit_ngram_ratios(docs.filter("doc_id % 5 > 2"), docs)
    )
    assert {row.doc_id for row in result_df.collect() if not row.kept} == set(
        range(0, 1000, 5)
    )


def test_threshold_adapts_to_score_shift_caused_by_duplicates(spark):
    rows = [
        (n, generate_low_quality_text(n, 200) if n % 5 == 0 else generate_prose(n, 200))
        for n in range(1000)
    ]
    docs = make_documents(spark, rows)
    duplicates_df = make_documents(
        spark, [(1000 + n, make_numbered_words(200)) for n in range(1000)]
    )
    trusted_df = docs.filter("doc_id % 5 > 0").union(duplicates_df)
    ratios = fit_ngram_ratios(trusted_df, docs.union(duplicates_df))
    thresholds = fit_thresholds(trusted_df, ratios)
    results = apply_quality_rules(docs, ratios, thresholds).collect()
    assert {row.doc_id for row in results if not row.kept} == set(range(0, 1000, 5))
    assert thresholds == fit_thresholds(trusted_df.filter("doc_id <= 1000"), ratios)


def test_threshold_matches_hand_computed_value(spark):
    trusted_df = make_documents(spark, [(1, "a a b")])
    ratios = fit_ngram_ratios(trusted_df, trusted_df, smoothing=1)
    # Leave-one-out trusted counts are all zero: "a" is expected twice, the other n-grams once.
    score = (2 * math.log(1 / 3) + 3 * math.log(1 / 2)) / 5
    thresholds = fit_thresholds(trusted_df, ratios, Thresholds(min_words=1))
    assert thresholds.min_log_ratio == pytest.approx(score - 0.05, abs=1e-3)


def test_handles_empty_input(spark):
    docs = make_documents(spark, make_edge_case_rows())
    empty_df = make_documents(spark, [])
    ratios = fit_ngram_ratios(empty_df, docs)
    assert not any(ratios.log_ratios)
    assert apply_quality_rules(empty_df, ratios).count() == 0
    assert fit_thresholds(empty_df, ratios) == Thresholds()


def test_rejects_labelled_low_quality_text_in_every_language(spark, medium_dir):
    # The smaller tables have so little trusted text that low- and high-quality scores overlap.
    data_dir = str(Path(medium_dir).with_name("sf0.1"))
    docs = read_corpus_table(spark, data_dir).select("doc_id", "lang")
    low_quality_df = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 0")
        .join(docs, "doc_id")
    )
    rows = quality_verdicts(spark, data_dir).join(low_quality_df, "doc_id").collect()
    assert {row.lang for row in rows} == {row.lang for row in docs.collect()}
    assert [(row.lang, row.doc_id) for row in rows if row.kept] == []


def test_query_matches_reference_on_sample_tables(spark, medium_dir):
    result_df = quality_verdicts(spark, medium_dir)
    docs = read_corpus_table(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow", plan_of(result_df))
    assert sort_rows(result_df.select(COUNT_COLUMNS)) == sort_rows(
        reference_counts(*row) for row in docs.collect()
    )
    high_quality_df = read_corpus_table(spark, medium_dir, "labels").filter(
        "quality = 1"
    )
    assert (
        result_df.join(high_quality_df, "doc_id")
        .filter("not base_failed and not kept")
        .count()
        == 0
    )
