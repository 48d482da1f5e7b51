import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from scansift.frames import create_local_df
from scansift.llm.batches import iter_text_slices
from scansift.llm.quality_classifier import (
    FourierFeatures,
    QualitySettings,
    fit_quality,
    isotonic_means,
)
from scansift.llm.queries import quality_scores, read_corpus_table
from scansift.llm.statistics import STATISTICS, text_statistics
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

ROWS = [
    (
        n,
        (
            generate_low_quality_text(n, 60 + n)
            if n % 5 == 0
            else generate_prose(n, 60 + n)
        ),
    )
    for n in range(300)
]
LABELS = [(n, int(n % 5 > 0)) for n in range(200)]


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 0), (250, None), (1, 1), (777, 0)]
    docs = with_conflicting_columns(make_documents(spark, ROWS + make_edge_case_rows()))
    return fit_quality(docs, make_labels(spark, LABELS + edge_case_labels))


def test_separates_unlabelled_low_quality_text_from_prose(spark, model):
    scored_rows = model.score(make_documents(spark, ROWS[200:])).collect()
    assert {row.doc_id for row in scored_rows if row.score < 0.3} == set(
        range(200, 300, 5)
    )


def test_partition_sums_yield_ridge_solution(model):
    features = model.features(
        text_statistics(pa.array([text for _, text in ROWS[:200]]))
    )
    target = np.array([label for _, label in LABELS]) - 0.8
    residual = features.T @ (target - features @ model.weights)
    assert residual == pytest.approx(QualitySettings().ridge * model.weights, abs=1e-8)


def test_shuffle_join_of_labels_yields_same_model(spark, model, as_if_huge):
    refit_model = fit_quality(make_documents(spark, ROWS), make_labels(spark, LABELS))
    assert refit_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_edge_case_scores_are_probabilities_and_blank_text_scores_zero(spark, model):
    scored_df = model.score(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    assert_passed_through(scored_df, "score")
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}


@pytest.mark.parametrize(
    ("known", "expected"), [([], 0.5), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_insufficient_labels_yield_constant_score(spark, known, expected):
    docs = make_documents(spark, ROWS[:5])
    fitted_model = fit_quality(docs, make_labels(spark, known))
    assert {row.score for row in fitted_model.score(docs).collect()} == {expected}


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents(spark, [])
    assert (
        fit_quality(empty_df, make_labels(spark, LABELS)).score(empty_df).count() == 0
    )


def test_statistics_match_hand_computed_values():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["Go go go!\nGo go go!\n#1 #1"]))[0])
    )
    assert np.expm1([stats["words"], stats["word_length"]]) == pytest.approx(
        [8, 18 / 8]
    )
    expected_ratios = {
        "distinct_words": 4 / 8,
        "doubled_words": 1 / 8,
        "repeated_phrases": 1 / 8,
        "repeated_lines": 1 / 3,
        "capitals": 2 / 18,
        "symbols": 2 / 18,
    }
    assert {name: stats[name] ** 2 for name in expected_ratios} == pytest.approx(
        expected_ratios
    )


@given(st.lists(st.text("ab É\n#", max_size=12), min_size=1, max_size=8))
def test_statistics_are_independent_of_batch_slicing(texts):
    sliced_stats = np.vstack(
        [text_statistics(batch) for batch in iter_text_slices(pa.array(texts), size=5)]
    )
    assert text_statistics(pa.array(texts)) == pytest.approx(sliced_stats)


def test_fourier_features_approximate_gaussian_kernel():
    bandwidths = np.array([1.0, 3.0])
    points = np.array([[0.0, 0.0], [1.0, 2.0], [-2.0, 1.0]])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.02)


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(5, 9)), min_size=1, max_size=9)
)
def test_isotonic_means_match_min_max_formula(bins):
    sums, counts = np.array(bins, dtype=float).T
    bounds = range(len(bins) + 1)
    expected = [
        max(
            min(sums[lo:hi].sum() / counts[lo:hi].sum() for hi in bounds[n + 1 :])
            for lo in bounds[: n + 1]
        )
        for n in bounds[:-1]
    ]
    assert isotonic_means(sums, counts) == pytest.approx(expected)


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.95
