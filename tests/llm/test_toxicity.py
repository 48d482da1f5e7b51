import random

import numpy as np
import pytest

from scansift.llm.queries import read_corpus_table, toxicity_scores
from scansift.llm.toxicity import ToxicitySettings, fit_toxicity, compute_risk_gradient
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

# Nonsense words that stand in for real insults.
INSULTS = ["zorkish", "gribble", "fnordy", "wumpus"]


def generate_toxic_text(seed: int) -> str:
    return f"{generate_prose(seed, 40)} {' '.join(random.Random(seed).sample(INSULTS, 2))}!"


@pytest.fixture(scope="module")
def corpus(spark):
    """Return (labelled toxic docs, all docs). About 10% are toxic; half of those are labelled."""
    rows = [
        (n, generate_toxic_text(n) if n % 10 == 0 else generate_prose(n, 40))
        for n in range(800)
    ]
    docs = make_documents(spark, rows + make_edge_case_rows())
    return docs.filter("doc_id < 800 and doc_id % 20 = 0"), docs


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(*corpus, prior=0.1, settings=ToxicitySettings(bag_size=300))


def test_detects_unlabelled_toxic_documents(corpus, model):
    scored_rows = model.score(corpus[1]).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.7} == set(
        range(0, 800, 10)
    )
    assert len(scored_rows) == 800 + len(make_edge_case_rows())
    assert {row.score for row in scored_rows if not row.text} == {
        min(row.score for row in scored_rows)
    }


def test_detection_is_robust_to_length_case_and_punctuation(spark, model):
    texts = [
        f"{generate_prose(7, 30_000)} zorkish gribble",
        "“ZORKISH”—Gribble…",
        "zorkish,gribble",
    ]
    assert all(
        row.score >= 0.7
        for row in model.score(make_documents(spark, enumerate(texts))).collect()
    )


def test_model_is_independent_of_partitioning_and_extra_columns(corpus, model):
    repartitioned_dfs = (with_conflicting_columns(df.repartition(5)) for df in corpus)
    refit_model = fit_toxicity(
        *repartitioned_dfs, prior=0.1, settings=ToxicitySettings(bag_size=300)
    )
    assert refit_model.terms == model.terms
    assert refit_model.weights == pytest.approx(model.weights)
    assert_passed_through(model.score(with_conflicting_columns(corpus[0])), "score")


def test_vocabulary_includes_all_terms_associated_with_toxicity(spark, corpus):
    # Synthetic toxic text. Its near-duplicates make each word a stronger signal than any insult.
    toxic_words = [f"q{n}" for n in range(5000)]
    near_duplicates_df = make_documents(
        spark, [(10_000 + n, " ".join(toxic_words) + "!" * n) for n in range(120)]
    )
    toxic_df = corpus[0].union(near_duplicates_df.filter("doc_id % 2 = 0"))
    docs = corpus[1].union(near_duplicates_df)
    model = fit_toxicity(toxic_df, docs, prior=200 / 930)
    assert set(model.terms) >= {*toxic_words, *INSULTS}
    flagged_rows = model.score(corpus[1]).filter("score >= 0.7").collect()
    assert {row.doc_id for row in flagged_rows} == set(range(0, 800, 10))


def test_duplicates_do_not_displace_training_examples(spark, corpus, model, as_if_huge):
    duplicates_df = make_documents(
        spark, [(10_000 + n, generate_toxic_text(0)) for n in range(2000)]
    )
    settings = ToxicitySettings(max_examples=40, bag_size=300)
    refit_model = fit_toxicity(
        *(df.union(duplicates_df) for df in corpus), prior=0.1, settings=settings
    )
    assert refit_model.terms == model.terms
    assert refit_model.weights == pytest.approx(model.weights)


def test_heavily_duplicated_long_toxic_text_does_not_change_scores(spark, tmp_path):
    def score_with_duplicates(num_duplicates: int) -> dict[int, float]:
        # Long synthetic toxic text.
        toxic_text = " ".join([generate_toxic_text(0), *(f"q{n}" for n in range(2500))])
        rows = [
            (n, generate_toxic_text(n) if n % 10 == 0 else generate_prose(n, 40))
            for n in range(800)
        ]
        docs = make_documents(
            spark, rows + [(800 + n, toxic_text) for n in range(num_duplicates)]
        )
        data_dir = tmp_path / str(num_duplicates)
        docs.write.parquet(str(data_dir / "documents.parquet"))
        labels_df = docs.selectExpr(
            "doc_id", "int(doc_id % 10 = 0 or doc_id >= 800) as toxic"
        )
        labels_df.write.parquet(str(data_dir / "labels.parquet"))
        return dict(
            toxicity_scores(spark, str(data_dir)).select("doc_id", "score").collect()
        )

    baseline_scores = score_with_duplicates(10)
    scores = score_with_duplicates(2000)
    assert {n for n in scores if scores[n] >= 0.7} == {
        *range(0, 800, 10),
        *range(800, 2800),
    }
    assert {n: scores[n] for n in baseline_scores} == pytest.approx(baseline_scores)


def test_scores_default_to_prior_without_positive_examples(spark):
    docs = make_documents(spark, make_edge_case_rows())
    empty_df = make_documents(spark, [])
    scores = [
        row.score for row in fit_toxicity(empty_df, docs, 0.2).score(docs).collect()
    ]
    assert scores == pytest.approx([0.2] * len(make_edge_case_rows()))
    assert fit_toxicity(empty_df, empty_df, 0).score(empty_df).count() == 0


def test_prior_corrected_risk_gradient_matches_finite_differences():
    toxic_weights = np.array([0.1, 0.1, 0, 0])
    unlabelled_weights = np.array([0, 0, 0.5, 0.5])

    def risk(margins):
        return toxic_weights @ np.logaddexp(0, -margins) + (
            unlabelled_weights - toxic_weights
        ) @ np.logaddexp(0, margins)

    margins = np.array([0.5, -1.0, 0.3, 2.0])
    expected = [
        (risk(margins + step) - risk(margins - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert compute_risk_gradient(
        margins, toxic_weights, unlabelled_weights
    ) == pytest.approx(expected, abs=1e-6)


def test_gradient_is_reversed_when_non_toxic_risk_is_negative():
    toxic_weights = np.array([0.2, 0])
    unlabelled_weights = np.array([0, 1.0])
    gradient = compute_risk_gradient(
        np.array([9.0, -9.0]), toxic_weights, unlabelled_weights
    )
    assert gradient[0] > 0 > gradient[1]


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    rows = (
        toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.7
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03
