import numpy as np
import pytest
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.llm.cube import run_flight_phase, run_landing_phase
from scansift.llm.mixing import MixSettings, cyclic_weights, mix_sources, plan_mix
from scansift.llm.queries import source_mix
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)


def weights(spark, rows):
    return create_local_df(spark, rows, "source string, weight double")


@pytest.mark.parametrize(
    "sizes", [[90, 40, 30, 9, 7, 5, 2, 1, 0], [4] * 9, [99] + [1] * 8]
)
def test_flight_phase_is_balanced_and_unbiased_with_at_most_two_fractional_units(sizes):
    totals = np.array([sizes, [1] * 9], dtype=float)
    probs = np.linspace(0.1, 0.8, 9)
    samples = np.array(
        [run_flight_phase(probs, totals, np.random.default_rng(n)) for n in range(1500)]
    )
    assert np.abs(samples @ totals.T - totals @ probs).max() < 1e-6
    assert (np.abs(samples - samples.round()) > 1e-6).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_pools_absorb_single_unit_rounding_and_stay_fractional():
    members = np.array([1, 1, 1, 400, 900, 2000])
    totals = np.array([[9000, 4000, 700, 200, 60, 10] * members, members])
    probs = np.full(6, 0.3)
    rngs = map(np.random.default_rng, range(1500))
    samples = np.array(
        [run_flight_phase(probs, totals, rng, members=members) for rng in rngs]
    )
    assert np.abs(samples @ totals.T - totals @ probs).max() < 1e-6
    assert ((np.abs(samples - samples.round()) < 1e-6) == (members == 1)).all()
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.04)


def test_landing_phase_selects_rounding_closest_to_totals():
    totals = np.array([[50.0, 10, 4], [1, 1, 1]])
    assert run_landing_phase(np.array([1, 0.3, 0.4]), totals).tolist() == [1, 0, 1]


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 1, "b": 8, "c": 81, "d": 10, "e": 0}
    docs = make_documents(
        spark, [(n, "w " * size, s) for n, (s, size) in enumerate(sizes.items())]
    )
    weights_df = weights(
        spark, [("a", 5), ("b", 1), ("b", 1), ("c", 2), ("e", 1), ("absent", 9)]
    )
    # Source b starts with 20 words and exceeds its 24-word cap only after a and e are capped.
    targets = {row.source: row.target for row in plan_mix(docs, weights_df).collect()}
    assert targets == pytest.approx({"a": 3, "b": 24, "c": 73, "d": 0, "e": 0})


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_documents(
        spark, [(1, "", source) for source in (None, "é", "b", "B", "b", "")]
    )
    expected = {"": 5, "B": 2, "b": 1, "é": 5, None: 2}
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == expected


@pytest.mark.parametrize("block_size", [256, 24])
def test_hierarchical_sampling_balances_word_and_document_counts(
    spark, as_if_huge, block_size
):
    sizes = np.random.default_rng(1).lognormal(3, 1, 900).astype(int)
    docs = make_documents(
        spark, [(n, "w " * size, "aab"[n % 3]) for n, size in enumerate(sizes)]
    )
    weights_df = weights(spark, [("a", 1), ("b", 3)])
    settings = MixSettings(block_size=block_size)
    plan = plan_mix(docs, weights_df, settings).toPandas()
    for _, source in plan.groupby("source"):
        target = source.target.max()
        rate = source.target.max() / source.source_size.max()
        assert abs(source.taken.sum() - target) <= source["size"].median()
        assert abs(source.copies.sum() - rate * len(source)) < 2
        assert set(source.copies) == {int(rate), int(rate) + 1}
    repartitioned_plan = plan_mix(docs.repartition(3), weights_df, settings).select(
        "doc_id", "copies"
    )
    assert dict(repartitioned_plan.collect()) == dict(zip(plan.doc_id, plan.copies))


def test_source_stays_balanced_with_document_larger_than_block(spark):
    sizes = [60_000, *np.random.default_rng(2).lognormal(3, 1, 12_000).astype(int)]
    docs = make_documents(spark, [(n, "w " * size) for n, size in enumerate(sizes)])
    plan = plan_mix(docs, weights(spark, [("web", 1)]), MixSettings(budget=0.5))
    word_count, row_count = plan.agg(F.sum("taken"), F.sum("copies")).first()
    assert abs(word_count - sum(sizes) / 2) <= np.median(sizes)
    assert abs(row_count - len(sizes) / 2) < 2


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    weights_df = cyclic_weights(docs, (5, 2, 1))
    plan = plan_mix(docs, weights_df).collect()
    mixed_df = mix_sources(docs, weights_df)
    expected_sizes = [
        (n, source, len(split_words(text))) for n, text, source in make_edge_case_rows()
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected_sizes)
    sampled_rows = [
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    ]
    assert sort_rows(sampled_rows) == sort_rows(
        row[:3] for row in plan for _ in range(row.copies)
    )
    assert mixed_df.columns == docs.columns
    assert_passed_through(mixed_df)


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(make_documents(spark, []), weights(spark, [("a", 1)])).count() == 0


def test_query_approximates_source_targets_on_sample_tables(spark, medium_dir):
    plan = source_mix(spark, medium_dir)
    sources = (
        plan.groupBy("source", "source_size", "target").agg(F.sum("taken")).collect()
    )
    assert sum(row.target for row in sources) == pytest.approx(
        sum(r.source_size for r in sources)
    )
    assert all(
        actual == pytest.approx(target, rel=0.03) for *_, target, actual in sources
    )
    assert plan.where("taken > 3 * size").count() == 0
