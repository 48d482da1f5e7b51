from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.operators import centers, kmeans
from scansift.operators.agreement import model_agreement
from scansift.operators.centers import CenterModel
from scansift.operators.cluster_reports import is_flagged, label_ratios
from scansift.operators.features import (
    FEATURE_SETS,
    FeatureSpace,
    assemble_features,
    weighted_points,
)
from scansift.operators.kmeans import (
    Clustering,
    KMeansSettings,
    fit_feature_sets,
    fit_kmeans,
)
from scansift.operators.tracking import update_tracked_centers
from scansift.queries import fitted_models, stored_models
from scansift.sources.outputs import load_model
from scansift.sources.tables import read_profiles
from tests.helpers import (
    assert_same_rows,
    reference_silhouette,
    reference_top_ports,
    reference_vectors,
    port_set,
    make_profiles,
    read_rows,
    spread,
    squared_distances,
)


def make_port_model(spark, rows) -> CenterModel:
    weights_df = create_local_df(
        spark, rows, "cluster_id bigint, port string, weight double"
    )
    return CenterModel.from_weights(weights_df)


def test_assign_breaks_ties_by_lowest_id_and_ignores_unknown_ports(spark):
    model = make_port_model(spark, [(7, "23", 1.0), (3, "80", 1.0), (9, "80", 1.0)])
    assigned_df = model.assign(make_profiles(spark, ["23", "80-9999", "23-80", None]))
    assert_same_rows(
        assigned_df.select("scanner_id", "cluster_id", "distance"),
        [(0, 7, 0.0), (1, 3, 0.0), (2, 3, 1.0), (3, 3, 1.0)],
    )


def test_from_weights_rejects_unknown_features_and_oversized_models(spark, monkeypatch):
    invalid_df = spark.sql("SELECT 0L AS cluster_id, 'colour' AS feature, 1D AS weight")
    with pytest.raises(ValueError, match="colour"):
        CenterModel.from_weights(invalid_df)
    monkeypatch.setattr(centers, "MAX_COORDINATES", 3)
    with pytest.raises(ValueError, match="at most"):
        make_port_model(spark, [(0, "23", 1.0), (1, "80", 1.0)])


def test_cluster_at_threshold_is_not_flagged(spark):
    counts = [(0, 5, 1), (1, 4, 1), (3, 3, 0), (60, 2, 1)]
    df = create_local_df(
        spark, counts, "cluster_id bigint, scanners bigint, labelled bigint"
    )
    assert_same_rows(
        label_ratios(df).where(is_flagged()), [(1, 4, 1, 0.25), (60, 2, 1, 0.5)]
    )


def test_model_agreement_is_invariant_to_cluster_ids(spark):
    first = make_port_model(spark, [(0, "23", 1.0), (1, "80", 1.0)])
    second = make_port_model(spark, [(5, "23", 1.0), (4, "80", 1.0)])
    agreement_df = model_agreement(
        make_profiles(spark, ["23", "23", "80"]), first, second
    )
    assert_same_rows(agreement_df, [(0, 5, 2, 1.0), (1, 4, 1, 1.0)])


@pytest.mark.parametrize(
    ("packets", "expected"),
    [([0, 1, 10, 11], 0.989950), ([0, 1, 10], 0.659218), ([0, 1], None)],
)
def test_silhouette_matches_hand_computed_values(spark, packets, expected):
    space = FeatureSpace((), ("Packets",))
    model = CenterModel(space, np.array([0, 1]), np.array([[0.0], [12.0]]))
    points = weighted_points(
        make_profiles(spark, [None] * len(packets), packets=packets), space
    )
    assert Clustering(model, points).silhouette == pytest.approx(expected, abs=1e-6)


def test_kmeans_recovers_synthetic_clusters(spark):
    groups = ["23-2323-5555-26", "80-443-8080-8000", "22-445-3389-139"]
    profiles = make_profiles(spark, [f"{groups[i % 3]}-{i % 5}" for i in range(300)])
    model = fit_kmeans(profiles, "ports_only", KMeansSettings(k=3)).model
    assignments = {
        (row.scanner_id % 3, row.cluster_id) for row in model.assign(profiles).collect()
    }
    assert len(assignments) == len({cluster for _, cluster in assignments}) == 3


@pytest.mark.parametrize(
    ("texts", "clusters"),
    [
        (["23", "80", "22"] * 10, 3),
        ([None] * 4, 1),
        (["-".join(map(str, range(start, 200))) for start in range(4)], 4),
    ],
    ids=["sparse", "portless", "dense"],
)
def test_cluster_count_is_capped_by_distinct_points(spark, texts, clusters):
    fit = fit_kmeans(
        make_profiles(spark, texts), "ports_only", KMeansSettings(n_ports=200)
    )
    assert (fit.clusters, fit.scanners, fit.cost) == (
        clusters,
        len(texts),
        pytest.approx(0),
    )


def test_cluster_merge_minimizes_cost_rather_than_distance(spark):
    port_strings = (
        ["23"] * 50 + ["23-2323"] * 50 + ["80-443-8080-8000"] * 3 + ["80-443"]
    )
    fit = fit_kmeans(make_profiles(spark, port_strings), "ports_only")
    merged = update_tracked_centers(None, fit.model, fit.totals.sizes, k=3)
    assert merged.space.ports == ("23", "2323", "443", "80", "8000", "8080")
    expected = [[0, 0, 1, 1, 0.75, 0.75], [1, 0, 0, 0, 0, 0], [1, 1, 0, 0, 0, 0]]
    assert sorted(merged.centers.tolist()) == expected


def test_model_is_invariant_to_input_partitioning(spark, small_dir):
    profiles = read_profiles(spark, small_dir)
    settings = KMeansSettings(k=12)
    first = fit_kmeans(profiles, "bucket_ports", settings).model
    second = fit_kmeans(profiles.repartition(7), "bucket_ports", settings).model
    np.testing.assert_allclose(first.centers, second.centers, atol=1e-12)


def test_large_model_is_invariant_to_shuffle_partition_count(spark):
    def fit_centers(num_partitions: int) -> np.ndarray:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        profiles = session.range(110_000, numPartitions=num_partitions).selectExpr(
            "string(id % 7) ports_scanned_str",
            "hash(id) % 9999 packets",
            "id % 991 lifetime",
        )
        settings = KMeansSettings(k=9, max_iterations=2)
        return fit_kmeans(profiles, "numeric_ports", settings).model.centers

    np.testing.assert_allclose(fit_centers(2), fit_centers(11), rtol=1e-12)


def test_high_weight_point_is_split_into_evenly_weighted_rows(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "COPIES_PER_RUN", 3)
    profiles = make_profiles(spark, ["23"] * 997 + ["22", "80", "443"])
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        fit_kmeans(profiles, "ports_only", KMeansSettings(k=2, max_iterations=1))
    weights = sorted(row.weight for row in fit_spy.call_args.args[1].collect())
    assert weights == [1] * 3 + [62] * 11 + [63] * 5


def test_duplicate_points_are_balanced_across_training_partitions(spark, monkeypatch):
    packets = [7] * 3000 + list(range(100, 1100))
    profiles = make_profiles(
        spark, ["23"] * 4000, packets=packets, lifetime=[1.0] * 4000
    )
    monkeypatch.setattr(kmeans, "MIN_TASK_POINTS", 10)
    with patch.object(KMeans, "fit", autospec=True, side_effect=KMeans.fit) as fit_spy:
        fit_kmeans(profiles, "numeric_ports", KMeansSettings(k=2, max_iterations=1))
    partitions = (
        fit_spy.call_args.args[1]
        .groupBy(F.spark_partition_id())
        .sum("weight")
        .collect()
    )
    weights = [weight for _, weight in partitions]
    assert sum(weights) == 4000 and max(weights) < 2 * 4000 / 8


def test_metrics_match_brute_force_and_mllib(spark, odd_dir):
    profiles = read_profiles(spark, odd_dir)
    rows = read_rows(odd_dir)
    for name, fit in fit_feature_sets(
        profiles, list(FEATURE_SETS), KMeansSettings(k=8)
    ).items():
        vectors = reference_vectors(rows, name, reference_top_ports(rows))
        vectors = vectors[np.isfinite(vectors).all(axis=1)]
        distances = squared_distances(vectors, fit.model.centers)
        assert fit.scanners == len(vectors)
        assert fit.cost == pytest.approx(distances.min(axis=1).sum())
        assert fit.spread == pytest.approx(spread(vectors))
        assert fit.silhouette == pytest.approx(
            reference_silhouette(vectors, distances.argmin(axis=1))
        )

        # MLlib squares the raw packet counts, leaving only three significant digits at 1e8.
        if name != "numeric_ports":
            assigned_df = fit.model.assign(assemble_features(profiles, fit.model.space))
            evaluator = ClusteringEvaluator(predictionCol="cluster_id")
            assert fit.silhouette == pytest.approx(evaluator.evaluate(assigned_df))


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("query", "feature_set", "unexplained"),
    [
        (fitted_models.kmeans_ports_only, "ports_only", 0.2),
        (fitted_models.kmeans_bucketed_ports, "bucket_ports", 0.2),
        (fitted_models.kmeans_numeric_ports, "numeric_ports", 0.01),
    ],
)
def test_kmeans_explains_most_variance(
    spark, request, tables, query, feature_set, unexplained
):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(read_rows(data_dir), key=lambda row: row["scanner_id"])
    result = query(spark, data_dir).toPandas().sort_values("scanner_id")
    vectors = reference_vectors(rows, feature_set, reference_top_ports(rows))
    valid = np.isfinite(vectors).all(axis=1)
    assert result.scanner_id.tolist() == [row["scanner_id"] for row in rows]
    assert (
        result.cluster_id.notna().tolist()
        == result.distance.notna().tolist()
        == valid.tolist()
    )

    vectors, clusters = vectors[valid], result.cluster_id.to_numpy()[valid]
    assert 0 <= clusters.min() and clusters.max() <= 99
    keys = [vector.tobytes() for vector in vectors]
    assert len(set(zip(keys, clusters, strict=True))) == len(set(keys))
    within_cluster_sse = sum(
        spread(vectors[clusters == cluster]) for cluster in set(clusters)
    )
    assert (
        within_cluster_sse * (1 - 1e-9)
        <= result.distance.sum()
        <= unexplained * spread(vectors)
    )


def test_compare_feature_sets_reports_metrics_for_each_set(spark, small_dir):
    scores = {
        row[0]: row
        for row in fitted_models.compare_feature_sets(spark, small_dir).collect()
    }
    rows = read_rows(small_dir)
    assert scores.keys() == FEATURE_SETS.keys()
    for name, score in scores.items():
        vectors = reference_vectors(rows, name, reference_top_ports(rows))
        assert score.features == vectors.shape[1]
        assert score.scanners == np.isfinite(vectors).all(axis=1).sum()
        assert 2 <= score.clusters <= 100 and 0 < score.silhouette <= 1


def test_choose_cluster_count_maximizes_silhouette(spark, small_dir):
    scores = {
        row.k: row
        for row in fitted_models.choose_cluster_count(spark, small_dir).collect()
    }
    assert sorted(scores) == [10, 25, 50, 100, 200]
    best_k = max(sorted(scores), key=lambda k: scores[k].silhouette)
    assert [k for k, score in scores.items() if score.chosen] == [best_k]
    assert all(
        score.clusters <= k and score.cost < score.spread for k, score in scores.items()
    )
    assert scores[100].cost < min(0.2 * scores[100].spread, scores[10].cost)


def test_stability_matches_brute_force_adjusted_rand_index(spark, small_dir):
    profiles = read_profiles(spark, small_dir)
    rows = read_rows(small_dir)
    vectors = reference_vectors(rows, "ports_only", reference_top_ports(rows))

    def compute_same_cluster_mask(seed: int) -> np.ndarray:
        model = fit_kmeans(profiles, "ports_only", KMeansSettings(seed=seed)).model
        clusters = squared_distances(vectors, model.centers).round(9).argmin(axis=1)
        return (clusters[:, None] == clusters)[np.triu_indices(len(rows), 1)]

    mask_a = compute_same_cluster_mask(123)
    mask_b = compute_same_cluster_mask(125)
    chance = mask_a.mean() * mask_b.mean()
    ari = ((mask_a & mask_b).mean() - chance) / (
        (mask_a.mean() + mask_b.mean()) / 2 - chance
    )
    actual = {
        row[:2]: row[2]
        for row in fitted_models.cluster_stability(spark, small_dir).collect()
    }
    assert len(actual) == 3 and actual[123, 125] == pytest.approx(ari)


def test_saved_model_generalizes_to_later_reports(spark, medium_dir):
    result = fitted_models.score_feed_with_saved_model(spark, medium_dir).toPandas()
    profiles = read_rows(medium_dir)
    by_id = {row["report_id"]: row for row in read_rows(medium_dir, "profile_feed")}
    assert sorted(result.report_id) == sorted(by_id)

    reports = [by_id[report_id] for report_id in result.report_id]
    ports = reference_top_ports(profiles)
    vectors = reference_vectors(reports, "ports_only", ports)
    assert result.known_ports.tolist() == vectors.sum(axis=1).tolist()
    assert (result.known_ports + result.other_ports).tolist() == [
        len(port_set(r)) for r in reports
    ]
    training_mean = reference_vectors(profiles, "ports_only", ports).mean(axis=0)
    assert result.distance.sum() <= 0.3 * ((vectors - training_mean) ** 2).sum()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_refined_centers_match_reference_lloyd_iterations(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    weights = {
        (w["cluster_id"], w["port"]): w["weight"]
        for w in read_rows(data_dir, "port_centers")
    }
    ids, ports = (sorted(set(part)) for part in zip(*weights, strict=True))
    current = np.array([[weights.get((i, port), 0.0) for port in ports] for i in ids])
    vectors = reference_vectors(read_rows(data_dir), "ports_only", ports)

    iterations, max_shift = 0, np.inf
    while iterations < 20 and max_shift > 1e-4:
        nearest, previous = (
            squared_distances(vectors, current).argmin(axis=1),
            current.copy(),
        )
        for row in set(nearest):
            current[row] = (
                np.floor(vectors[nearest == row].mean(axis=0) * 65536 + 0.5) / 65536
            )
        iterations, max_shift = (
            iterations + 1,
            np.linalg.norm(current - previous, axis=1).max(),
        )

    expected = [
        (
            cluster_id,
            port,
            float(current[row, col]),
            int((nearest == row).sum()),
            iterations,
        )
        for row, cluster_id in enumerate(ids)
        for col, port in enumerate(ports)
    ]
    assert_same_rows(stored_models.refine_centers(spark, data_dir), expected)


def test_silhouette_matches_saved_assignments(spark, odd_dir, tmp_path):
    scores = fitted_models.compare_feature_sets(spark, odd_dir, str(tmp_path)).collect()
    assignments = {
        row.scanner_id: row
        for row in spark.read.parquet(f"{tmp_path}/assignments").collect()
    }
    rows = read_rows(odd_dir)
    for name, _, scanners, _, silhouette in scores:
        valid_rows = [row for row in rows if assignments[row["scanner_id"]][name]]
        clusters = np.array(
            [assignments[row["scanner_id"]][name].cluster_id for row in valid_rows]
        )
        vectors = reference_vectors(valid_rows, name, reference_top_ports(rows))
        assert (scanners, silhouette) == (
            len(valid_rows),
            pytest.approx(reference_silhouette(vectors, clusters)),
        )


def test_saved_model_reproduces_returned_assignments(spark, odd_dir, tmp_path):
    result_df = fitted_models.kmeans_ports_only(spark, odd_dir, str(tmp_path))
    assigned_df = load_model(spark, f"{tmp_path}/model").assign(
        read_profiles(spark, odd_dir)
    )
    assert_same_rows(result_df, assigned_df.select(result_df.columns).collect())
