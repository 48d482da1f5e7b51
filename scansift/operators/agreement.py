"""Agreement between clusterings, measured by Hubert and Arabie's adjusted Rand index (ARI).

The ARI is 1 for clusterings that are identical up to relabelling and about 0 for independent ones.
It is computed from a contingency table of the assignments, without enumerating scanner pairs.
"""

from collections.abc import Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.operators.baskets import sum_weights
from scansift.operators.centers import CenterModel
from scansift.operators.features import FeatureSpace, weighted_points
from scansift.operators.kmeans import Clustering
from scansift.scratch import materialize
from scansift.session import run_concurrently


def model_agreement(
    profiles: DataFrame, first: CenterModel, second: CenterModel
) -> DataFrame:
    """Count ``scanners`` per ``first_cluster`` and ``second_cluster``, and add ``adjusted_rand``.

    The models may use different features. Only scanners with a feature vector in both are counted.
    """
    combined_space = FeatureSpace(
        tuple(sorted({*first.space.ports, *second.space.ports})),
        first.space.measures + second.space.measures,
    )
    offset = len(first.space.measures)
    contingency = _cross_tabulate(
        weighted_points(profiles, combined_space),
        first.nearest(F.slice("measures", 1, offset)),
        second.nearest(F.slice("measures", offset + 1, len(second.space.measures))),
    )
    return contingency.withColumn("adjusted_rand", F.lit(_adjusted_rand(contingency)))


def seed_agreement(fits_by_seed: Mapping[int, Clustering]) -> DataFrame:
    """Compute ``adjusted_rand`` per ``seed_a`` and ``seed_b``, for fits on the same points."""
    spark = next(iter(fits_by_seed.values())).points.sparkSession

    def compute_ari(seeds: tuple[int, int]) -> float:
        first, second = (fits_by_seed[seed] for seed in seeds)
        contingency = _cross_tabulate(
            first.points, first.model.nearest(), second.model.nearest()
        )
        return _adjusted_rand(contingency)

    ari_by_seeds = run_concurrently(
        spark, compute_ari, combinations(sorted(fits_by_seed), 2)
    )
    rows = ((*seeds, ari) for seeds, ari in ari_by_seeds.items())
    return create_local_df(
        spark, rows, "seed_a bigint, seed_b bigint, adjusted_rand double"
    )


def _cross_tabulate(points: DataFrame, first: Column, second: Column) -> DataFrame:
    cluster_cols = {
        "first_cluster": first["cluster_id"],
        "second_cluster": second["cluster_id"],
    }
    return materialize(sum_weights(points.withColumns(cluster_cols), *cluster_cols))


def _adjusted_rand(contingency: DataFrame) -> float:
    # Use a decimal because the pair count of a large cluster overflows a bigint.
    size = F.sum("scanners").cast("decimal(18, 0)")
    groups = contingency.cube("first_cluster", "second_cluster").agg(
        F.grouping_id().alias("level"), (size * (size - 1)).alias("pairs")
    )
    pairs = dict(groups.groupBy("level").agg(F.sum("pairs")).collect())
    in_both, in_first, in_second, total_pairs = (
        int(pairs.get(level, 0)) for level in range(4)
    )
    expected = Fraction(in_first * in_second, total_pairs or 1)
    denominator = Fraction(in_first + in_second, 2) - expected
    return float((in_both - expected) / denominator) if denominator else 1.0
