"""A quality classifier on document statistics: kernel ridge regression, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel on the statistics
with a fixed-size linear model. Its normal equations are sums over documents, so each partition
computes partial sums and all labelled documents are used. Isotonic regression then maps ridge
scores to probabilities. It is fitted on leave-one-out scores, which ridge regression gives in
closed form, so no holdout set is needed.

Edge cases: null or empty text scores 0, and long text is never truncated. Duplicate rows each count
in the fit and are each scored. Equal ridge scores get equal probabilities. Empty input gives empty
output. Other columns pass through, including nulls, but an existing ``score`` is overwritten.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.llm.batches import iter_text_slices
from scansift.llm.statistics import STATISTICS, text_statistics
from scansift.llm.text import text_or_empty
from scansift.operators.joins import Lookup
from scansift.scratch import materialize

# Bin width for ridge scores. Scores are clipped to [-1, 2], so there are at most 3001 bins.
CALIBRATION_STEP = 0.001


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality classifier."""

    features: int = 256
    bandwidth: float = 6.0
    """Kernel bandwidth, in standard deviations of the statistics."""
    ridge: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``num_features`` features for kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), num_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = statistics @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` with ``base_rate`` as the intercept, and an isotonic calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def probability(self, text_col: str = "text") -> Column:
        """Return the probability that a text is of good quality, or 0 if it has no words.

        Text far from the training data scores about the same as an average text.
        """
        features = self.features
        weights = self.weights
        base_rate = self.base_rate
        calibration_curve = self.ridge_scores, self.probabilities

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            statistics = _compute_statistics(texts)
            scores = np.interp(
                base_rate + features(statistics) @ weights, *calibration_curve
            )
            return pa.array(scores * (statistics[:, STATISTICS.index("words")] > 0))

        return predict_quality(text_or_empty(text_col))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the probability of good quality as a ``score`` column."""
        return docs.withColumn("score", self.probability(text_col))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on all documents labelled good (1) or bad (0), joining ``labels`` by id.

    Null ids and null labels are ignored, and multiple labels for one id are averaged. If no
    document is labelled, every text that has words scores 0.5.
    """
    train_df = materialize(
        _labelled_statistics(docs, labels, id_col, text_col, label_col)
    )
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    )
    base_rate, *stddevs = train_df.agg(F.avg("label"), *stddev_exprs).first()
    # Floor the standard deviation so that a near-constant statistic cannot dominate the distances.
    bandwidths = settings.bandwidth * np.array(
        [max(stddev or 0, 0.05) for stddev in stddevs]
    )
    features = FourierFeatures.draw(bandwidths, settings.features, settings.seed)
    num_features = 2 * features.frequencies.shape[1]
    if base_rate is None:
        return QualityModel(
            features, np.zeros(num_features), 0.5, np.array([0.5]), np.array([0.5])
        )

    gram = _normal_equations(train_df, features, base_rate, num_features)
    # Avoid ``np.linalg.inv``: its threaded LU can deadlock in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram[:-1, :-1])
    inverse = eigenvectors / (eigenvalues.clip(0) + settings.ridge) @ eigenvectors.T
    weights = inverse @ gram[:-1, -1]

    @F.arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design_matrix = features(_to_matrix(statistics))
        target = label.to_numpy() - base_rate
        leverage = (design_matrix @ inverse * design_matrix).sum(axis=1)
        return pa.array(
            base_rate + (design_matrix @ weights - leverage * target) / (1 - leverage)
        )

    clipped = F.least(
        F.greatest(predict_leave_one_out("statistics", "label"), F.lit(-1)), F.lit(2)
    )
    bins_df = (
        train_df.select(F.round(clipped / CALIBRATION_STEP).alias("step"), "label")
        .groupBy("step")
        .agg(F.sum("label"), F.count("*"))
    )
    score_bins, label_sums, counts = np.array(sorted(bins_df.collect())).T
    calibration_curve = score_bins * CALIBRATION_STEP, isotonic_means(
        label_sums, counts
    )
    return QualityModel(features, weights, base_rate, *calibration_curve)


def isotonic_means(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sums, pool_counts, pool_lengths = np.array(pools).T
    return np.repeat(pool_sums / pool_counts, pool_lengths.astype(int))


def _labelled_statistics(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str
) -> DataFrame:
    """Return ``statistics`` and ``label`` for each labelled document, without shuffling text."""

    @F.arrow_udf("array<double>")
    def extract_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, _compute_statistics(texts).ravel())

    label = F.col(label_col).cast("double")
    label_lookup = Lookup.of(
        labels.filter(label.isNotNull())
        .groupBy(F.col(id_col).cast(docs.schema[id_col].dataType).alias("id"))
        .agg(F.avg(label).alias("label"))
    )
    texts_df = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    statistics_expr = extract_statistics("text").alias("statistics")
    if label_lookup.is_small:
        return label_lookup.join(texts_df, ["id"]).select(statistics_expr, "label")
    return label_lookup.join(
        materialize(texts_df.select("id", statistics_expr)), ["id"]
    ).drop("id")


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, base_rate: float, num_features: int
) -> np.ndarray:
    """Compute the Gram matrix of the features, with the centred label as an extra last column."""
    upper_indices = np.triu_indices(num_features + 1)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((num_features + 1, num_features + 1))
        for batch in batches:
            target = batch["label"].to_numpy() - base_rate
            augmented = np.column_stack(
                [features(_to_matrix(batch["statistics"])), target]
            )
            gram += augmented.T @ augmented
        if gram.any():
            cells = gram[np.triu_indices(num_features + 1)]
            yield pa.record_batch({"cell": np.arange(len(cells)), "sum": cells})

    partials_df = train_df.mapInArrow(compute_partial_gram, "cell long, sum double")
    totals = (
        partials_df.groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by("cell")
    )
    gram = np.zeros((num_features + 1, num_features + 1))
    gram[upper_indices] = gram.T[upper_indices] = totals["sum"].to_numpy()
    return gram


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    return np.vstack([text_statistics(chunk) for chunk in iter_text_slices(texts)])


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
