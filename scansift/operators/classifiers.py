"""Classifiers that predict the threat label from scanning behaviour.

Both models train on pre-aggregated points, so the cost per iteration scales with the number of
distinct behaviours rather than the number of scanners.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.functions.buckets import PACKET_SPLITS, packet_bucket
from scansift.functions.ports import (
    has_all_ports,
    port_array,
    intersect_ports,
    split_ports,
)
from scansift.operators.baskets import (
    TOP_PORTS,
    sum_weights,
    top_ports,
    weighted_baskets,
)
from scansift.operators.features import FeatureSpace, with_vectors
from scansift.schemas import LABEL_COLUMN
from scansift.scratch import materialize

# The packet bucket is appended to the ports as an extra indicator. Ports never contain a dash, so
# the names cannot collide.
NO_VOLUME = "volume-none"
VOLUMES = (*(f"volume-{bucket}" for bucket in range(len(PACKET_SPLITS) - 1)), NO_VOLUME)

# Twice the number of possible ports, to keep hash collisions between common ports rare.
HASHED_SLOTS = 2**17


def _volume_category() -> Column:
    return F.coalesce(port_array(VOLUMES)[packet_bucket()], F.lit(NO_VOLUME))


def _with_indicators(points: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=HASHED_SLOTS, binary=True, inputCol="ports", outputCol="features"
    )
    return hashing_tf.transform(points)


@dataclass(frozen=True)
class LabelClassifier:
    """Logistic regression on hashed indicator features for all ports and the packet bucket."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, profiles: DataFrame, max_iterations: int = 40) -> "LabelClassifier":
        """Fit the classifier on rows with a non-null label."""
        training = profiles.filter(F.col(LABEL_COLUMN).isNotNull())
        baskets = weighted_baskets(
            training, [_volume_category().alias("volume"), LABEL_COLUMN]
        )
        features = F.array_append(F.sort_array("ports"), F.col("volume"))
        target = F.col(LABEL_COLUMN).cast("double").alias("label")
        points = materialize(sum_weights(baskets, features.alias("ports"), target))
        n_scanners = sum_weights(points).first()["scanners"]
        if not n_scanners:
            return cls(None)
        # L2 regularization equivalent to a unit Gaussian prior on each weight. It shrinks the
        # weights of rare ports and has less effect as the dataset grows.
        regression = LogisticRegression(
            family="binomial",
            weightCol="scanners",
            regParam=1 / n_scanners,
            standardization=False,
            maxIter=max_iterations,
            rawPredictionCol="",
        )
        return cls(regression.fit(_with_indicators(points)))

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability, or 0.5 if there was no training data."""
        if self.regression is None:
            return profiles.withColumn("score", F.lit(0.5))
        points = profiles.withColumn(
            "ports", F.array_append(split_ports(), _volume_category())
        )
        scored = self.regression.transform(_with_indicators(points))
        return scored.select(
            *profiles.columns, vector_to_array("probability")[1].alias("score")
        )


@dataclass(frozen=True)
class _Rule:
    """The ports required and excluded along the path to a decision tree node."""

    has: tuple[str, ...] = ()
    lacks: tuple[str, ...] = ()

    def when_met(self) -> Column:
        """Return the rule as a struct for matching baskets, and null otherwise."""
        required = port_array(sorted(self.has))
        excluded = port_array(sorted(self.lacks))
        matches = has_all_ports("ports", self.has) & ~F.arrays_overlap(
            "ports", excluded
        )
        return F.when(
            matches,
            F.struct(required.alias("has_ports"), excluded.alias("lacks_ports")),
        )


def decision_rules(
    profiles: DataFrame, max_depth: int = 5, n_ports: int = TOP_PORTS
) -> DataFrame:
    """Fit a decision tree on the top ports and return its leaves as human-readable rules.

    Columns: ``has_ports``, ``lacks_ports``, ``scanners`` (matching scanners with a non-null label)
    and ``labelled`` (how many of those are positive). The tree regresses on the positive rate. This
    picks the same splits as Gini impurity without merging leaves that share a majority class.
    """
    is_known = F.col(LABEL_COLUMN).isNotNull().alias("is_known")
    baskets = materialize(weighted_baskets(profiles, [is_known], LABEL_COLUMN))
    space = FeatureSpace(top_ports(baskets, n_ports))
    vocabulary_ports = intersect_ports("ports", space.ports).alias("ports")
    points = materialize(sum_weights(baskets.filter("is_known"), vocabulary_ports))

    rules = [_Rule()]
    if space.ports and not points.isEmpty():
        training = points.withColumn("label", F.col("labelled") / F.col("scanners"))
        tree = DecisionTreeRegressor(weightCol="scanners", maxDepth=max_depth, seed=0)
        rules = _parse_leaf_rules(tree.fit(with_vectors(training, space)), space.ports)
    matched_rule = F.coalesce(*(rule.when_met() for rule in rules)).alias("rule")
    return sum_weights(points, matched_rule).select("rule.*", "scanners", "labelled")


def _parse_leaf_rules(
    tree: DecisionTreeRegressionModel, ports: Sequence[str]
) -> list[_Rule]:
    """Parse leaf rules from the debug string, the only view of the nodes MLlib offers in Python."""
    leaves, stack = [], [_Rule()]
    for feature_index in re.findall(
        r"If \(feature (\d+) <=|Predict:", tree.toDebugString
    ):
        rule = stack.pop()
        if feature_index:
            port = ports[int(feature_index)]
            stack += [
                _Rule((*rule.has, port), rule.lacks),
                _Rule(rule.has, (*rule.lacks, port)),
            ]
        else:
            leaves.append(rule)
    return leaves
