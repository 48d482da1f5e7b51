"""Feature vectors: a few numeric measures followed by one 0/1 indicator per vocabulary port.

Operators exchange vectors as *points*: ``measures`` (an array of doubles) and ``ports``
(the vocabulary ports whose indicator is 1). Unlike MLlib vectors, points can be grouped, so
duplicates are aggregated into one weighted row.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.feature import CountVectorizerModel, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.functions.buckets import PACKET_SPLITS, bucket_index, packet_bucket
from scansift.functions.numbers import finite
from scansift.functions.ports import port_array, port_flag, intersect_ports
from scansift.operators.baskets import (
    TOP_PORTS,
    single_baskets,
    sum_weights,
    top_ports,
    weighted_baskets,
)
from scansift.operators.joins import Lookup
from scansift.operators.profiling import count_matching
from scansift.operators.ranking import with_rank
from scansift.operators.selection import with_ports
from scansift.scratch import materialize

PORT_PREFIX = "Port"

# Continuous measure values count as frequent if more than this fraction of scanners share them.
COMMON_SHARE = 0.002


@dataclass(frozen=True)
class Measure:
    """A numeric feature that evaluates to null when a scanner's value is missing or invalid."""

    value: Callable[[], Column]
    continuous: bool


# Numeric features, keyed by the names used in saved models and reports.
MEASURES = {
    "lifetime": Measure(lambda: finite(F.col("lifetime")), continuous=True),
    "Packets": Measure(lambda: finite(F.col("packets")), continuous=True),
    "Packets_B10": Measure(lambda: packet_bucket().cast("double"), continuous=False),
}

# The measures that precede the port indicators in each feature set. Features are unscaled, so the
# packet count dominates distances in numeric_ports; bucket_ports bins it so ports also contribute.
FEATURE_SETS = {
    "ports_only": (),
    "numeric_ports": ("lifetime", "Packets"),
    "bucket_ports": ("Packets_B10",),
}


@dataclass(frozen=True)
class FeatureSpace:
    """The layout of a feature vector: measures first, then port indicators."""

    ports: tuple[str, ...]
    measures: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """Feature names in vector order, such as ``Packets_B10`` or ``Port23``."""
        return [*self.measures, *(PORT_PREFIX + port for port in self.ports)]

    @property
    def is_discrete(self) -> bool:
        """Whether all measures are discrete, in which case many scanners share each point."""
        return _are_discrete(self.measures)

    def measure_values(self) -> Column:
        """Return a profile's measures as an array column."""
        return F.array(*(MEASURES[name].value() for name in self.measures)).cast(
            "array<double>"
        )

    def has_vector(self) -> Column:
        """Return a predicate for profiles with a valid value for every measure."""
        not_null_checks = (MEASURES[name].value().isNotNull() for name in self.measures)
        return reduce(and_, not_null_checks, F.lit(True))


def feature_spaces(
    profiles: DataFrame,
    names: Sequence[str] = tuple(FEATURE_SETS),
    n_ports: int = TOP_PORTS,
) -> tuple[dict[str, FeatureSpace], dict[str, int]]:
    """Return each named feature set's space and its count of scanners without a vector.

    Both are computed in one pass. The spaces share one vocabulary, ranked over all scanners.
    """
    missing_flags = [
        (~FeatureSpace((), FEATURE_SETS[name]).has_vector()).alias(name)
        for name in names
    ]
    baskets = materialize(weighted_baskets(profiles, missing_flags))
    vocabulary = top_ports(baskets, n_ports)
    excluded_counts = count_matching(
        baskets, {name: F.col(name) for name in names}, "scanners"
    )
    spaces = {name: FeatureSpace(vocabulary, FEATURE_SETS[name]) for name in names}
    return spaces, dict(excluded_counts.collect())


def weighted_points(
    profiles: DataFrame,
    space: FeatureSpace,
    by: Sequence[str] = (),
    label: str | None = None,
) -> DataFrame:
    """Return the points of scanners with a vector, as baskets with a ``measures`` column."""
    return basket_points(
        _measured_baskets(profiles, space.measures, by, label), space, by
    )


def feature_set_points(
    profiles: DataFrame,
    names: Sequence[str],
    n_ports: int = TOP_PORTS,
    label: str | None = None,
) -> dict[str, tuple[DataFrame, FeatureSpace]]:
    """Return the weighted points and feature space for each named feature set.

    The vocabulary and all discrete feature sets share a single pass over the profiles.
    """
    required_measures = {measure for name in names for measure in FEATURE_SETS[name]}
    discrete = sorted(
        measure for measure in required_measures if not MEASURES[measure].continuous
    )
    baskets = materialize(_measured_baskets(profiles, discrete, (), label))
    vocabulary = top_ports(baskets, n_ports)
    datasets = {}
    for name in names:
        space = FeatureSpace(vocabulary, FEATURE_SETS[name])
        if space.is_discrete:
            datasets[name] = basket_points(baskets, space), space
        else:
            datasets[name] = _build_continuous_points(profiles, space, label), space
    return datasets


def _build_continuous_points(
    profiles: DataFrame, space: FeatureSpace, label: str | None
) -> DataFrame:
    """Build one point per scanner, since grouping on a continuous measure removes few rows.

    Only scanners with very frequent measure values are aggregated, so duplicates can be numbered.
    """
    measures = space.measure_values().alias("measures")
    points = single_baskets(
        profiles.filter(space.has_vector()), [measures], label
    ).withColumn("ports", intersect_ports("ports", space.ports))
    key = F.xxhash64("measures")
    top_keys = F.call_function("approx_top_k", key, F.lit(round(1 / COMMON_SHARE)))
    row_count, counts = points.agg(F.count("*"), top_keys).first()
    hot_keys = [
        item for item, count in counts or () if count > max(COMMON_SHARE * row_count, 1)
    ]
    if not hot_keys:
        return points
    aggregated = sum_weights(points.filter(key.isin(hot_keys)), "measures", "ports")
    return points.filter(~key.isin(hot_keys)).unionByName(aggregated)


def _are_discrete(measures: Sequence[str]) -> bool:
    return not any(MEASURES[name].continuous for name in measures)


def _measured_baskets(
    profiles: DataFrame, measures: Sequence[str], by: Sequence[str], label: str | None
) -> DataFrame:
    keys = [*by, *(MEASURES[name].value().alias(name) for name in measures)]
    # Continuous measures produce few duplicates, so pre-aggregating is not worth the cost.
    build_baskets = weighted_baskets if _are_discrete(measures) else single_baskets
    return build_baskets(profiles, keys, label)


def basket_points(
    baskets: DataFrame, space: FeatureSpace, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate baskets into weighted points. Requires a column for each measure in ``space``."""
    has_all_measures = reduce(and_, map(F.isnotnull, space.measures), F.lit(True))
    pattern = intersect_ports("ports", space.ports).alias("ports")
    points = sum_weights(
        baskets.filter(has_all_measures), *by, *space.measures, pattern
    )
    measures = F.array(*space.measures).cast("array<double>")
    return points.withColumn("measures", measures).drop(*space.measures)


def with_vectors(points: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add a ``features`` column containing each point's MLlib vector."""
    if not space.ports:
        return points.withColumn("features", array_to_vector("measures"))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(space.ports), "ports", binary=True
    )
    if not space.measures:
        return vectorizer.setOutputCol("features").transform(points)
    measure_cols = {
        f"_measure{i}": F.col("measures")[i] for i in range(len(space.measures))
    }
    encoded = (
        vectorizer.setOutputCol("_indicators")
        .transform(points)
        .withColumns(measure_cols)
    )
    assembler = VectorAssembler(
        inputCols=[*measure_cols, "_indicators"], outputCol="features"
    )
    return assembler.transform(encoded).drop(*measure_cols, "_indicators")


def assemble_features(profiles: DataFrame, space: FeatureSpace) -> DataFrame:
    """Add a ``features`` vector to each profile, dropping rows with missing or invalid measures."""
    points = with_ports(profiles.filter(space.has_vector()))
    vectors = with_vectors(points.withColumn("measures", space.measure_values()), space)
    return vectors.select(*profiles.columns, "features")


def sparse_vectors(
    profiles: DataFrame, spaces: Mapping[str, FeatureSpace]
) -> DataFrame:
    """Return one row per profile and ``feature_set`` in which it has a vector, in a single pass.

    ``vector`` lists the nonzero entries in order, as ``slot``, ``feature`` and ``value`` structs.
    """

    def build_entry(index: Column, feature: Column, value: Column) -> Column:
        return F.struct(
            index.cast("int").alias("slot"),
            feature.alias("feature"),
            value.alias("value"),
        )

    def build_vector(name: str, space: FeatureSpace) -> Column:
        def encode_port(port: Column) -> Column:
            index = (
                len(space.measures)
                + F.array_position(port_array(space.ports), port)
                - 1
            )
            return build_entry(index, F.concat(F.lit(PORT_PREFIX), port), F.lit(1.0))

        entries = F.sort_array(
            F.transform(intersect_ports("ports", space.ports), encode_port)
        )
        measure_entries = [
            build_entry(F.lit(index), F.lit(measure), MEASURES[measure].value())
            for index, measure in enumerate(space.measures)
        ]
        if measure_entries:
            entries = F.concat(
                F.filter(F.array(*measure_entries), lambda x: x.value != 0), entries
            )
        vector_struct = F.struct(
            F.lit(name).alias("feature_set"), entries.alias("vector")
        )
        return F.when(space.has_vector(), vector_struct)

    vectors = F.array_compact(
        F.array(*(build_vector(*item) for item in spaces.items()))
    )
    return with_ports(profiles).select(*profiles.columns, F.inline(vectors))


def indicator_names(vocabulary: Sequence[str]) -> list[str]:
    """Return an indicator column name for each port, such as ``Port23``.

    Spark column names are case-insensitive, so ports that differ only in case are suffixed with a
    dash and their rank. Ports never contain a dash.
    """
    lowercase_counts = Counter(port.lower() for port in vocabulary)
    return [
        (
            f"{PORT_PREFIX}{port}-{rank}"
            if lowercase_counts[port.lower()] > 1
            else PORT_PREFIX + port
        )
        for rank, port in enumerate(vocabulary, start=1)
    ]


def encode_top_ports(profiles: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Multi-hot encode ports by appending one boolean column per vocabulary port, in order."""
    flags = (
        port_flag(port).alias(name)
        for port, name in zip(vocabulary, indicator_names(vocabulary), strict=True)
    )
    return profiles.select("*", *flags)


def bucketize(
    df: DataFrame, column: str = "packets", splits: Sequence[float] = PACKET_SPLITS
) -> DataFrame:
    """Add the column's ``bucket`` and a ``status``: ok, missing or out_of_range."""
    status = (
        F.when(F.col(column).isNull(), "missing")
        .when(F.col("bucket").isNull(), "out_of_range")
        .otherwise("ok")
    )
    bucketed = df.withColumn("bucket", bucket_index(F.col(column), splits))
    return bucketed.withColumn("status", status)


@dataclass(frozen=True)
class CategoryEncoding:
    """Zero-based indexes for a string column, by descending frequency with ties in byte order.

    The indexes match MLlib's ``StringIndexer`` but are stored in a DataFrame, so cardinality is
    not limited by a single machine's memory.
    """

    column: str
    indexes: Lookup
    categories: int

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> "CategoryEncoding":
        counts = df.filter(F.col(column).isNotNull()).groupBy(column).count()
        ranked = with_rank(counts, [F.desc("count"), column])
        index = (F.col("rank") - 1).cast("int").alias(f"{column}_index")
        indexes = Lookup.of(ranked.select(column, index))
        return cls(column, indexes, indexes.table.count())

    @property
    def width(self) -> int:
        """The length of the one-hot vector, which drops the last category."""
        return max(self.categories - 1, 0)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` and the one-hot vector in sparse form: ``width``, ``hot_slot``.

        Null and unseen values get a null index. ``hot_slot`` is null for those values and for the
        last category.
        """
        index = F.col(f"{self.column}_index")
        return self.indexes.join(df, [self.column], "left").withColumns(
            {"width": F.lit(self.width), "hot_slot": F.when(index < self.width, index)}
        )

    def encode_as_vector(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`encode` and add the one-hot MLlib vector as ``<column>_vector``."""
        output_col = f"{self.column}_vector"
        if self.width == 0:
            empty_vector = array_to_vector(F.array().cast("array<double>"))
            return self.encode(df).withColumn(output_col, empty_vector)
        # Supplying the cardinality as metadata lets the encoder skip a pass over the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.categories}}
        index = (
            F.coalesce("hot_slot", "width")
            .cast("double")
            .alias("_slot", metadata=metadata)
        )
        indexed = self.encode(df).select("*", index)
        encoder = OneHotEncoder(inputCol="_slot", outputCol=output_col)
        return encoder.fit(indexed).transform(indexed).drop("_slot")
