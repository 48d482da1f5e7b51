import json
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer

from scansift.operators.features import (
    CategoryEncoding,
    assemble_features,
    encode_top_ports,
    feature_spaces,
)
from scansift.operators.profiling import correlations, histogram
from scansift.queries import features as queries
from scansift.sources.outputs import read_vocabulary
from tests.helpers import (
    assert_same_rows,
    reference_top_ports,
    reference_vectors,
    make_profiles,
    read_rows,
)


def test_indicators_are_boolean_columns_named_by_port(spark):
    profiles = make_profiles(spark, ["23-icmp", "ICMP-80", None]).select(
        "ports_scanned_str"
    )
    encoded_df = encode_top_ports(profiles, ["23", "icmp", "ICMP"]).drop(
        "ports_scanned_str"
    )
    assert encoded_df.columns == ["Port23", "Porticmp-2", "PortICMP-3"]
    assert_same_rows(
        encoded_df, [(True, True, False), (False, False, True), (False, False, False)]
    )


def test_assemble_features_puts_numeric_features_first_and_drops_invalid_rows(spark):
    profiles = make_profiles(
        spark,
        ["23-80", "23", None, "23"],
        packets=[7, None, 0, 10**9],
        lifetime=[1.5, 2.0, math.nan, 3.0],
    )
    spaces, dropped_counts = feature_spaces(profiles)
    assert spaces["numeric_ports"].names == ["lifetime", "Packets", "Port23", "Port80"]
    assert dropped_counts == {"ports_only": 0, "numeric_ports": 2, "bucket_ports": 2}

    def collect_vectors(feature_set: str) -> dict[int, list[float]]:
        rows = assemble_features(profiles, spaces[feature_set]).collect()
        return {row.scanner_id: row.features.toArray().tolist() for row in rows}

    assert collect_vectors("ports_only") == {0: [1, 1], 1: [1, 0], 2: [0, 0], 3: [1, 0]}
    assert collect_vectors("numeric_ports") == {0: [1.5, 7, 1, 1], 3: [3, 10**9, 1, 0]}
    assert collect_vectors("bucket_ports") == {0: [1, 1, 1], 2: [0, 0, 0]}


def test_category_encoding_matches_mllib(spark):
    countries = ["b", "b", "b", "a", "c", "C", "c ", "c "]
    profiles = make_profiles(spark, [None] * len(countries), country=countries)
    stages = [
        StringIndexer(inputCol="country", outputCol="index"),
        OneHotEncoder(inputCol="index", outputCol="vector"),
    ]
    encoded_df = CategoryEncoding.fit(profiles, "country").encode_as_vector(profiles)
    for row in Pipeline(stages=stages).fit(profiles).transform(encoded_df).collect():
        assert (row.country_index, row.country_vector) == (row["index"], row.vector)


def test_null_and_sole_category_have_no_one_hot_index(spark):
    profiles = make_profiles(spark, [None, None], country=["a", None])
    rows = (
        CategoryEncoding.fit(profiles, "country").encode_as_vector(profiles).collect()
    )
    encoded = {
        (r.country, r.country_index, r.hot_slot, len(r.country_vector)) for r in rows
    }
    assert encoded == {("a", 0, None, 0), (None, None, None, 0)}


def test_correlations_handle_nulls_and_constant_columns(spark):
    profiles = make_profiles(
        spark,
        [None] * 4,
        packets=[1, 2, 3, None],
        bytes=[2, 4, 6, 100],
        lifetime=[0.1] * 4,
    )
    pair = ("packets", "bytes")
    expected = [
        (*pair, "skip", 3, 1.0),
        ("lifetime", "bytes", "skip", 4, None),
        (*pair, "zero", 4, profiles.stat.corr(*pair)),
    ]
    assert_same_rows(
        correlations(profiles, [pair, ("lifetime", "bytes")], [pair]), expected
    )


def test_histogram_supports_arbitrary_column(spark):
    profiles = make_profiles(spark, [None] * 5, lifetime=[0.0, 0.5, 2.0, 2.5, math.nan])
    bins_df = histogram(profiles, "lifetime", [0, 0.5, 1, 2])
    assert_same_rows(bins_df, [(0, 0.0, 0.5, 1), (1, 0.5, 1.0, 1), (2, 1.0, 2.0, 1)])


def test_queries_write_vocabulary_vectors_and_dropped_counts(spark, odd_dir, tmp_path):
    queries.encode_top_ports(spark, odd_dir, str(tmp_path))
    queries.assemble_features(spark, odd_dir, str(tmp_path))
    rows = read_rows(odd_dir)
    assert read_vocabulary(spark, f"{tmp_path}/vocabulary") == reference_top_ports(rows)
    dropped_counts = json.loads((tmp_path / "left_out.json").read_text())
    vectors_df = spark.read.parquet(f"{tmp_path}/vectors")
    for name, valid_count in vectors_df.groupBy("feature_set").count().collect():
        assert (
            valid_count
            == np.isfinite(reference_vectors(rows, name, ["23"])).all(axis=1).sum()
        )
        assert dropped_counts.pop(name) == len(rows) - valid_count
    assert not dropped_counts
