import csv
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.functions.buckets import PACKET_SPLITS, bucket_index
from scansift.functions.csv_fields import matches_type, split_fields
from scansift.functions.numbers import DEFAULT_SUPPORT, Support, ceil_share, finite
from scansift.functions.ports import is_port_number, port_flag, split_ports
from tests.made_up_tables import format_csv_line

X = "x"


def evaluate(spark, column_fn, dtype: str, values: list) -> list:
    df = create_local_df(spark, [(value,) for value in values], f"{X} {dtype}")
    return [value for (value,) in df.select(column_fn(F.col(X))).collect()]


def test_split_ports_returns_distinct_nonempty_tokens_verbatim(spark):
    cases = {
        None: [],
        "": [],
        "--": [],
        "23-": ["23"],
        "80-23-80": ["80", "23"],
        "023-23- 23": ["023", "23", " 23"],
        "icmp-ICMP": ["icmp", "ICMP"],
    }
    assert evaluate(spark, split_ports, "string", list(cases)) == list(cases.values())


def test_port_flag_matches_whole_tokens_only(spark):
    port_strings = ["23", "80-23", "23-80", "-23-", "2323", "023", "23 ", "", None]
    flags = evaluate(spark, lambda x: port_flag("23", x), "string", port_strings)
    assert flags == [True] * 4 + [False] * 5
    with pytest.raises(ValueError):
        port_flag("23-80")


def test_is_port_number_accepts_only_canonical_ports(spark):
    tokens = [
        "0",
        "23",
        "65535",
        "65536",
        "023",
        "00",
        "+23",
        " 23",
        "２３",
        "icmp",
        "9" * 30,
    ]
    assert evaluate(spark, is_port_number, "string", tokens) == [True] * 3 + [False] * 8


def test_bucket_index_matches_mllib_for_in_range_values(spark):
    values = sorted(
        {split + offset for split in PACKET_SPLITS for offset in (-1, 0, 1)}
    )[1:-1]
    bucketizer = Bucketizer(splits=PACKET_SPLITS, inputCol=X, outputCol="expected")
    df = bucketizer.transform(
        create_local_df(spark, [(value,) for value in values], f"{X} bigint")
    )
    actual = bucket_index(F.col(X), PACKET_SPLITS)
    assert df.filter(actual == F.col("expected")).count() == len(values)


def test_bucket_index_is_null_for_missing_or_out_of_range_values(spark):
    values = [None, math.nan, math.inf, -1.5, 1e8 + 1]
    buckets = evaluate(
        spark, lambda x: bucket_index(x, PACKET_SPLITS), "double", values
    )
    assert buckets == [None] * 5


@pytest.mark.parametrize("borders", [[1], [1, 1], [2, 1]])
def test_bucket_index_requires_strictly_increasing_splits(spark, borders):
    with pytest.raises(ValueError):
        bucket_index(F.col(X), borders)


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite, "double", values) == [1.5, None, None, None, None]


def test_ceil_share_avoids_floating_point_error(spark):
    assert math.ceil(0.07 * 100) == 8
    assert evaluate(spark, lambda x: ceil_share(x, 0.07), "bigint", [0, 100, 101]) == [
        0,
        7,
        8,
    ]


def test_default_support_is_half_a_percent_capped_at_5000(spark):
    sizes = [0, 200, 201, 1_000_000, 10**13]
    assert evaluate(spark, DEFAULT_SUPPORT.min_count, "bigint", sizes) == [
        1,
        1,
        2,
        5000,
        5000,
    ]


@pytest.mark.parametrize(
    "bad", [{"share": 2}, {"at_least": 0}, {"at_least": 5, "at_most": 4}]
)
def test_support_rejects_invalid_arguments(bad):
    with pytest.raises(ValueError):
        Support(**bad)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é', max_size=5), min_size=2, max_size=5), max_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    lines = [format_csv_line(fields) for fields in records]
    assert list(csv.reader(lines)) == records
    assert evaluate(spark, split_fields, "string", lines) == records


def test_split_fields_returns_null_for_malformed_quoting(spark):
    lines = ['"', 'a"b', '"a"b', ' "a"', '"a', '"a""', 'a,"b",c"']
    assert evaluate(spark, split_fields, "string", lines) == [None] * len(lines)


def test_split_fields_handles_very_long_lines(spark):
    fields = ["-".join(map(str, range(65536))), '",' * 100_000, *["x"] * 20_000]
    assert evaluate(spark, split_fields, "string", [format_csv_line(fields)]) == [
        fields
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfitting"),
    [
        (
            "bigint",
            ["0", "-007", "9" * 18],
            ["", "+1", "1.0", " 1", "1\u2028", "9" * 19, "１"],
        ),
        ("double", ["1", "-1.50"], ["1.", ".5", "1e3", "NaN"]),
        ("boolean", ["true", "FALSE", "tRuE"], ["t", "1", "truefalse", "falſe"]),
    ],
)
def test_type_matching_is_strict(spark, kind, fitting, unfitting):
    matches = evaluate(
        spark, lambda x: matches_type(x, kind), "string", fitting + unfitting
    )
    assert matches == [True] * len(fitting) + [False] * len(unfitting)
