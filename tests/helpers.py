"""Test data builders, assertion helpers and plain-Python reference implementations."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scansift.frames import create_local_df
from scansift.operators.baskets import weighted_baskets
from scansift.schemas import SCHEMAS
from scansift.sources.tables import table_path


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the table's schema, filling missing columns with null."""
    names = StructType.fromDDL(SCHEMAS[table]).names
    return create_local_df(
        spark, ([row.get(name) for name in names] for row in rows), SCHEMAS[table]
    )


def make_profiles(
    spark: SparkSession, port_strings: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build one profile per port string, with scanner IDs starting at 0."""
    columns |= {
        "scanner_id": range(len(port_strings)),
        "ports_scanned_str": port_strings,
    }
    rows = (
        dict(zip(columns, row, strict=True))
        for row in zip(*columns.values(), strict=True)
    )
    return make_table_df(spark, "scanner_profiles", rows)


def make_baskets(spark: SparkSession, port_strings: Sequence[str | None]) -> DataFrame:
    return weighted_baskets(make_profiles(spark, port_strings))


def read_rows(data_dir: str, table: str = "scanner_profiles") -> list[dict]:
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
        )
    return connection.sql(sql)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple[str, str]:
            exact = [value for value in row if not isinstance(value, float)]
            return repr(exact), repr(
                [round(v, 6) + 0.0 for v in row if isinstance(v, float)]
            )

        return sorted(map(tuple, rows), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, abs_tol=1e-11) or repr(left) == repr(right)
        return left == right

    actual = sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def port_set(row: dict | str | None) -> frozenset[str]:
    text = row["ports_scanned_str"] if isinstance(row, dict) else row
    return frozenset((text or "").split("-")) - {""}


def jaccard(left: frozenset, right: frozenset) -> float:
    return len(left & right) / len(left | right)


def reference_top_ports(rows: Sequence[dict], n: int = 50) -> list[str]:
    counts = Counter(port for row in rows for port in port_set(row))
    return sorted(counts, key=lambda port: (-counts[port], port))[:n]


def reference_bucket(packets: int | None) -> int | None:
    if packets is None or not -1 <= packets <= 10**8:
        return None
    return sum(
        packets >= bound for bound in (5, 10, 50, *(10**power for power in range(2, 8)))
    )


def reference_vectors(
    rows: Sequence[dict], feature_set: str, ports: Sequence[str]
) -> np.ndarray:
    """Build one feature vector per row. Rows without a valid vector get a non-finite entry."""
    numeric_features = {
        "ports_only": lambda row: [],
        "numeric_ports": lambda row: [row["lifetime"], row["packets"]],
        "bucket_ports": lambda row: [reference_bucket(row["packets"])],
    }[feature_set]
    parsed = ((row, port_set(row)) for row in rows)
    vectors = [
        numeric_features(row) + [port in scanned for port in ports]
        for row, scanned in parsed
    ]
    return np.array(vectors, dtype=float)


def spread(vectors: np.ndarray) -> float:
    """Return the sum of squared distances to the mean."""
    return float(((vectors - vectors.mean(axis=0)) ** 2).sum())


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.stack(
        [((vectors - center) ** 2).sum(axis=1) for center in centers], axis=1
    )


def reference_silhouette(vectors: np.ndarray, clusters: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise squared distances."""
    distances = squared_distances(vectors, vectors)
    ids, assignments, sizes = np.unique(
        clusters, return_inverse=True, return_counts=True
    )
    sums = np.stack(
        [distances[:, clusters == cluster].sum(axis=1) for cluster in ids], axis=1
    )
    own_cluster_idx = np.arange(len(vectors)), assignments
    within = sums[own_cluster_idx] / np.maximum(sizes[assignments] - 1, 1)
    sums[own_cluster_idx] = np.inf
    between = (sums / sizes).min(axis=1)
    scores = (between - within) / np.maximum(within, between)
    return float(np.where(sizes[assignments] == 1, 0, scores).mean())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
