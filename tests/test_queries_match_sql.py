"""Run every query on each test dataset and compare it with its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest
from pyspark.sql import Row

from scansift.queries.catalog import discover_queries, get_query_sql
from tests.helpers import assert_same_rows, get_physical_plan, run_sql

QUERIES = discover_queries()

# One query for each operator code path that is only used on large inputs.
SIZE_DEPENDENT = [
    "association_rules",
    "cluster_transitions",
    "density_clusters",
    "emerging_port_pairs",
    "encode_country",
    "frequent_pairs_by_country",
    "port_families",
    "port_ranking",
    "validate_profile_csv",
    "watchlist_matches",
]


def check(spark, name: str, folder: str) -> list[Row]:
    result = QUERIES[name](spark, folder)
    rows = result.collect()
    plan = get_physical_plan(result)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    if sql := get_query_sql(QUERIES[name]):
        expected = run_sql(folder, sql)
        assert result.columns == expected.columns
        assert_same_rows(rows, expected.fetchall())
    return rows


class TestEveryQuery:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark):
        """Run the selected tests' checks concurrently, since each mostly waits for Spark."""
        selected_tests = (
            item for item in request.session.items if "checks" in item.fixturenames
        )
        cases = [
            itemgetter("name", "tables")(item.callspec.params)
            for item in selected_tests
        ]
        pool = ThreadPoolExecutor(6)
        yield {
            (name, tables): pool.submit(
                check, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in cases
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("name", QUERIES)
    @pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
    def test_runs_and_matches_reference_sql_if_defined(self, checks, name, tables):
        rows = checks[name, tables].result()
        assert rows or tables != "odd_dir", "the odd rows should give every query work"

    @pytest.mark.parametrize("name", QUERIES)
    @pytest.mark.parametrize("tables", ["empty_dir", "blank_dir"])
    def test_handles_empty_and_blank_input(self, checks, name, tables):
        rows = checks[name, tables].result()
        assert all(
            row.asDict().get("scanners", 0) <= (tables == "blank_dir") for row in rows
        )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_code_paths(spark, odd_dir, as_if_huge, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["cluster_transitions", "encode_country", "watchlist_matches"]
)
def test_results_survive_loss_of_shuffle_output_and_cache(
    spark, odd_dir, as_if_huge, name
):
    result = QUERIES[name](spark, odd_dir)
    expected = result.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(result, expected)
