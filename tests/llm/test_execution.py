"""Tests for the physical plans, executor dependencies and fault tolerance of corpus queries."""

import re
import subprocess
import sys
from unittest.mock import patch

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from scansift.llm import queries
from scansift.llm.lattice import Lattice
from scansift.llm.statistics import text_statistics
from tests.llm.corpus import sort_rows, plan_of


@pytest.mark.parametrize("query", [queries.source_mix, queries.balanced_shards])
def test_sampling_and_row_numbering_survive_executor_loss(
    spark, small_dir, as_if_huge, query
):
    result = query(spark, small_dir)
    expected = sort_rows(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sort_rows(result) == expected


def collect_step_plans(spark, data_dir, query) -> list[str]:
    """Return the physical plans of a query's result and all its materialized intermediates."""
    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    with (
        patch.object(
            df_cls, "checkpoint", autospec=True, side_effect=df_cls.checkpoint
        ) as checkpoint_spy,
        patch.object(
            writer_cls, "parquet", autospec=True, side_effect=writer_cls.parquet
        ) as parquet_spy,
    ):
        steps = [query(spark, data_dir)]
    steps += [call.args[0] for call in checkpoint_spy.call_args_list]
    steps += [call.args[0]._df for call in parquet_spy.call_args_list]
    return list(map(plan_of, steps))


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.balanced_shards])
def test_plans_have_no_python_udfs_or_cartesian_joins(spark, small_dir, query):
    plans = "".join(collect_step_plans(spark, small_dir, query))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_simhash_groups_uses_at_most_one_python_worker_per_task(spark, small_dir):
    for plan in collect_step_plans(spark, small_dir, queries.simhash_groups):
        assert plan.partition("== Initial Plan ==")[0].count("MapInArrow") <= 1


def test_task_code_unpickles_without_package_installed(tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    payload = cloudpickle.dumps([Lattice, text_statistics])
    subprocess.run(command, input=payload, cwd=tmp_path, check=True, timeout=120)
