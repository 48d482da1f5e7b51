"""Tests for the distributed join, ranking and connected components primitives."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from scansift import scratch
from scansift.frames import create_local_df
from scansift.operators import components
from scansift.operators.joins import Lookup
from scansift.operators.ranking import with_rank
from scansift.session import default_settings
from tests.helpers import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 0 in half of its rows, and a lookup table of even keys only."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") > 1, F.floor(F.col("id") / 2)
    )
    df = spark.range(0, 2000, numPartitions=32).select(key.alias("key"))
    return df, spark.range(0, 1000, 2).select(
        F.col("id").alias("key"), F.lit("x").alias("tag")
    )


def test_small_lookup_uses_broadcast_join(skewed):
    df, lookup_df = skewed
    assert "BroadcastHashJoin" in get_physical_plan(
        Lookup.of(lookup_df).join(df, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_standard_join(skewed, as_if_huge, how):
    df, lookup_df = skewed
    joined_df = Lookup.of(lookup_df).join(df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how).collect())


def test_large_lookup_distributes_hot_key_across_partitions(skewed, as_if_huge):
    df, lookup_df = skewed
    rows = (
        Lookup.of(lookup_df)
        .join(df, ["key"])
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert len({partition_id for key, partition_id in rows if key == 0}) >= 4


def test_precomputed_counts_distribute_hot_key_in_single_pass(
    spark, skewed, as_if_huge
):
    df, lookup_df = skewed
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = df.mapInArrow(count_rows, df.schema)
    counts_df = df.groupBy("key").count()
    joined_df = Lookup.of(lookup_df).join(instrumented_df, ["key"], "left", counts_df)
    rows = joined_df.select("key", "tag", F.spark_partition_id()).collect()
    assert rows_read.value == 2000
    assert len({partition_id for key, _, partition_id in rows if key == 0}) >= 4
    assert_same_rows(
        [row[:2] for row in rows], df.join(lookup_df, "key", "left").collect()
    )


@pytest.mark.parametrize("counts", [[], [(2, 10**6), (None, 10**6), (0, None)]])
def test_inaccurate_counts_do_not_affect_join_result(spark, skewed, as_if_huge, counts):
    df, lookup_df = skewed
    inaccurate_counts_df = create_local_df(spark, counts, "key bigint, count bigint")
    joined_df = Lookup.of(lookup_df).join(df, ["key"], "left", inaccurate_counts_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left").collect())


def test_ranks_are_consecutive_across_partitions(spark, as_if_huge):
    df = spark.range(0, 1000, numPartitions=7).withColumn("score", F.col("id") % 3)
    ranked_df = with_rank(df, [F.desc("score"), "id"])
    sorted_ids = sorted(range(1000), key=lambda i: (-(i % 3), i))
    assert_same_rows(
        ranked_df, [(i, i % 3, rank) for rank, i in enumerate(sorted_ids, 1)]
    )
    assert ranked_df.select(F.spark_partition_id()).distinct().count() > 1


def reference_components(edges) -> list[tuple]:
    component_by_node = {}
    for edge in edges:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    return [(node, min(component)) for node, component in component_by_node.items()]


def make_edge_case_graph() -> list[tuple[int, int]]:
    rng = random.Random(3)
    chain = [(node, node + 1) for node in range(600)]
    star = [(1000, node) for node in range(1001, 1200)]
    sparse = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    edges = chain + star + sparse + [(5000, 5000), (0, 1), (1, 0)]
    return rng.sample(edges, len(edges))


def test_connected_components_with_string_node_ids(spark):
    edges = [(str(src), str(dst)) for src, dst in make_edge_case_graph()]
    actual = components.connected_components(
        create_local_df(spark, edges, "a string, b string")
    )
    assert_same_rows(actual, reference_components(edges))


def test_connected_components_with_small_batches(spark):
    edges = make_edge_case_graph()
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    with default_settings(spark, small_batch_conf), patch.object(
        components, "BATCHES_PER_RUN", 1
    ):
        actual = components.connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        )
        assert_same_rows(actual, reference_components(edges))


def test_intermediate_results_are_checkpointed_to_shared_storage(spark):
    materialized_df = scratch.materialize(spark.range(5))
    assert scratch.materialize(materialized_df) is materialized_df
    assert b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
    assert spark.conf.get(scratch.CHECKPOINT_SETTING, "") in scratch.new_scratch_path(
        spark, "x"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(spark, master):
    sc = spark.sparkContext
    with (
        patch.object(sc, "master", master),
        patch.object(sc, "getCheckpointDir", return_value=None),
        patch.object(scratch, "CHECKPOINT_SETTING", "spark.scansift.neverSet"),
        pytest.raises(RuntimeError, match="every executor"),
    ):
        scratch.get_shared_folder(spark)
