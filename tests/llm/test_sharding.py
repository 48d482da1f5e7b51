import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from scansift.llm.queries import balanced_shards, read_corpus_table
from scansift.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_passed_through,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def assert_shards_balanced_by_bytes(sharded_df, num_shards):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    ids = [-1 if row.doc_id is None else row.doc_id for row in rows]
    assert ids == sorted(ids)
    total_bytes = sum(row["size"] for row in rows)
    offset = 0
    next_slot = Counter()
    for row in rows:
        shard = (2 * offset + row["size"]) * num_shards // (2 * total_bytes)
        assert (row.shard, row.slot) == (shard, next_slot[shard])
        offset += row["size"]
        next_slot[shard] += 1


@pytest.mark.parametrize("shards", [1, 5, 400])
def test_shards_edge_case_rows_across_range_partitions(spark, as_if_huge, shards):
    rows = [
        (n * 37 % 200, generate_prose(n, n), "web") for n in range(200)
    ] + make_edge_case_rows()
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents(spark, rows)), shards
    )
    assert_shards_balanced_by_bytes(sharded_df, shards)
    expected = [(*row, len((row[1] or "").encode()) + 1) for row in rows]
    assert sort_rows(
        sharded_df.select("doc_id", "text", "source", "size")
    ) == sort_rows(expected)
    assert_passed_through(sharded_df, "size shard slot")


def test_distributes_duplicate_rows_across_tasks_and_shards(spark, as_if_huge):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr("1 doc_id", "'a' text")
    sharded_df = assign_shards(duplicates_df, 4)
    assert dict(sharded_df.groupBy("shard").count().collect()) == dict.fromkeys(
        range(4), 200
    )
    assert len(sharded_df.inputFiles()) > 4


def test_written_shards_contain_all_documents_in_slot_order(
    spark, as_if_huge, tmp_path
):
    rows = [(n, generate_prose(n, 20), "web") for n in range(100)]
    write_shards(assign_shards(make_documents(spark, rows), 3), f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sort_rows(written_df.select("doc_id", "text", "source")) == sort_rows(rows)
    for file in Path(tmp_path).glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 16).count() == 0


def test_query_balances_shards_and_preserves_text_on_sample_tables(spark, small_dir):
    sharded_df = balanced_shards(spark, small_dir)
    assert_shards_balanced_by_bytes(sharded_df, 16)
    docs = read_corpus_table(spark, small_dir).collect()
    checksums = {row.doc_id: zlib.crc32(row.text.encode()) for row in docs}
    assert dict(sharded_df.select("doc_id", "text_crc32").collect()) == checksums
