from collections import Counter

import pytest

import corpus_pipeline
from scansift.frames import create_local_df
from scansift.scratch import materialize_as_parquet
from tests.llm.corpus import (
    assert_passed_through,
    make_documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

QUESTION = generate_prose(5000, 30)
ROWS = [
    *((n, generate_prose(100 + n, 60 + n), "aabc"[n % 4]) for n in range(160)),
    *((n, generate_low_quality_text(n, n - 100), "a") for n in range(200, 260)),
    (300, generate_prose(100, 60).replace(" ", "  "), "b"),
    (301, generate_prose(101, 61), "c"),
    (400, f"{generate_prose(400, 90)} {QUESTION}", "a"),
]
CLEAN_DOC_IDS = set(range(160))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 200)) for n, *_ in ROWS if n % 3 and n < 300]
    dfs = {
        "documents": make_documents(spark, ROWS),
        "labels": create_local_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in dfs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tables):
    docs = with_conflicting_columns(make_documents(spark, ROWS))
    columns, id_counts = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_as_parquet(stage(spark, docs, tables))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    assert id_counts[:3] == [
        Counter(CLEAN_DOC_IDS | extra_ids)
        for extra_ids in ({300, 301, 400}, {400}, set())
    ]
    assert set(id_counts[3]) < CLEAN_DOC_IDS and 1 < max(id_counts[3].values()) <= 3
    assert id_counts[4] == id_counts[3]
    assert_passed_through(docs, "size shard slot")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    null_text_df = stage(
        spark, make_documents(spark, make_edge_case_rows()), tables
    ).filter("text is null")
    expected = {
        "quality_classifier": [0],
        "simhash_near_dedup": [1],
        "source_mixing": range(7),
    }
    assert null_text_df.count() in expected.get(name, [2])
    assert stage(spark, make_documents(spark, []), tables).count() == 0


def test_cli_writes_sixteen_shards(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    corpus_pipeline.main([tables, f"{tmp_path}/shards"])
    rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert {row.shard for row in rows} == set(range(16))
    assert {row[:3] for row in rows} < {row for row in ROWS if row[0] in CLEAN_DOC_IDS}
