"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's full output.
``sf_dir`` is the table directory described in :mod:`scansift.llm.queries`. Stages pass through all
columns regardless of their names or null values, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from scansift.llm.decontamination import drop_contaminated
from scansift.llm.mixing import cyclic_weights, mix_sources
from scansift.llm.queries import (
    QUALITY_THRESHOLD,
    SHARDS,
    SOURCE_WEIGHTS,
    quality_model,
    read_corpus_table,
)
from scansift.llm.sharding import assign_shards, write_shards
from scansift.llm.simhash import drop_near_duplicates
from scansift.scratch import materialize_as_parquet
from scansift.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words.

    Duplicate rows are kept or dropped together. Without labels, every document with words is kept.
    """
    model = quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.filter(model.probability() >= QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash group to the row with the lowest id, dropping its exact copies too.

    Documents with null text or no words form a single group.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, including all their duplicates.

    Documents with null text or no words are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times, preserving its id, to match the target source weights.

    The null source sorts last, null text counts as zero words, and duplicates are sampled together.
    """
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign documents to shards, adding or replacing ``size``, ``shard`` and ``slot``.

    Each duplicate row gets its own slot, null ids sort first, and null text has size 1.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(run(build_session("corpus-pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
