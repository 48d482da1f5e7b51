"""Predefined corpus queries that run each operator on its full table with production parameters.

``sf_dir`` contains ``documents`` (doc_id, text, source and more), ``labels`` (doc_id, quality,
toxic; for a subset of documents), ``benchmark`` (item_id, text) and ``pages`` (page_id, url), each
stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.llm.decontamination import find_overlap
from scansift.llm.lattice import PieceModel, read_piece_scores
from scansift.llm.licenses import scan_licenses
from scansift.llm.lm_scoring import score_documents
from scansift.llm.mixing import cyclic_weights, plan_mix
from scansift.llm.quality_classifier import QualityModel, fit_quality
from scansift.llm.quality_rules import (
    apply_quality_rules,
    fit_ngram_ratios,
    fit_thresholds,
)
from scansift.llm.sharding import assign_shards
from scansift.llm.simhash import near_duplicate_groups
from scansift.llm.text import text_or_empty
from scansift.llm.toxicity import fit_toxicity
from scansift.llm.url_filter import (
    ALLOW,
    BLOCK,
    apply_url_rules,
    site_rule,
    default_block_rules,
)
from scansift.operators.joins import join_lookup
from scansift.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
SITE_RULES = (
    site_rule(BLOCK, "net", "/"),
    site_rule(ALLOW, "example.net", "/en/"),
    site_rule(BLOCK, "example.com", "/de/"),
    site_rule(ALLOW, "org", "/fr/"),
)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, name))


def in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, holding out the labels in one of five folds."""
    return fit_quality(docs, labels.filter(~in_fold(0, of=5)))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels in one of three folds.

    The training labels supply positive examples and the toxic class prior, but no negative
    examples. Duplicate texts count once in both.
    """
    docs = read_corpus_table(spark, sf_dir)
    held_out = in_fold(1, of=3)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    model = fit_toxicity(
        _filter_labelled_docs(docs, labels.filter("toxic = 1")),
        docs,
        _toxic_share(docs, labels),
    )
    return _predictions(model.score(docs), held_out, TOXICITY_THRESHOLD)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, their strictest terms, and the matching sentence ids."""
    return scan_licenses(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        F.size("licenses").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        "terms",
        F.array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page by its longest matching site ``rule``, else by a blocklist ``pattern``."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    verdicts_df = apply_url_rules(pages, [*SITE_RULES, *default_block_rules()])
    matched_rule = F.col("rule")
    is_site_rule = matched_rule.isin([rule.name for rule in SITE_RULES])
    return verdicts_df.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, matched_rule).alias("rule"),
        "verdict",
        F.when(~is_site_rule, matched_rule).alias("pattern"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of good quality."""
    docs = read_corpus_table(spark, sf_dir)
    model = quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _predictions(model.score(docs), in_fold(0, of=5), QUALITY_THRESHOLD)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, sf_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return find_overlap(read_corpus_table(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using those labelled good as the trusted corpus."""
    docs = read_corpus_table(spark, sf_dir)
    trusted_df = _filter_labelled_docs(
        docs, read_corpus_table(spark, sf_dir, "labels").filter("quality = 1")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    ratios = fit_ngram_ratios(trusted_df, docs)
    verdicts_df = apply_quality_rules(docs, ratios, fit_thresholds(trusted_df, ratios))
    return verdicts_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def language_model_scores(
    spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's log10 probability, holding out one of ten folds from training.

    ``vocabulary_path`` is a SentencePiece model file. It defaults to one in ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    piece_model = PieceModel.of(read_piece_scores(path))
    held_out = in_fold(0, of=10)
    scored_df = score_documents(
        read_corpus_table(spark, sf_dir), piece_model, ~held_out
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a mix the same size as the corpus."""
    docs = read_corpus_table(spark, sf_dir)
    plan_df = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, with a checksum of its text.

    Changing the shard count requires a full reshard, so ``grown_shard`` is null.
    """
    return assign_shards(read_corpus_table(spark, sf_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _filter_labelled_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` appears in ``labels``."""
    return join_lookup(docs, labels.select("doc_id"), ["doc_id"], "left_semi")


def _toxic_share(docs: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of distinct labelled texts with a toxic label, or 0 if there are none."""
    hashes_df = docs.select("doc_id", F.xxhash64(text_or_empty("text")).alias("hash"))
    labelled_df = join_lookup(hashes_df, labels.select("doc_id", "toxic"), ["doc_id"])
    distinct_df = labelled_df.groupBy("hash").agg(F.max("toxic").alias("toxic"))
    return distinct_df.agg(F.avg("toxic")).first()[0] or 0.0


def _predictions(scored_df: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
