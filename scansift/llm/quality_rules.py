"""Quality rules using only built-in functions: count heuristics and similarity to trusted text.

Similarity is a log-likelihood ratio (as in Xie et al., 2023). Unigrams and bigrams are hashed into
buckets, trusted and raw text each give a multinomial over the buckets, and a document's score is
the mean over its n-grams of ``log(trusted probability / raw probability)``. Case and punctuation
are preserved because they help identify low-quality text. Filtering is deterministic: a document is
kept if its score meets a threshold set slightly below the scores of nearly all trusted texts.

Edge cases: null or empty text has counts of 0 and fails, and long text is never truncated.
Thresholds are inclusive. Duplicate rows are each counted and evaluated, and empty input gives empty
output. Other columns pass through, including nulls, unless an output column has the same name.
"""

import json
import math
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import unique_column_name, with_columns_no_pushdown
from scansift.llm.text import (
    WHITE_SPACE,
    hash_words,
    let,
    join_words,
    split_words,
    text_or_empty,
)

SYMBOLS = r"[#*$%&|<>]"
PHRASE_WORDS = 3
# Enough bits for any position in an array.
POSITION_BITS = 31
# Histogram bins per unit of score, used to compute quantiles.
SCORE_STEPS = 1000


@dataclass(frozen=True)
class Thresholds:
    """Inclusive thresholds that a document must meet to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.2
    """The default rejects only obvious junk. Scores vary by corpus: see :func:`fit_thresholds`."""


@dataclass(frozen=True)
class NgramRatios:
    """The natural log of the trusted-to-raw likelihood ratio for each n-gram hash bucket."""

    log_ratios: list[float]
    trusted_counts: list[int] | None = None
    """The per-bucket trusted counts used, along with ``smoothing``, to fit the ratios."""
    smoothing: float = 0.0

    def mean_over(self, ngram_hashes: Column) -> Column:
        """Return the mean log-likelihood ratio of the n-grams, or 0 if there are none."""

        def sum_log_ratios(ratio_table: Column) -> Column:
            def add_log_ratio(acc: Column, ngram: Column) -> Column:
                return acc + ratio_table[_bucket(ngram, len(self.log_ratios))]

            return F.aggregate(ngram_hashes, F.lit(0.0), add_log_ratio)

        return let(_table(self.log_ratios), sum_log_ratios) / F.greatest(
            F.size(ngram_hashes), F.lit(1)
        )

    def own_gain(self, ngram_hashes: Column) -> Column:
        """Return the leave-one-out correction: how much a trusted text raises its own score."""
        if self.trusted_counts is None:
            return F.lit(0.0)
        buckets = F.transform(
            ngram_hashes, lambda ngram: _bucket(ngram, len(self.log_ratios))
        )

        def compute_mean_gain(count_table: Column, sorted_buckets: Column) -> Column:
            def compute_gain(end: Column, start: Column) -> Column:
                own_count = end - start
                smoothed = count_table[sorted_buckets[start]] + self.smoothing
                return own_count * F.log(
                    smoothed / F.greatest(smoothed - own_count, F.lit(self.smoothing))
                )

            def is_run_boundary(index: Column) -> Column:
                return ~F.get(sorted_buckets, index - 1).eqNullSafe(
                    F.get(sorted_buckets, index)
                )

            def compute_run_gains(offsets: Column) -> Column:
                num_runs = F.size(offsets) - 1
                return F.zip_with(
                    F.slice(offsets, 2, num_runs),
                    F.slice(offsets, 1, num_runs),
                    compute_gain,
                )

            num_ngrams = F.size(sorted_buckets)
            gains = let(
                F.filter(F.sequence(F.lit(0), num_ngrams), is_run_boundary),
                compute_run_gains,
            )
            total_gain = F.aggregate(gains, F.lit(0.0), lambda acc, x: acc + x)
            return F.when(num_ngrams > 0, total_gain / num_ngrams).otherwise(0.0)

        counts = _table(self.trusted_counts)
        sorted_buckets = F.sort_array(buckets)
        return let(
            counts,
            lambda table: let(
                sorted_buckets, lambda ids: compute_mean_gain(table, ids)
            ),
        )


def fit_ngram_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    num_buckets: int = 2**15,
    smoothing: float = 5.0,
    text_col: str = "text",
) -> NgramRatios:
    """Fit ratios on all n-grams of both corpora. Only per-bucket counts are shuffled and collected.

    ``smoothing`` is added to a bucket's trusted count and to the count expected from the raw
    corpus, so sparse buckets get a ratio near 1. If either corpus has no words, all ratios are 1.
    """
    if num_buckets.bit_count() != 1:
        raise ValueError("The number of buckets must be a power of two.")

    def tokenize(corpus_df: DataFrame, is_trusted: bool) -> DataFrame:
        words = split_words(text_or_empty(text_col)).alias("words")
        return corpus_df.select(F.lit(is_trusted).alias("is_trusted"), words)

    # posexplode_outer stops the optimizer from repeating the split to filter out empty arrays.
    tokens_df = tokenize(trusted_df, True).union(tokenize(raw_df, False))
    tokens_df = tokens_df.select("*", F.posexplode_outer("words").alias("at", "word"))
    word = F.col("word")
    next_word = F.get("words", F.col("at") + 1)
    unigram = F.when(word.isNotNull(), F.xxhash64(word))
    bigram = F.when(
        next_word.isNotNull(), F.xxhash64(F.xxhash64(word), F.xxhash64(next_word))
    )
    ngrams = F.explode(
        F.array(_bucket(unigram, num_buckets), _bucket(bigram, num_buckets))
    ).alias("bucket")
    counts_df = (
        tokens_df.select("is_trusted", ngrams).groupBy("is_trusted", "bucket").count()
    )

    trusted_counts = [0] * num_buckets
    raw_counts = [0] * num_buckets
    for is_trusted, bucket, count in counts_df.dropna().collect():
        (trusted_counts if is_trusted else raw_counts)[bucket] = count
    if not any(trusted_counts) or not any(raw_counts):
        return NgramRatios([0.0] * num_buckets)
    scale = sum(trusted_counts) / sum(raw_counts)
    return NgramRatios(
        [
            round(
                math.log((trusted_count + smoothing) / (raw_count * scale + smoothing)),
                4,
            )
            for trusted_count, raw_count in zip(trusted_counts, raw_counts, strict=True)
        ],
        trusted_counts,
        smoothing,
    )


def fit_thresholds(
    trusted_df: DataFrame,
    ratios: NgramRatios,
    base: Thresholds = Thresholds(),
    quantile: float = 0.01,
    margin: float = 0.05,
    text_col: str = "text",
) -> Thresholds:
    """Return ``base`` with ``min_log_ratio`` set ``margin`` below a ``quantile`` of trusted scores.

    Uses all distinct trusted texts that pass the base rules; if there are none, ``base`` is
    returned unchanged. Each text is scored leave-one-out, as the threshold would otherwise be too
    high for good texts outside the trusted set. Only one count per score bin is collected.
    """
    if not 0 <= quantile <= 1:
        raise ValueError("The quantile is a share, from 0 to 1.")
    scored_df = apply_quality_rules(
        trusted_df.select(text_or_empty(text_col).alias("text")), ratios, base
    )
    unigrams = hash_words(split_words(F.col("text")))
    ngrams = let(
        unigrams,
        lambda hashes: F.concat(hashes, _extend_ngram_hashes(hashes, hashes, 1)),
    )
    bin_expr = F.floor(
        (F.col("log_ratio") - ratios.own_gain(ngrams)) * SCORE_STEPS
    ).alias("step")
    distinct_df = (
        scored_df.filter(~F.col("base_failed"))
        .select(F.xxhash64("text"), bin_expr)
        .distinct()
    )
    histogram = sorted(distinct_df.groupBy("step").count().collect())
    remaining = quantile * sum(count for _, count in histogram)
    for score_bin, count in histogram:
        remaining -= count
        if remaining <= 0:
            return replace(base, min_log_ratio=score_bin / SCORE_STEPS - margin)
    return base


def apply_quality_rules(
    docs: DataFrame,
    ratios: NgramRatios,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, in one pass without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words inside any trigram that occurs more than once in the text;
    - ``base_failed``: too few words (including none) or too many repeated words;
    - ``log_ratio``, and ``kept``: passes the base rules and meets ``min_log_ratio``.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("words", "singles", "pairs", "triples")
    ]
    text, (words, unigrams, bigrams, trigrams) = text_or_empty(text_col), map(
        F.col, temp_cols
    )
    packed = F.transform(
        _extend_ngram_hashes(bigrams, unigrams, 2), _pack_hash_position
    )
    temp_exprs = (
        split_words(text),
        hash_words(words),
        _extend_ngram_hashes(unigrams, unigrams, 1),
        F.sort_array(packed),
    )
    for name, expr in zip(temp_cols, temp_exprs, strict=True):
        docs = docs.withColumn(name, expr)

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(
            words, _duplicate_hash_positions(trigrams)
        ),
    }
    metrics = {column: count.cast("long") for column, count in counts.items()}
    metrics["log_ratio"] = ratios.mean_over(F.concat(unigrams, bigrams))
    base_failed = (F.col("n_words") < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * F.col("n_words")
    )
    passes_rules = ~base_failed & (F.col("log_ratio") >= thresholds.min_log_ratio)
    return (
        with_columns_no_pushdown(docs, metrics)
        .withColumns({"base_failed": base_failed, "kept": passes_rules})
        .drop(*temp_cols)
    )


def _table(values: list[float]) -> Column:
    # Use a single literal, which the optimizer constant-folds into an array with O(1) lookups.
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _bucket(ngram_hash: Column, num_buckets: int) -> Column:
    return ngram_hash.bitwiseAND(num_buckets - 1)


def _extend_ngram_hashes(ngrams: Column, unigrams: Column, n: int) -> Column:
    """Compute a text's (n + 1)-gram hashes from its n-gram and unigram hashes."""
    count = F.greatest(F.size(ngrams) - 1, F.lit(0))
    prefixes = F.slice(ngrams, 1, count)
    suffixes = F.slice(unigrams, n + 1, count)
    return F.zip_with(
        prefixes, suffixes, lambda prefix, suffix: F.xxhash64(prefix, suffix)
    )


def _pack_hash_position(ngram_hash: Column, at: Column) -> Column:
    """Pack a truncated hash above the position bits, so a numeric sort groups equal n-grams."""
    return F.shiftleft(ngram_hash, POSITION_BITS).bitwiseOR(at)


def _duplicate_hash_positions(packed: Column) -> Column:
    """Return the positions of duplicate hashes, given sorted :func:`_pack_hash_position` values."""

    def has_same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), POSITION_BITS) == 0

    return _adjacent_duplicate_positions(
        packed,
        has_same_hash,
        lambda item: item.bitwiseAND(2**POSITION_BITS - 1).cast("int"),
    )


def _count_repeated_words(words: Column, candidate_positions: Column) -> Column:
    """Count words in repeated phrases, comparing candidates as text to rule out hash collisions."""

    def get_phrase(at: Column) -> Column:
        text = join_words(*(words[at + i] for i in range(PHRASE_WORDS)))
        return F.struct(text.alias("text"), at.alias("at"))

    def find_duplicates(sorted_phrases: Column) -> Column:
        return _adjacent_duplicate_positions(
            sorted_phrases,
            lambda left, right: left.text == right.text,
            lambda item: item.at,
        )

    starts = let(
        F.sort_array(F.transform(candidate_positions, get_phrase)), find_duplicates
    )
    word_positions = F.transform(
        starts, lambda at: F.array(*(at + i for i in range(PHRASE_WORDS)))
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def _adjacent_duplicate_positions(
    sorted_items: Column,
    is_equal: Callable[[Column, Column], Column],
    get_position: Callable[[Column], Column],
) -> Column:
    """Return the positions of items that equal an adjacent item in a sorted array."""

    def get_matching_positions(left: Column, right: Column) -> Column:
        return F.when(
            is_equal(left, right), F.array(get_position(left), get_position(right))
        )

    pairs = F.zip_with(
        sorted_items,
        F.slice(sorted_items, 2, F.size(sorted_items)),
        get_matching_positions,
    )
    return F.array_distinct(F.flatten(F.array_compact(pairs)))
