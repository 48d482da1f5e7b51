"""Language-model scoring: each document's probability summed over all subword segmentations.

Pieces never cross word boundaries, so a document's lattice is a chain of word lattices and its log
probability is a sum over its tokens. Each distinct token in the corpus is therefore scored once.
The most frequent tokens are broadcast and aggregated map-side. Only rare tokens are shuffled, so
the join has no hot keys.

Tokens are the words of a text, with A to Z lower-cased, followed by an end-of-text token.

Edge cases: null or empty text has only the end-of-text token, and long texts and words are never
truncated. No single segmentation is selected, so there are no ties to break. Duplicate rows each
count in training and each get an output row. Empty input produces empty output. Other columns are
ignored, regardless of their names or nulls.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.llm.batches import (
    to_list_array,
    encode,
    iter_batch_slices,
    iter_text_slices,
)
from scansift.llm.lattice import TEXT_END, WORD_START, Lattice, PieceModel
from scansift.llm.text import text_or_empty
from scansift.scratch import materialize_as_parquet

# Longer tokens use their SHA-256 digest as the join key, which bounds the size of a broadcast row.
MAX_KEY_LENGTH = 63
# Bytes of text tokenised per batch. Larger batches mean fewer repeated token counts and lookups.
TOKENISED_BYTES = 6 * 2**20

# Composite document key: the id and a hash of the text.
DOCUMENT_KEY = ("id", "version")
VALUE_COLUMNS = ("n_known", "base_score", "score")


@dataclass(frozen=True)
class ScoringSettings:
    """Settings for training the language models and scoring documents."""

    em_steps: int = 1
    """Expectation-maximisation steps for fitting piece probabilities; 0 keeps the initial ones."""
    prior_uses: float = 1000.0
    """Weight of the initial probabilities as a prior, expressed as a total pseudocount."""
    smoothing: float = 0.1
    """Additive smoothing constant for the baseline word model."""
    broadcast_tokens: int = 2**17
    """Maximum tokens to broadcast. Shifts work between the two joins without affecting results."""


def score_documents(
    docs: DataFrame,
    initial_model: PieceModel,
    is_training: Column,
    settings: ScoringSettings = ScoringSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the documents where ``is_training`` is true, then score all documents.

    Returns only the id and:

    - ``score``: the log10 probability of the text under the subword model;
    - ``base_score``: the log10 probability under a smoothed whole-token baseline model;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``.

    Text without words has only the end-of-text token. Without training documents, the piece
    probabilities are unchanged and the baseline has a single outcome, so it scores 0. Ids may be
    null.
    """
    counts = materialize_as_parquet(
        _count_tokens(docs, text_or_empty(text_col), is_training)
    )
    train_counts = counts.filter("trained > 0")
    total, vocab_size = train_counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")
    ).first()
    model = initial_model
    for _ in range(settings.em_steps):
        model = initial_model.reweighted(
            _expected_piece_counts(model, train_counts), settings.prior_uses
        )

    alpha = settings.smoothing
    smoothed_prob = (F.col("trained") + alpha) / (total + alpha * (vocab_size + 1))
    vocabulary = materialize_as_parquet(
        counts.select(
            _key(F.col("token")),
            "occurrences",
            (F.col("trained") > 0).cast("long").alias("n_known"),
            F.log10(smoothed_prob).alias("base_score"),
            _log10_likelihood(model, _to_sentencepiece_form(F.col("token"))).alias(
                "score"
            ),
        )
    )
    texts = docs.select(id_col, F.xxhash64(text_col), text_or_empty(text_col)).toDF(
        *DOCUMENT_KEY, "text"
    )
    sums = _sum_over_tokens(texts, vocabulary, settings.broadcast_tokens)
    # Duplicate rows were aggregated together. Each has one end-of-text token, so "ends" counts them.
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), "ends"))).select(
        F.col("id").alias(id_col),
        F.expr("n_tokens div ends").alias("n_tokens"),
        F.expr("n_known div ends").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("ends")).alias("base_score"),
        (F.col("score") / F.col("ends")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each token's row index and dictionary code, along with the token dictionary."""
    rows, codes, words = encode(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    tokens = pa.concat_arrays([words.cast(pa.string()), pa.array([TEXT_END])])
    return (
        np.r_[rows, np.arange(len(texts))],
        np.r_[codes, np.full(len(texts), len(words))],
        tokens,
    )


def _count_tokens(docs: DataFrame, text: Column, is_training: Column) -> DataFrame:
    """Count each ``token`` overall (``occurrences``) and in training documents (``trained``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "text", TOKENISED_BYTES):
            rows, codes, tokens = _tokenize(batch["text"])
            train_mask = batch["training"].to_numpy(zero_copy_only=False)[rows]
            train_counts = np.bincount(codes[train_mask], minlength=len(tokens))
            yield pa.record_batch(
                {"token": tokens, "all": np.bincount(codes), "some": train_counts}
            )

    return (
        docs.select(text.alias("text"), is_training.eqNullSafe(True).alias("training"))
        .mapInArrow(count_partition, "token string, all long, some long")
        .groupBy("token")
        .agg(F.sum("all").alias("occurrences"), F.sum("some").alias("trained"))
    )


def _sum_over_tokens(
    texts: DataFrame, vocabulary: DataFrame, broadcast_tokens: int
) -> DataFrame:
    """Return ``n_tokens``, ``ends`` and the sum of each of ``VALUE_COLUMNS`` per document."""
    # The threshold bounds the number of candidates, however many partitions the vocabulary has.
    threshold = vocabulary.agg(F.sum("occurrences")).scalar() / max(
        100 * broadcast_tokens, 1
    )
    candidates = vocabulary.filter(F.col("occurrences") >= threshold)
    frequent_tokens = candidates.orderBy(F.desc("occurrences"), "key").limit(
        broadcast_tokens
    )
    partial_sums = materialize_as_parquet(
        _sum_frequent_tokens(
            texts, frequent_tokens.select("key", *VALUE_COLUMNS).toArrow()
        )
    )
    rare_tokens = (
        partial_sums.select(*DOCUMENT_KEY, F.explode("rare").alias("key"))
        .join(vocabulary, "key")
        .select(*DOCUMENT_KEY, *VALUE_COLUMNS)
    )
    return (
        partial_sums.drop("rare")
        .unionByName(rare_tokens, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_tokens", "ends", *VALUE_COLUMNS))
        )
    )


def _sum_frequent_tokens(texts: DataFrame, frequent_tokens: pa.Table) -> DataFrame:
    """Sum the values of each row's frequent tokens and list the remaining keys in ``rare``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a zero sentinel so that rare tokens (index -1) add nothing to the sums.
        values = {
            name: np.r_[frequent_tokens[name].to_numpy(), 0] for name in VALUE_COLUMNS
        }
        for batch in iter_batch_slices(batches, "text", TOKENISED_BYTES):
            rows, codes, tokens = _tokenize(batch["text"])
            keys = _keys(tokens)
            lookup_idx = (
                pc.index_in(keys, frequent_tokens["key"])
                .fill_null(-1)
                .to_numpy()[codes]
            )
            rare_idx = np.flatnonzero(lookup_idx < 0)
            rare_idx = rare_idx[np.argsort(rows[rare_idx], kind="stable")]
            columns = {name: batch[name] for name in DOCUMENT_KEY} | {
                "n_tokens": np.bincount(rows),
                "ends": np.ones(len(batch), np.int64),
                "rare": to_list_array(
                    rows[rare_idx], keys.take(codes[rare_idx]), len(batch)
                ),
            }
            for name, value in values.items():
                columns[name] = np.bincount(rows, value[lookup_idx]).astype(value.dtype)
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sum_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, version long, n_tokens long, ends long, "
        "rare array<string>, n_known long, base_score double, score double",
    )


def _key(token: Column) -> Column:
    is_long = F.octet_length(token) > MAX_KEY_LENGTH
    return F.when(is_long, F.sha2(token, 256)).otherwise(token).alias("key")


def _keys(tokens: pa.Array) -> pa.Array:
    """Compute the same join keys as :func:`_key` for an Arrow array inside a task."""
    is_long = pc.greater(pc.binary_length(tokens), MAX_KEY_LENGTH)
    digests = [
        sha256(token.encode()).hexdigest()
        for token in tokens.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(tokens, is_long, pa.array(digests, pa.string()))


def _to_sentencepiece_form(token: Column) -> Column:
    """Prefix a token with the word-start marker, unless it is the end-of-text token."""
    return F.when(token == TEXT_END, token).otherwise(
        F.concat(F.lit(WORD_START), token)
    )


def _log10_likelihood(model: PieceModel, formatted_token: Column) -> Column:
    @F.arrow_udf("double")
    def lattice_likelihood(strings: pa.Array) -> pa.Array:
        log_probs = [
            Lattice(model, batch).log_likelihoods()
            for batch in iter_text_slices(strings)
        ]
        return pa.array(np.concatenate(log_probs) / math.log(10))

    return lattice_likelihood(formatted_token)


def _expected_piece_counts(model: PieceModel, train_counts: DataFrame) -> np.ndarray:
    """Return the expected count of each piece across all training tokens (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.pieces))
        for batch in iter_batch_slices(batches, "spelling"):
            counts += Lattice(model, batch["spelling"]).expected_uses(
                batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    formatted_df = train_counts.select(
        _to_sentencepiece_form(F.col("token")).alias("spelling"), "trained"
    )
    partial_counts = formatted_df.mapInArrow(count_partition, "piece long, uses double")
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )
