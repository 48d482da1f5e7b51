"""Toxicity scoring trained on confirmed toxic texts and unlabelled texts.

Moderators label abusive texts, but the rest are never verified as clean. Non-negative
positive-unlabelled (PU) learning (Kiryo, Niu, du Plessis and Sugiyama, 2017) needs no negative
examples. Given the fraction of toxic texts, ``prior``, it estimates the loss on clean texts as the
loss on unlabelled texts minus the contribution of the toxic texts among them::

    risk = prior * loss(toxic as 1) + max(0, loss(unlabelled as 0) - prior * loss(toxic as 0))

The unlabelled texts are hash-partitioned into bags, a linear classifier is trained on each bag, and
the classifiers are averaged. Every unlabelled text is used, but a task trains on one bag at a time.

Edge cases: null or empty texts have no terms, and long texts are never truncated. Duplicate texts
count once in training, regardless of id, but each is scored. Empty input produces empty output.
Other columns pass through, except that an existing ``score`` column is overwritten.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.llm.batches import (
    to_list_array,
    replace_punctuation,
    distinct_pairs,
    encode,
    flatten,
    iter_batch_slices,
    iter_text_slices,
)
from scansift.llm.text import text_or_empty
from scansift.operators.joins import Lookup
from scansift.scratch import materialize

# Word prefixes of these lengths are also terms, so the model generalizes across inflected forms.
STEM_LETTERS = (3, 5)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters."""

    max_examples: int = 10_000
    """Maximum distinct positive examples, which every bag needs. Larger sets are hash-sampled."""
    min_evidence: float = 6.63
    """Minimum G statistic for a term to be selected. The default corresponds to p = 0.01."""
    bag_size: int = 20_000
    steps: int = 200
    learning_rate: float = 0.2
    sparsity: float = 3e-5
    """L1 regularization strength, which favours a few common terms over many rare ones."""


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log-odds are ``bias`` plus the weights of the terms present in a text."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` between 0 and 1. Texts without words get the model's minimum score."""
        terms = pa.array(self.terms, pa.string())
        weights = self.weights
        bias = self.bias

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            rows, term_indices = flatten(_encode_terms(texts, terms))
            margins = (
                np.bincount(rows, weights[term_indices.to_numpy()], len(texts)) + bias
            )
            return pa.array(_sigmoid(margins))

        return docs.withColumn("score", score_toxicity(text_or_empty(text_col)))


def fit_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    text_col: str = "text",
) -> ToxicityModel:
    """Train a model on confirmed ``toxic`` documents and ``unlabelled`` documents.

    ``prior`` is the fraction of distinct unlabelled texts that are toxic. Terms are selected from
    the positive examples, so model size scales with their vocabulary, not with the corpus. If
    either input is empty or no term is discriminative, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share, from 0 to 1.")
    columns = F.xxhash64(text_or_empty(text_col)).alias("draw"), text_or_empty(
        text_col
    ).alias("text")
    toxic = toxic.select(*columns)
    unlabelled = unlabelled.select(*columns)
    examples = materialize(_sample_texts(toxic, settings.max_examples))
    hash_counts = materialize(unlabelled.groupBy("draw").count())
    corpus_size = hash_counts.count()
    terms = _select_toxic_terms(
        examples,
        _with_dedup_weights(unlabelled, hash_counts),
        corpus_size,
        prior,
        settings,
    )
    if not terms or prior in (0, 1):
        return ToxicityModel([], np.zeros(0), _log_odds(prior))

    indices = _term_indices(F.col("text"), terms).alias("slots")
    positives = (
        examples.select("draw", indices)
        .toArrow()
        .sort_by("draw")["slots"]
        .combine_chunks()
    )
    n_terms = len(terms)

    def fit_bag(bag: pa.Table) -> pa.Table:
        bag = bag.sort_by("order")
        counts = bag["count"].to_numpy()
        coefs = train_bag(
            positives, bag["slots"].combine_chunks(), counts, n_terms, prior, settings
        )
        text_counts = np.full(n_terms + 1, counts.sum())
        return pa.table(
            {"slot": np.arange(n_terms + 1), "weight": coefs, "texts": text_counts}
        )

    n_bags = math.ceil(corpus_size / settings.bag_size)
    features = unlabelled.select(
        F.pmod("draw", F.lit(n_bags)).alias("bag"), "draw", indices
    )
    mean_weights = (
        features.groupBy("bag", "slots")
        .agg(F.count_distinct("draw").alias("count"))
        .withColumn("order", F.xxhash64("slots"))
        .groupBy("bag")
        .applyInArrow(fit_bag, "slot long, weight double, texts long")
        .groupBy("slot")
        .agg((F.sum(F.col("weight") * F.col("texts")) / F.sum("texts")).alias("weight"))
    )
    weights = mean_weights.toArrow().sort_by("slot")["weight"].to_numpy()
    return ToxicityModel(terms, weights[:-1], float(weights[-1]))


def compute_risk_gradient(
    margins: np.ndarray, toxic_weights: np.ndarray, unlabelled_weights: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the non-negative logistic PU risk with respect to each margin.

    ``toxic_weights`` sums to the prior over the positive rows, and ``unlabelled_weights`` sums to 1
    over the rest. A negative estimated loss on clean texts indicates overfitting, in which case the
    returned gradient pushes that estimate back up instead.
    """
    clean_weights = unlabelled_weights - toxic_weights
    probabilities = _sigmoid(margins)
    if (clean_weights * np.logaddexp(0, margins)).sum() < 0:
        return -clean_weights * probabilities
    return clean_weights * probabilities + toxic_weights * (probabilities - 1)


def train_bag(
    toxic: pa.Array,
    unlabelled: pa.Array,
    counts: np.ndarray,
    n_terms: int,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Train with Adam on lists of term indices. Return ``n_terms`` coefficients, then the bias.

    Term coefficients are clipped at zero, so padding abuse with benign words cannot hide it.
    """
    rows, indices = flatten(pa.concat_arrays([toxic, unlabelled.cast(toxic.type)]))
    indices = indices.to_numpy().astype(np.int64)
    toxic_weights = np.r_[
        np.full(len(toxic), prior / len(toxic)), np.zeros(len(unlabelled))
    ]
    unlabelled_weights = np.r_[np.zeros(len(toxic)), counts / counts.sum()]

    coefs = np.r_[np.zeros(n_terms), _log_odds(prior)]
    first_moment = np.zeros_like(coefs)
    second_moment = np.zeros_like(coefs)
    for step in range(1, settings.steps + 1):
        margins = np.bincount(rows, coefs[indices], len(toxic_weights)) + coefs[-1]
        row_grads = compute_risk_gradient(margins, toxic_weights, unlabelled_weights)
        gradient = np.r_[
            np.bincount(indices, row_grads[rows], n_terms) + settings.sparsity,
            row_grads.sum(),
        ]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        coefs -= settings.learning_rate * first_moment / (1 - 0.9**step) / scale
        np.maximum(coefs[:-1], 0, out=coefs[:-1])
    return coefs


def _sample_texts(texts: DataFrame, limit: int) -> DataFrame:
    """Sample the distinct texts with the ``limit`` lowest hashes, sorting only the hashes."""
    sampled_hashes = texts.select("draw").distinct().orderBy("draw").limit(limit)
    return texts.join(F.broadcast(sampled_hashes), "draw", "left_semi").distinct()


def _with_dedup_weights(texts: DataFrame, hash_counts: DataFrame) -> DataFrame:
    """Weight each ``text`` by ``mass`` = 1 / count, so duplicates count once without a shuffle."""
    duplicates = Lookup.of(hash_counts.filter(F.col("count") > 1))
    with_counts = duplicates.join(texts, ["draw"], "left", counts=hash_counts)
    return with_counts.select("text", (1 / F.coalesce("count", F.lit(1))).alias("mass"))


def _select_toxic_terms(
    examples: DataFrame,
    corpus: DataFrame,
    corpus_size: int,
    prior: float,
    settings: ToxicitySettings,
) -> list[str]:
    """Return the sorted terms that pass the G-test and have an estimated P(toxic | term) >= 0.5."""
    example_count = examples.count()
    if not example_count or not corpus_size:
        return []
    example_share = example_count / (example_count + corpus_size)
    example_freq = F.col("inside")
    corpus_freq = F.col("outside")
    # A single example is not enough evidence. Filter the corpus terms before they are shuffled.
    partial_freqs = _partial_document_frequencies(
        examples.withColumn("mass", F.lit(1.0)), "inside"
    )
    example_terms = partial_freqs.groupBy("term").agg(
        _rounded_sum(example_freq).alias("inside")
    )
    candidates = Lookup.of(example_terms.filter(example_freq > 1))
    candidate_counts = candidates.table.toDF("term", "count")
    counts = (
        candidates.join(
            _partial_document_frequencies(corpus, "outside"),
            ["term"],
            counts=candidate_counts,
        )
        .unionByName(candidates.table.withColumn("outside", F.lit(0)))
        .groupBy("term")
        .agg(
            F.max(example_freq).alias("inside"),
            _rounded_sum(corpus_freq).alias("outside"),
        )
    )

    def g_term(observed: Column, expected_share: float) -> Column:
        expected = expected_share * (example_freq + corpus_freq)
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    g_statistic = 2 * (
        g_term(example_freq, example_share) + g_term(corpus_freq, 1 - example_share)
    )
    estimated_toxic_freq = prior * corpus_size * example_freq / example_count
    selected_terms = counts.filter(
        (2 * estimated_toxic_freq >= corpus_freq)
        & (example_freq > example_share * (example_freq + corpus_freq))
        & (g_statistic >= settings.min_evidence)
    )
    return sorted(selected_terms.select("term").toArrow()["term"].to_pylist())


def _rounded_sum(weight: Column) -> Column:
    """Sum weights into a document count, rounding so that summation order does not matter."""
    return F.rint(F.sum(weight)).cast("long")


def _partial_document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Return per-batch document frequencies for each ``term``, weighted by ``mass``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_slices(batches, "text"):
            rows, codes, terms = _extract_terms(chunk["text"])
            rows, deduped_codes = distinct_pairs(rows, codes)
            doc_freqs = np.bincount(
                deduped_codes, chunk["mass"].to_numpy()[rows], len(terms)
            )
            yield pa.record_batch(
                {"term": terms, output_col: pa.array(doc_freqs, pa.float64())}
            )

    return texts.select("text", "mass").mapInArrow(
        count_terms, f"term string, {output_col} double"
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Extract lowercased words and stems as (row indices, term codes, term dictionary)."""
    rows, codes, raw_words = encode(
        pc.ascii_split_whitespace(replace_punctuation(texts))
    )
    rows, codes = distinct_pairs(rows, codes)
    words = pc.utf8_lower(raw_words).cast(pa.string())
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LETTERS)
    forms = [words, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes_by_form = (
        terms.indices.to_numpy().astype(np.int64).reshape(len(forms), len(words))
    )
    return np.tile(rows, len(forms)), codes_by_form[:, codes].ravel(), terms.dictionary


def _encode_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.Array:
    """Encode each text as the vocabulary indices of the terms it contains."""
    encoded_chunks = []
    for chunk in iter_text_slices(texts):
        rows, codes, terms = _extract_terms(chunk)
        indices = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
        rows, indices = distinct_pairs(rows[indices >= 0], indices[indices >= 0])
        encoded_chunks.append(to_list_array(rows, indices.astype(np.int32), len(chunk)))
    return pa.concat_arrays(encoded_chunks)


def _term_indices(text: Column, terms: list[str]) -> Column:
    vocabulary = pa.array(terms, pa.string())

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return _encode_terms(texts, vocabulary)

    return encode_texts(text)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-9), 1 - 1e-9)
    return math.log(probability / (1 - probability))
