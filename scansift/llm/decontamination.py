"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every run of ``gram`` words and keeps the
lowest hash in each window. Equal windows keep the same hash at the same place, so a document that
shares a window with the benchmark shares a fingerprint too. Each shared fingerprint is extended to
the windows around it, and those are compared word for word. Hashes only ever rule matches out.

Words end at any ASCII character but letters and digits, and A to Z are lower-cased, so punctuation,
case and layout hide nothing.

Odd input: a null or empty text has no words, and a text of any length is winnowed whole. Equal
hashes go to the leftmost. Each repeat of a row gets the same result, a repeated item counts once,
and an empty table stays empty. Other columns pass through, null or not, unless a result column has
their name.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import unique_column_name, union_all
from scansift.llm.text import (
    PUNCTUATION_AND_SPACE,
    ascii_lower,
    count_words,
    digest,
    hash_words,
    join_words,
    split_words,
    text_or_empty,
)
from scansift.operators.joins import Lookup, join_lookup
from scansift.scratch import materialize

# The Bloom filter of the benchmark's fingerprints has at most this many rows of 64 bits. It spares
# the shuffle of nearly all document fingerprints up to some ten million benchmark fingerprints.
BLOOM_FILTER_ROWS = 2**20


@dataclass(frozen=True)
class OverlapSettings:
    """What counts as benchmark text in a document."""

    window: int = 13
    """A passage of this many consecutive words of an item, or all words of a shorter item."""
    gram: int = 7
    """The words under one hash. It trades hashing against joining and never changes the result."""
    one_word_in: int = 20
    """A document is contaminated if at least one word in so many lies in such a passage."""

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("Need 1 <= gram <= window.")

    def span_for(self, words: int) -> int:
        """The span that is winnowed for items of this length; short items share powers of two."""
        return self.window if words >= self.window else 2 ** (words.bit_length() - 1)


def winnow(
    texts: DataFrame, spans: Sequence[int], gram: int, every_span: bool = False
) -> DataFrame:
    """Repeat each row for every fingerprint of its ``words``: a ``hash`` and where it is ``at``.

    From each ``start``, a span of words chooses the lowest of its ``gram``-word hashes, the
    leftmost on ties. Only the first span to make a choice lists it, unless ``every_span`` is set.
    Positions count from 0. They are rows, not array items, so that the work is compiled.
    """
    start = F.col("start")
    # The outer variant keeps the optimizer from hashing once more to filter out empty arrays.
    positions = texts.withColumn("hashes", hash_words(F.col("words"))).select(
        "*", F.posexplode_outer("hashes").alias("start", "word_0")
    )
    around = {
        f"word_{n}": F.get("hashes", start + n) for n in range(-1, max(spans)) if n
    }
    grams = {
        f"gram_{span}_{n}": _ngram_hash(range(n, n + min(gram, span)))
        for span in spans
        for n in range(-1, max(span - gram, 0) + 1)
    }

    def choice(span: int) -> Column:
        before, *inside = (
            F.col(name) for name in grams if name.startswith(f"gram_{span}_")
        )
        lowest = F.least(*inside) if len(inside) > 1 else inside[0]
        offset = F.array_position(F.array(*inside), lowest).cast("int") - 1
        # The choice changes when the previous one drops out, or when a lower hash comes in.
        is_new = (start == 0) | (before <= lowest) | (offset == len(inside) - 1)
        is_listed = (start + span <= F.size("hashes")) & (F.lit(every_span) | is_new)
        return F.when(
            is_listed, F.struct(lowest.alias("hash"), (start + offset).alias("at"))
        )

    return (
        positions.withColumns(around)
        .withColumns(grams)
        .select(
            *texts.columns,
            "start",
            F.explode(F.array(*map(choice, spans))).alias("choice"),
        )
        .filter(F.col("choice").isNotNull())
        .select(*texts.columns, "start", "choice.*")
    )


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Add what each document shares with the ``benchmark`` (``item_id``, ``text``).

    - ``n_words`` and ``n_hit``: its words, and those inside any occurrence of an item's window;
    - ``spans``: the runs of hit words, as ``start`` (from 0) and ``end`` (excluded);
    - ``item_ids``: the items whose windows occur, sorted, each once;
    - ``contaminated``: whether the hit words are enough; never for a text without any.

    Items without words match nothing. An item with a null id hits words but is not listed.
    """
    key = unique_column_name(docs, "text")
    found = unique_column_name(docs, "found")
    words = unique_column_name(docs, "words")
    findings = _compute_overlap_stats(docs, benchmark, settings, text_col)
    listed = findings.select("key", F.struct("n_hit", "spans", "item_ids")).toDF(
        key, found
    )
    # Counted before the join, so that a caller who drops the text does not shuffle it.
    counted = docs.withColumns(
        {key: digest(F.col(text_col)), words: _word_count(text_col)}
    )
    marked = join_lookup(counted, listed, [key], "left")
    fields = marked.schema[found].dataType
    lists = {
        name: F.coalesce(F.col(found)[name], F.array().cast(fields[name].dataType))
        for name in ("spans", "item_ids")
    }
    counts = {
        "n_words": F.col(words),
        "n_hit": F.coalesce(F.col(found)["n_hit"], F.lit(0)),
    }
    measured = marked.withColumns(counts | lists).drop(key, found, words)
    return measured.withColumn("contaminated", _is_contaminated(settings))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    text_col: str = "text",
) -> DataFrame:
    """The rows that :func:`find_overlap` does not call contaminated, unchanged."""
    key = unique_column_name(docs, "text")
    findings = _compute_overlap_stats(docs, benchmark, settings, text_col)
    contaminated = findings.filter(_is_contaminated(settings)).select(
        F.col("key").alias(key)
    )
    identified = docs.withColumn(key, digest(F.col(text_col)))
    return join_lookup(identified, contaminated, [key], "left_anti").drop(key)


def _ngram_hash(places: range) -> Column:
    """Combine the hashes of some words. The shifts make their order count."""
    shifted = (
        F.shiftleft(F.col(f"word_{place}"), shift) for shift, place in enumerate(places)
    )
    return F.xxhash64(reduce(lambda one, other: one.bitwiseXOR(other), shifted))


def _is_contaminated(settings: OverlapSettings) -> Column:
    hit = F.col("n_hit")
    return (hit > 0) & (settings.one_word_in * hit >= F.col("n_words"))


def _words(text_col: str) -> Column:
    return split_words(ascii_lower(text_or_empty(text_col)), PUNCTUATION_AND_SPACE)


def _word_count(text_col: str) -> Column:
    return count_words(text_or_empty(text_col), PUNCTUATION_AND_SPACE)


def _compute_overlap_stats(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings, text_col: str
) -> DataFrame:
    """Per text with hits: its ``key``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids``."""
    hits = _find_window_matches(docs, benchmark, settings, text_col)
    per_text = hits.groupBy("key", "n_words").agg(
        F.collect_set(F.struct("start", "length")).alias("windows"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    places = F.transform(
        "windows", lambda w: F.sequence(w.start, w.start + w.length - 1)
    )
    covered = per_text.withColumn(
        "hit", F.sort_array(F.array_distinct(F.flatten(places)))
    )

    hit = F.col("hit")
    starts = F.filter(hit, lambda at, n: ~F.get(hit, n - 1).eqNullSafe(at - 1))
    lasts = F.filter(hit, lambda at, n: ~F.get(hit, n + 1).eqNullSafe(at + 1))
    spans = F.zip_with(
        starts, lasts, lambda a, z: F.struct(a.alias("start"), (z + 1).alias("end"))
    )
    n_hit = F.size(hit).cast("long").alias("n_hit")
    return covered.select("key", "n_words", n_hit, spans.alias("spans"), "item_ids")


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings, text_col: str
) -> DataFrame:
    """Each window in a text (``key``, ``n_words``): its ``start``, ``length`` and ``item_id``."""
    items = benchmark.select("item_id", _words("text").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(settings.window)))
    lengths_by_span: dict[int, list[int]] = {settings.window: []}
    for (length,) in items.select("length").filter("length > 0").distinct().collect():
        lengths_by_span.setdefault(settings.span_for(length), []).append(length)

    windows = materialize(
        union_all(
            _build_benchmark_windows(
                items.filter(F.col("length").isin(lengths)), span, settings.gram
            )
            for span, lengths in lengths_by_span.items()
        )
    )
    anchors = Lookup.of(windows.select("hash", "offset", "length").distinct())
    owners = Lookup.of(windows.select("window", "item_id").distinct())

    seeds = materialize(
        _find_seed_matches(
            docs, text_col, anchors.table, sorted(lengths_by_span), settings
        )
    )
    start = F.col("at") - F.col("offset")
    length = F.col("length")
    words = F.when(
        start >= 0, F.slice("context", start - F.col("context_start") + 1, length)
    )
    extended = anchors.join(seeds, ["hash"]).filter(F.size(words) == length)
    candidates = extended.select(
        "key",
        "n_words",
        start.alias("start"),
        length,
        join_words(words).alias("window"),
    )
    return owners.join(candidates, ["window"])


def _build_benchmark_windows(items: DataFrame, span: int, gram: int) -> DataFrame:
    """Each ``window`` with the ``hash`` and ``offset`` that its first ``span`` words choose."""
    words, length = F.col("words"), F.col("length")
    start = F.col("start")
    chosen = winnow(items, [span], gram, every_span=True).filter(
        start + length <= F.size(words)
    )
    window = join_words(F.slice(words, start + 1, length)).alias("window")
    return chosen.select(
        "item_id", length, window, "hash", (F.col("at") - start).alias("offset")
    )


def _find_seed_matches(
    docs: DataFrame,
    text_col: str,
    anchors: DataFrame,
    spans: list[int],
    settings: OverlapSettings,
) -> DataFrame:
    """The fingerprints that pass the benchmark's Bloom filter, with the words around them."""
    row = F.pmod("hash", F.lit(BLOOM_FILTER_ROWS)).alias("row")
    bits = F.expr("1L << int(hash >> 34 & 63) | 1L << int(hash >> 28 & 63)")
    sieve = anchors.groupBy(row).agg(F.bit_or(bits).alias("set_bits"))

    texts = docs.select(
        digest(F.col(text_col)).alias("key"), _words(text_col).alias("words")
    )
    passed = (
        winnow(texts, spans, settings.gram)
        .select("*", row)
        .join(F.broadcast(sieve), "row")
        .filter(F.col("set_bits").bitwiseAND(bits) == bits)
    )
    context_start = F.greatest(F.col("at") - settings.window + 1, F.lit(0))
    context = F.slice("words", context_start + 1, 2 * settings.window - 1)
    n_words = F.size("words").alias("n_words")
    return passed.select(
        "key",
        n_words,
        "hash",
        "at",
        context_start.alias("context_start"),
        context.alias("context"),
    )
