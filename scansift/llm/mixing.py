"""Resampling of data sources to match target mixture weights.

Each source gets a target word count, which determines its sampling rate. Every document is repeated
``floor(rate)`` times, and those in a balanced sample (see :mod:`scansift.llm.cube`) get one extra
copy. The mix therefore has the expected word and document counts for every source.

Edge cases: null or empty text has size 0, and long text is never truncated. Documents of equal size
are ordered by hash. Duplicate rows are sampled together, and empty input produces empty output.
Other columns pass through to the mix unchanged, regardless of their names or nulls.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import unique_column_name
from scansift.llm.cube import balanced_sample
from scansift.llm.text import count_words, digest, text_or_empty
from scansift.operators.joins import join_lookup
from scansift.operators.ranking import with_rank
from scansift.scratch import materialize


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size of the mix and how it is sampled."""

    budget: float = 1.0
    """Target word count of the mix, as a multiple of the corpus word count."""
    max_repeats: int = 3
    """Maximum copies per document. A capped source's shortfall is redistributed by weight."""
    seed: int = 0
    block_size: int = 512
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def identity(self) -> Column:
        """Return the deduplication key: a digest of the id, source and text."""
        return digest(*map(F.col, (self.id_col, self.source_col, self.text_col)))


def cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    ranked_df = with_rank(sources, [F.asc_nulls_last("source")])
    cycle_idx = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked_df.select(
        "source", F.lit([float(w) for w in cycle])[cycle_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute the number of copies of each row in the mix, given a ``weight`` per ``source``.

    Returns only the id, the source, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (``copies * size``). The plan is deterministic for given rows and seed.

    Null is treated as a regular source. Multiple weights for a source are summed, and a source with
    no positive weight or no words contributes nothing. Rows with the same id, source and text all
    count and are sampled as one unit. A source's sampled word count differs from its target by less
    than the size of its largest sampling unit.
    """
    sampled_df = _sample_units(_build_sampling_units(docs, settings), weights, settings)
    return _repeat_rows(sampled_df, F.col("rows")).select(
        F.col("id").alias(settings.id_col),
        F.col("source").alias(settings.source_col),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, as often as :func:`plan_mix` specifies."""
    key_col = unique_column_name(docs, "identity")
    copies_col = unique_column_name(docs, "copies")
    units = _build_sampling_units(docs, settings)
    sampled_df = _sample_units(units, weights, settings).filter("copies > 0")
    copies_df = sampled_df.select("identity", "copies").toDF(key_col, copies_col)
    counts = units.select("identity", "rows").toDF(key_col, "count")
    selected_df = join_lookup(
        docs.withColumn(key_col, settings.identity()),
        copies_df,
        [key_col],
        counts=counts,
    )
    return _repeat_rows(selected_df, F.col(copies_col)).drop(key_col, copies_col)


def _repeat_rows(df: DataFrame, times: Column) -> DataFrame:
    copy_col = unique_column_name(df, "copy")
    return df.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(True), times.cast("int")))
    ).drop(copy_col)


def _build_sampling_units(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Materialise one row per distinct document, with its total ``rows`` and ``words``."""
    doc_sizes = docs.select(
        settings.identity().alias("identity"),
        F.col(settings.id_col).alias("id"),
        F.col(settings.source_col).alias("source"),
        count_words(text_or_empty(settings.text_col)).alias("size"),
    )
    return materialize(
        doc_sizes.groupBy(doc_sizes.columns)
        .agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
        .withColumn("stratum", digest(F.col("source")))
    )


def _sample_units(
    units: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Sample the units, adding their source's ``target`` and the number of ``copies`` per row."""
    source_sizes = units.groupBy("stratum").agg(
        F.sum("words").alias("source_size"), F.count("*").alias("stratum_units")
    )
    source_weights = weights.groupBy(digest(F.col("source")).alias("stratum")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "stratum", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0))
        )
    )
    total_words, max_stratum_units = sources.agg(
        F.sum("source_size"), F.max("stratum_units")
    ).first()
    targets = _allocate_targets(
        sources, settings.budget * (total_words or 0), settings.max_repeats
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    counts = sources.withColumnRenamed("stratum_units", "count")
    candidates = join_lookup(
        units, targets.drop("weight"), ["stratum"], counts=counts
    ).withColumns(
        {
            "chance": rate - F.floor(rate),
            "draw": F.xxhash64(F.lit(settings.seed), "identity"),
            "stratum_words": F.col("source_size"),
        }
    )
    sampled_df = balanced_sample(
        candidates, max_stratum_units or 0, settings.block_size
    )
    return sampled_df.withColumn("copies", F.floor(rate) + F.col("chance").cast("long"))


def _allocate_targets(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> DataFrame:
    """Allocate the word budget by weighted water-filling, until no more sources hit their cap."""
    weight = F.col("weight")
    capacity = max_repeats * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(words_per_weight * weight, capacity.cast("double"))
            )
        words_per_weight = (word_budget - capped_words) / uncapped_weight
