"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Similar texts get 64-bit fingerprints with a small Hamming distance (Charikar, 2002). A covering
family of bit masks (Pagh, 2016) has, for any ``radius`` positions, a mask that ignores them all.
Any two fingerprints within the radius therefore share a bucket, so there are no false negatives.

Fingerprints are deduplicated before the search. An oversized bucket is split using a covering
family on the bits that its mask ignores. This preserves the guarantee and terminates after a few
levels, since ``n`` free bits allow only ``2^n`` distinct fingerprints.

Edge cases: null or empty text has fingerprint 0, and long text is never truncated. A bit with a
tied majority vote is 0. Duplicate rows share a group, and empty input gives empty output. Other
columns do not affect grouping, regardless of their names or null values.
"""

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scansift.frames import create_local_df, unique_column_name, union_all
from scansift.llm.batches import flatten, iter_text_slices
from scansift.llm.text import digest, text_or_empty
from scansift.operators.components import connected_components
from scansift.operators.joins import Lookup, join_lookup
from scansift.scratch import materialize

BITS = 64
# Matches the seed of Spark's built-in ``xxhash64``.
HASH_SEED = 42
BUCKET_KEY = ["mask", "masked"]


@dataclass(frozen=True)
class SimHashSettings:
    """Parameters for near-duplicate detection."""

    shingle_words: int = 3
    radius: int = 3
    """Maximum Hamming distance for a match, inclusive. Requires 2^(radius + 1) - 1 masks."""
    max_bucket: int = 256
    """Larger buckets are split. This bounds a task's work and never changes the result."""

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2**self.radius
        ):
            raise ValueError(
                "Need shingle_words >= 1, radius >= 0 and max_bucket >= 2^radius."
            )


def compute_fingerprints(
    docs: DataFrame, text: Column, shingle_words: int, *passthrough_cols: Column
) -> DataFrame:
    """Return the passthrough columns and a signed 64-bit ``fingerprint`` of each non-null text.

    A bit is set if it is set in over half of the word shingles' XXH64 hashes, after ASCII
    lowercasing. Text shorter than ``shingle_words`` forms a single shingle, and text without words
    has fingerprint 0.
    """

    def compute_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_hashes = (
                _shingle_hashes(chunk, shingle_words)
                for chunk in iter_text_slices(batch["text"])
            )
            fingerprints = np.concatenate(
                [_majority_bits(*hashes) for hashes in chunk_hashes]
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    schema = docs.select(
        *passthrough_cols, F.lit(0).cast("long").alias("fingerprint")
    ).schema
    return docs.select(*passthrough_cols, text.alias("text")).mapInArrow(
        compute_simhash, schema.toNullable()
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the lowest id in its component.

    No other column is returned. Texts without words share fingerprint 0 and are matched as usual,
    as are rows with a null id. ``component_id`` is null only if every id in the group is null.
    """
    grouped_df = _with_groups(docs, settings, text_col, F.col(id_col).alias("id"))
    min_ids_df = grouped_df.groupBy("group").agg(
        F.min("id").alias("lowest"), F.count("*").alias("rows")
    )
    joined_df = join_lookup(
        grouped_df, min_ids_df.filter("rows > 1").drop("rows"), ["group"], "left"
    )
    return joined_df.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("lowest", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each group, returning its row with the lowest id (nulls last) unchanged.

    If several rows tie, including exact duplicates, only one is kept.
    """
    row_hash = digest(F.col(id_col), F.col(text_col))
    grouped_df = _with_groups(
        docs, settings, text_col, F.col(id_col).alias("id"), row_hash.alias("identity")
    )
    canonical_hash = F.min(F.struct(F.col("id").isNull(), "id", "identity"))["identity"]
    canonical_df = grouped_df.groupBy("group").agg(
        canonical_hash.alias("keeper"), F.count("*").alias("rows")
    )
    members_df = join_lookup(
        grouped_df, canonical_df.filter("rows > 1").drop("rows"), ["group"]
    )

    hash_col = unique_column_name(docs, "identity")
    keep_col = unique_column_name(docs, "stays")
    is_canonical = F.col("identity") == F.col("keeper")
    flags_df = members_df.groupBy(
        F.col("identity").alias(hash_col), is_canonical.alias(keep_col)
    ).count()
    duplicates = Lookup.of(flags_df.filter(~F.col(keep_col) | (F.col("count") > 1)))
    hashed_df = docs.withColumn(hash_col, row_hash)
    joined_df = duplicates.select(hash_col, keep_col).join(
        hashed_df, [hash_col], "left", counts=duplicates.table
    )
    deduped_df = joined_df.filter(F.col(keep_col).isNull())
    if not duplicates.table.filter(F.col(keep_col)).isEmpty():
        deduped_df = deduped_df.unionByName(
            joined_df.filter(F.col(keep_col)).dropDuplicates([hash_col])
        )
    return deduped_df.drop(hash_col, keep_col)


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks extending ``base_mask`` so that any ``radius`` other bits are unset in some mask.

    Each free bit is assigned a nonzero binary vector of length ``radius + 1``, and each such vector
    defines a mask: the bits whose vector is not orthogonal to it. ``radius`` vectors cannot span
    the space, so some vector is orthogonal to them all. Masks are signed 64-bit integers.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(BITS) if not base_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    extra_bits = (
        sum((vector_by_bit[bit] & v).bit_count() % 2 << bit for bit in free_bits)
        for v in vectors
    )
    return [
        base_mask | (bits - 2**BITS if bits >> BITS - 1 else bits)
        for bits in extra_bits
    ]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``fingerprint`` edges that give the same components as all pairs within the radius.

    Each bucket emits at most one edge per member, rather than one per pair.
    """
    spark = fingerprints_df.sparkSession
    radius = settings.radius
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    masks = F.lit(covering_masks(radius)).cast("array<long>")
    entries_df = distinct_df.withColumn("mask", F.explode(masks))
    bucket_dfs = []
    while True:
        entries_df = entries_df.withColumn(
            "masked", F.col("mask").bitwiseAND(F.col("fingerprint"))
        )
        sizes_df = entries_df.groupBy(BUCKET_KEY).count()
        oversized = Lookup.of(sizes_df.filter(F.col("count") > settings.max_bucket))
        bucket_dfs.append(
            oversized.join(entries_df, BUCKET_KEY, "left_anti", counts=oversized.table)
            .repartition(*BUCKET_KEY)
            .groupBy(BUCKET_KEY)
            .agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
            .select("members")
        )
        coarse_masks = [
            row.mask for row in oversized.table.select("mask").distinct().collect()
        ]
        if not coarse_masks:
            return _spanning_edges(union_all(bucket_dfs), radius)
        splits = [
            (mask, finer)
            for mask in coarse_masks
            for finer in covering_masks(radius, mask)
        ]
        entries_df = materialize(
            oversized.join(entries_df, BUCKET_KEY, "left_semi", counts=oversized.table)
            .join(
                F.broadcast(create_local_df(spark, splits, "mask long, finer long")),
                "mask",
            )
            .select(F.col("finer").alias("mask"), "fingerprint")
            .distinct()
        )


def _with_groups(
    docs: DataFrame, settings: SimHashSettings, text_col: str, *passthrough_cols: Column
) -> DataFrame:
    """Return the passthrough columns, ``fingerprint`` and a numeric ``group`` id for each row."""
    fingerprints_df = materialize(
        compute_fingerprints(
            docs, text_or_empty(text_col), settings.shingle_words, *passthrough_cols
        )
    )
    # Materialize: two Python operators in one task would permanently double an executor's workers.
    edges_df = materialize(find_near_duplicate_edges(fingerprints_df, settings))
    components_df = connected_components(edges_df).toDF("fingerprint", "group")
    joined_df = join_lookup(fingerprints_df, components_df, ["fingerprint"], "left")
    return joined_df.withColumn("group", F.coalesce("group", "fingerprint"))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes, and the shingle count of each text."""
    hashes, counts = array("Q"), []
    for text in texts.cast(pa.large_binary()).to_pylist():
        # On bytes, lower() and split() recognise only ASCII letters and whitespace.
        words = text.lower().split()
        shingles = zip(
            *(words[i:] for i in range(min(shingle_words, len(words)))), strict=False
        )
        hashes.extend(map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)))
        counts.append(max(len(words) - shingle_words + 1, min(len(words), 1)))
    return np.frombuffer(hashes, np.uint64), np.array(counts)


def _majority_bits(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each segment of 64-bit values, return the bits that are set in over half of them."""
    non_empty = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[non_empty]
    bit_counts = np.zeros((len(sizes), BITS), np.int32)
    for byte in range(BITS // 8):
        column = values.view(np.uint8)[byte::8].copy()
        for bit in range(8):
            bit_counts[non_empty, 8 * byte + bit] = np.add.reduceat(
                column >> bit & 1, starts, dtype="i4"
            )
    bits = np.packbits(bit_counts > sizes[:, None] // 2, axis=1, bitorder="little")
    return bits.view(np.int64).ravel()


def _spanning_edges(buckets_df: DataFrame, radius: int) -> DataFrame:
    """Within each batch of buckets, link each fingerprint to its connected component's minimum."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_ids, members = flatten(batch["members"])
            nodes, node_ids = np.unique(members.to_numpy(), return_inverse=True)
            bits = members.to_numpy().view(np.uint64)
            bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
            roots = np.arange(len(nodes))
            indices = np.arange(len(bits))
            offset = 1
            while len(indices := indices[indices + offset < bucket_ends[indices]]):
                matches = indices[
                    np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= radius
                ]
                roots = _union_sets(
                    roots, node_ids[matches], node_ids[matches + offset]
                )
                offset += 1
            is_child = roots != np.arange(len(nodes))
            yield pa.record_batch(
                {"one": nodes[is_child], "other": nodes[roots[is_child]]}
            )

    return buckets_df.mapInArrow(emit_edges, "one long, other long")


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's union-find root after merging the sets of ``left[n]`` and ``right[n]``."""
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
