"""Ordered buckets for heavy-tailed counts."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundaries of the ten packet buckets that replace the raw packet count as a clustering feature.
PACKET_SPLITS = (
    -1,
    5,
    10,
    50,
    100,
    1_000,
    10_000,
    100_000,
    1_000_000,
    10_000_000,
    100_000_000,
)

# Edges of the packet histogram: one bin per order of magnitude.
HISTOGRAM_EDGES = (
    0,
    10,
    100,
    1_000,
    10_000,
    100_000,
    1_000_000,
    10_000_000,
    100_000_000,
)


def bucket_index(value: Column, splits: Sequence[float]) -> Column:
    """Return the zero-based bucket index, or null for null, NaN and out-of-range values.

    Each bucket includes its lower bound and the last also includes its upper bound, as in MLlib's
    ``Bucketizer``. Unlike with ``Bucketizer``, an out-of-range value does not fail the job.
    """
    if len(splits) < 2 or any(lower >= upper for lower, upper in pairwise(splits)):
        raise ValueError(f"Need two or more strictly rising borders, got {splits}.")
    index = F.when(value < splits[0], None)
    for bucket, upper in enumerate(splits[1:-1]):
        index = index.when(value < upper, bucket)
    return index.when(value <= splits[-1], len(splits) - 2)


def packet_bucket() -> Column:
    """Return the bucket index (0 to 9) for the ``packets`` column."""
    return bucket_index(F.col("packets"), PACKET_SPLITS)
