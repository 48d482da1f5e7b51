"""Split a corpus into contiguous shards of near-equal byte size, using only built-in functions.

Rows are range-partitioned and sorted. Adding the total size of the preceding partitions to the
running sum within a partition gives global byte offsets. Shard boundaries are evenly spaced over
these offsets, and each row goes to the shard containing its midpoint. Text is shuffled once, and
the global window sees only one row per partition, so the shard count does not limit parallelism.

Edge cases: null or empty text has size 1, and a text is never split across shards. A row whose
midpoint lies exactly on a boundary goes to the later shard. Each duplicate row gets its own slot,
and empty input gives empty output. Other columns pass through, including nulls, unless an output
column has the same name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scansift.frames import unique_column_name
from scansift.llm.text import text_or_empty
from scansift.scratch import materialize, materialize_as_parquet


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus one separator), ``shard`` and ``slot``.

    Rows are sorted across shards by ``order_by``, nulls first, with ties broken by a text hash.
    ``slot`` is the zero-based row index within a shard, including duplicates. A shard's size
    differs from the mean by at most the largest row size, so a shard can be empty only if some row
    is larger than the mean shard size.
    """
    if num_shards < 1:
        raise ValueError("Need at least one shard.")
    size_col, partition_col, row_id_col, segment_col = (
        unique_column_name(docs, name) for name in ("size", "range", "row", "piece")
    )
    # The input partition id is the final tiebreaker, so duplicate rows can span range partitions.
    sort_keys = [*order_by, F.xxhash64(text_col), partition_col]
    sorted_df = materialize_as_parquet(
        docs.withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                size_col: F.octet_length(text_or_empty(text_col)).cast("long") + 1,
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    segments_df = _compute_shard_segments(
        sorted_df.select(size_col, partition_col, row_id_col).toDF(
            "size", "range", "row"
        ),
        num_shards,
    )

    segment = F.col(segment_col)
    in_segment = (F.col(partition_col) == segment["range"]) & F.col(row_id_col).between(
        segment["first"], segment["last"]
    )
    joined_df = sorted_df.join(
        F.broadcast(segments_df.select(F.struct("*").alias(segment_col))), in_segment
    )
    slot = segment["first_slot"] + F.col(row_id_col) - segment["first"]
    output_cols = {"size": F.col(size_col), "shard": segment["shard"], "slot": slot}
    return joined_df.withColumns(output_cols).drop(
        size_col, partition_col, row_id_col, segment_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by ``shard``.

    Each file is sorted by slot. No additional shuffle is needed.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_segments(sizes_df: DataFrame, num_shards: int) -> DataFrame:
    """Return one segment per (range, shard) pair. There are fewer than ranges plus shards."""
    range_totals_df = sizes_df.groupBy("range").agg(F.sum("size").alias("bytes"))
    running_window = Window.orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = range_totals_df.select(
        "range",
        (F.sum("bytes").over(running_window) - F.col("bytes")).alias("offset"),
        F.sum("bytes").over(full_window).alias("total"),
    )
    end_offset = F.col("offset") + F.sum("size").over(
        Window.partitionBy("range").orderBy("row")
    )
    twice_midpoint = (2 * end_offset - F.col("size")).cast("decimal(20, 0)")
    segments_df = (
        sizes_df.join(F.broadcast(offsets_df), "range")
        .withColumn("scaled", twice_midpoint * num_shards)
        .groupBy("range", F.expr("int(scaled div (2 * total))").alias("shard"))
        .agg(
            F.min("row").alias("first"),
            F.max("row").alias("last"),
            F.count("*").alias("rows"),
        )
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("range"))
    return materialize(
        segments_df.withColumn("first_slot", cumulative_rows - F.col("rows"))
    )
