"""Ranking and top-n operators that avoid sorting a whole table in a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.scratch import materialize

Order = Sequence[Column | str]


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based ``rank``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], n: int, order_by: Order
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit map-side, so a large group shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_rank(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based ``rank`` according to ``order_by``.

    Rows are numbered within each range partition of a distributed sort, then offset by the row
    count of the preceding partitions. Only one row per partition goes through the global window.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    stats = indexed.groupBy("_range").agg(
        F.count("*").alias("rows"), F.max("_row").alias("last")
    )
    last_rank = F.sum("rows").over(Window.orderBy("_range"))
    offsets = stats.select("_range", (last_rank - F.col("last")).alias("_shift"))
    return indexed.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("rank")
    )
