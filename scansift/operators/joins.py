"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import unique_column_name
from scansift.scratch import materialize
from scansift.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.scansift.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Fraction of rows at which a key is considered hot, which limits the number of hot keys to 1,000.
HOT_KEY_SHARE = 0.001


@dataclass(frozen=True)
class Lookup:
    """A lookup table that selects a join strategy based on its size.

    The table is broadcast if its JSON-serialized size is within
    ``spark.scansift.maxBroadcastBytes``. Otherwise a shuffle join is used: hot keys are salted
    across all tasks, and only their lookup rows are replicated.
    """

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Materialize a table and check whether it is small enough to broadcast."""
        table = materialize(table)
        max_bytes = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        size_bytes = table.select(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        return cls(table, is_small=(size_bytes or 0) <= max_bytes)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns without recomputing the table size."""
        return replace(self, table=self.table.select(*columns))

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``df.join(table, on, how)`` for inner, left, semi and anti joins.

        Join key types must match. Detecting hot keys requires a pass over ``df``; to skip it, pass
        precomputed ``counts`` with the join keys and an approximate row ``count`` for each. Rare
        keys may be omitted, and inaccurate counts only affect partition balance.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), list(on), how)

        key_hash = F.hash(*on)
        is_hot = key_hash.isin(_hot_keys(key_hash, df, counts))
        n_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
        # Salting by input partition preserves a hot key's distribution, even for duplicate rows.
        # The salt is deterministic, so a retried task sends each row to the same partition.
        salt_col = unique_column_name(df, "salt")
        salted = df.withColumn(salt_col, F.pmod(F.spark_partition_id(), n_salts))
        replicated = self.table.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that is used only once. See :class:`Lookup`."""
    return Lookup.of(table).join(df, on, how, counts)


def _hot_keys(key: Column, df: DataFrame, counts: DataFrame | None) -> list[int]:
    if counts is None:
        return df.select(key.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    total_rows = counts.agg(F.sum("count")).first()[0] or 0
    hot_key_counts = counts.filter(F.col("count") > max(HOT_KEY_SHARE * total_rows, 1))
    return [row[0] for row in hot_key_counts.select(key).collect()]
