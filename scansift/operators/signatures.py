"""Blocking keys shared by every pair of similar large sets, and by few dissimilar pairs.

Prefix filtering relies on two similar sets sharing one of their rarest ports (Xiao, Wang, Lin and
Yu, 2008). That is a selective join key if the port is actually rare, but among a few dozen ports
none is. Sets that would join on a hot port therefore use a partition filter instead (Deng, Li, Wen
and Feng, 2015): ports are partitioned into more groups than half the maximum symmetric difference.
In at least one group the sets are then equal or differ by one port, so they match on that group or
on that group with one port removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scansift.functions.numbers import as_fraction, ceil_share
from scansift.operators.joins import Lookup
from scansift.operators.ranking import with_rank
from scansift.scratch import materialize

# A port is hot if more than this many sets contain it. This only selects between two exact filters.
CROWDED_FROM = 200

# Bit flags for a key's role. Two sets match only if their combined roles include both flags: HOST
# marks a large set that the key was sized for, and WHOLE marks a key with no port removed.
HOST, WHOLE = 2, 1

# Group counts grow geometrically, so a set needs only a few of them regardless of its size.
GROUP_COUNTS = sorted({*range(1, 9), *(round(8 * 1.3**step) for step in range(70))})


def complementary_roles(role: Column) -> Column:
    """Return the roles that set both flags when combined with ``role``."""
    roles = range((HOST | WHOLE) + 1)
    return F.lit(
        [[other for other in roles if own | other == HOST | WHOLE] for own in roles]
    )[role]


def generate_blocking_keys(
    sets: DataFrame, threshold: float, small_size: int
) -> DataFrame:
    """Return one row per set and blocking ``key``, with its ``role`` and without ``ports``.

    Any two similar sets, at least one larger than ``small_size``, share a key for which their roles
    are complementary and both ``remaining`` counts are at least the size of their overlap.
    """
    size = F.col("size")
    set_columns = sets.drop("ports").columns
    set_ports = sets.select(*set_columns, F.explode("ports").alias("port"))
    port_lookup = Lookup.of(
        set_ports.groupBy("port").agg(F.count("*").alias("holders"))
    )
    # For the rarest port that two sets share, `remaining` is an upper bound on their overlap.
    frequency_order = [F.desc("holders"), "port"]
    remaining = F.row_number().over(
        Window.partitionBy("set_id").orderBy(*frequency_order)
    )
    counts = port_lookup.table.toDF("port", "count")
    ordered = port_lookup.join(set_ports, ["port"], counts=counts).withColumn(
        "remaining", remaining
    )
    prefixes = ordered.filter(F.col("remaining") >= ceil_share(size, threshold))

    is_hot = F.col("holders") > CROWDED_FROM
    role = F.when(size > small_size, HOST | WHOLE).otherwise(WHOLE).alias("role")
    columns = [*set_columns, "remaining", F.xxhash64("port").alias("key"), role]
    if port_lookup.table.filter(is_hot).isEmpty():
        return prefixes.select(columns)

    prefixes = materialize(prefixes)
    hot_sets = (
        prefixes.filter(is_hot)
        .groupBy(set_columns)
        .agg(F.max("remaining").alias("remaining"))
    )
    ranks = Lookup.of(
        with_rank(port_lookup.table, frequency_order).select("port", "rank")
    )
    ranked_ports = ranks.join(
        set_ports.select("set_id", "port"), ["port"], counts=counts
    )
    group_keys = _group_keys(hot_sets, ranked_ports, threshold, small_size)
    return prefixes.filter(~is_hot).select(columns).unionByName(group_keys)


def _group_keys(
    sets: DataFrame, ranked_ports: DataFrame, threshold: float, small_size: int
) -> DataFrame:
    """Generate partition filter keys for each set's size and that of any larger similar set."""
    similarity = as_fraction(threshold)
    size = F.col("size")
    num_groups = F.col("groups")
    group_counts = F.lit(GROUP_COUNTS)

    def group_count_index(larger_size: Column) -> Column:
        """Return the index of the first group count above half the maximum symmetric difference."""
        half_difference = larger_size - ceil_share(
            larger_size, 2 * similarity / (1 + similarity)
        )
        return F.size(F.filter(group_counts, lambda count: count <= half_difference))

    host_size_bounds = F.greatest(size, F.lit(small_size + 1)), ceil_share(
        size, 1 / similarity
    )
    groupings = sets.withColumn(
        "rung", F.explode(F.sequence(*map(group_count_index, host_size_bounds)))
    )
    is_host = (size > small_size) & (F.col("rung") == group_count_index(size))
    groupings = groupings.withColumns(
        {"groups": group_counts[F.col("rung")], "is_host": is_host}
    ).drop("rung")

    # Hash 0 is a sentinel for "no port removed". It also ensures that empty groups get a row.
    sentinels = groupings.select(
        "*", F.explode(F.sequence(F.lit(0), num_groups - 1)), F.lit(0)
    )
    members = groupings.join(ranked_ports, "set_id").select(
        *groupings.columns,
        (F.col("rank") % num_groups).alias("group"),
        F.xxhash64("port").alias("hash")
    )
    group_hashes = (
        members.union(sentinels)
        .groupBy(*groupings.columns, "group")
        .agg(F.bit_xor("hash").alias("content"), F.collect_list("hash").alias("hashes"))
        .withColumn("left_out", F.explode("hashes"))
    )
    key = F.xxhash64(
        num_groups, "group", F.col("content").bitwiseXOR(F.col("left_out"))
    )
    role = HOST * F.col("is_host").cast("int") + WHOLE * (F.col("left_out") == 0).cast(
        "int"
    )
    return group_hashes.select(*sets.columns, key.alias("key"), role.alias("role"))
