"""Row-level filters and projections on a profile table. None of them requires a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.functions.ports import SEPARATOR, has_all_ports, split_ports
from scansift.schemas import LABEL_COLUMN

HEAVY_PACKETS = 100_000


def with_ports(profiles: DataFrame) -> DataFrame:
    """Add a ``ports`` column with each scanner's cleaned port array."""
    return profiles.withColumn("ports", split_ports())


def explode_ports(profiles: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per scanner and ``port``, retaining ``keep_cols``."""
    return profiles.select(*keep_cols, F.explode(split_ports()).alias("port"))


def filter_heavy_scanners(
    profiles: DataFrame, column: str = "packets", threshold: int = HEAVY_PACKETS
) -> DataFrame:
    """Return scanners whose ``column`` is strictly greater than ``threshold``."""
    return profiles.filter(F.col(column) > threshold)


def filter_labelled(profiles: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """Return scanners whose label is true. Null labels are excluded."""
    return profiles.filter(F.col(label))


def filter_by_ports(profiles: DataFrame, *targets: Sequence[str]) -> DataFrame:
    """Return one row per scanner and ``target`` port set that it fully scans, in a single pass."""
    matches = (
        F.when(has_all_ports("ports", ports), SEPARATOR.join(ports))
        for ports in targets
    )
    tagged = with_ports(profiles).withColumn("target", F.explode(F.array(*matches)))
    return tagged.filter(F.col("target").isNotNull())
