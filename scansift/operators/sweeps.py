"""Detect scanners that sweep contiguous port ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import with_columns_no_pushdown
from scansift.functions.ports import is_port_number, split_ports
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN


def sweep_ranges(profiles: DataFrame, min_ports: int = 100) -> DataFrame:
    """Return each scanner's maximal ranges of at least ``min_ports`` consecutive port numbers.

    A range spans ``first_port`` to ``last_port``. ``other_ports`` counts the scanner's port numbers
    outside all its ranges. Duplicate rows count once. Port lists too short to contain a range are
    never parsed, and only the ranges are shuffled.
    """
    candidates = profiles.filter(F.octet_length(PORTS_COLUMN) >= 2 * min_ports - 1)
    parsed_ports = F.transform(
        F.filter(split_ports(), is_port_number), lambda port: port.cast("int")
    )
    parsed_profiles = with_columns_no_pushdown(
        candidates, {"numbers": F.sort_array(parsed_ports)}
    )
    port_numbers = F.col("numbers")

    def find_boundaries(step: int) -> Column:
        """Return the ports that have no consecutive neighbour in the direction of ``step``."""
        return F.filter(
            port_numbers,
            lambda n, i: ~F.get(port_numbers, i + step).eqNullSafe(n + step),
        )

    def make_range(first: Column, last: Column) -> Column:
        return F.struct(first.alias("first_port"), last.alias("last_port"))

    def count_ports(sweep: Column) -> Column:
        return sweep.last_port - sweep.first_port + 1

    sweeps = F.filter(
        F.zip_with(find_boundaries(-1), find_boundaries(1), make_range),
        lambda sweep: count_ports(sweep) >= min_ports,
    )
    other_ports = F.aggregate(
        "sweeps", F.size(port_numbers), lambda acc, sweep: acc - count_ports(sweep)
    )
    return (
        parsed_profiles.withColumn("sweeps", sweeps)
        .select(
            "scanner_id",
            F.inline("sweeps"),
            other_ports.alias("other_ports"),
            LABEL_COLUMN,
            "country",
        )
        .distinct()
    )
