"""Column expressions for port lists.

Ports are compared as exact strings, without trimming, case folding or numeric parsing, so ``023``,
``23`` and ``icmp`` are three different ports.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from scansift.schemas import PORTS_COLUMN

SEPARATOR = "-"
MAX_PORT = 65535


def split_raw_ports(text: Column | str = PORTS_COLUMN) -> Column:
    """Split the string on dashes, keeping empty and duplicate tokens."""
    return F.split(F.coalesce(text, F.lit("")), SEPARATOR)


def split_ports(text: Column | str = PORTS_COLUMN) -> Column:
    """Return the distinct non-empty ports in their original order, or an empty array for null."""
    return F.array_distinct(F.array_remove(split_raw_ports(text), ""))


def join_ports(ports: Column | str) -> Column:
    """Join a port array into a dash-delimited string."""
    return F.array_join(ports, SEPARATOR)


def port_array(ports: Sequence[str]) -> Column:
    """Build a port array literal, typed as ``array<string>`` even when empty."""
    return F.lit(list(ports)).cast("array<string>")


def port_flag(port: str, text: Column | str = PORTS_COLUMN) -> Column:
    """Check whether ``text`` contains the port as a whole token, without splitting. Never null."""
    if not port or SEPARATOR in port:
        raise ValueError(f"Not a single port: {port!r}.")
    padded = F.concat_ws(SEPARATOR, F.lit(""), text, F.lit(""))
    return padded.contains(f"{SEPARATOR}{port}{SEPARATOR}")


def has_all_ports(ports: Column | str, required_ports: Iterable[str]) -> Column:
    """Check whether the array contains every required port."""
    return reduce(
        and_, (F.array_contains(ports, port) for port in required_ports), F.lit(True)
    )


def intersect_ports(ports: Column | str, allowed_ports: Iterable[str]) -> Column:
    """Return the ports that are also in ``allowed_ports``, sorted in byte order."""
    return F.sort_array(F.filter(ports, lambda port: port.isin(list(allowed_ports))))


def is_port_number(port: Column) -> Column:
    """Check whether the string is a number from 0 to 65535 in ASCII digits without leading zeros."""
    number = port.try_cast("int")
    return number.cast("string").eqNullSafe(port) & number.between(0, MAX_PORT)
