"""Numeric guards and thresholds that are exact at the boundary."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(value: Column) -> Column:
    """Return the value as a double, or null if it is null, NaN or infinite."""
    number = value.cast("double")
    return F.when(F.abs(number) < math.inf, number)


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert a share to its intended exact fraction, such as 7/100 for 0.07.

    In floating point, 0.07 * 100 exceeds 7, which would exclude a count exactly at the threshold.
    """
    return Fraction(share).limit_denominator(10**12)


def ceil_share(total: Column, share: float | Fraction) -> Column:
    """Compute ``ceil(total * share)`` for a non-negative integer total using integer arithmetic."""
    numerator, denominator = as_fraction(share).as_integer_ratio()
    scaled = total.cast("long") * numerator + (denominator - 1)
    return F.call_function("div", scaled, F.lit(denominator))


def exceeds_share(part: Column, total: Column, share: float | Fraction) -> Column:
    """Check whether ``part`` is strictly greater than ``share`` of ``total``."""
    numerator, denominator = as_fraction(share).as_integer_ratio()
    return part * denominator > total * numerator


@dataclass(frozen=True)
class Support:
    """Minimum support for a frequent port set: a share of all scanners, clamped to count bounds."""

    share: float = 0.0
    at_least: int = 1
    at_most: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(f"The share must be from 0 to 1, got {self.share}.")
        if self.at_least < 1 or (
            self.at_most is not None and self.at_most < self.at_least
        ):
            raise ValueError(f"Need 1 <= at_least <= at_most, got {self}.")

    def min_count(self, population: Column) -> Column:
        """Return the minimum support count for the given population size."""
        count = F.greatest(ceil_share(population, self.share), F.lit(self.at_least))
        return count if self.at_most is None else F.least(count, F.lit(self.at_most))


# 0.5% of all scanners, capped at 5000, so low-volume days get a lower threshold.
DEFAULT_SUPPORT = Support(share=0.005, at_most=5000)
