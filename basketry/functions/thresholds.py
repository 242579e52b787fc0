"""Integer threshold arithmetic, so rounding never excludes a count exactly at the threshold."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import call_function, floor, lit, log2

BUCKETS_PER_DOUBLING = 4


def validate_min_support(min_support: int) -> None:
    """Reject a support below 1, which would make itemsets that never occur frequent."""
    if min_support < 1:
        raise ValueError(f"support must be at least 1, not {min_support}")


def min_support_from_fraction(n_baskets: int, fraction: float) -> int:
    """Return the smallest positive count that is at least ``fraction`` of ``n_baskets``."""
    return max(1, math.ceil(_to_exact_fraction(fraction) * n_baskets))


def min_count_for_fraction(total: Column, fraction: float) -> Column:
    """Return the smallest count that is at least ``fraction`` of ``total``."""
    ratio = _to_exact_fraction(fraction)
    scaled = total * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def meets_min_fraction(count: Column, total: Column, fraction: float) -> Column:
    """Check whether ``count`` is at least ``fraction`` of ``total``."""
    ratio = _to_exact_fraction(fraction)
    return count * ratio.denominator >= total * ratio.numerator


def log_scale_bucket(count: Column | str) -> Column:
    """Map a positive count to a log-scale bucket from 0 to 252."""
    return floor(log2(count) * BUCKETS_PER_DOUBLING)


def _to_exact_fraction(value: float) -> Fraction:
    """Convert a float to a fraction without floating-point error, e.g. 0.07 to 7/100."""
    return Fraction(value).limit_denominator(10**9)
