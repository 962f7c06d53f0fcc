"""Rounding as the dashboard shows errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_half_even(c: Column) -> Column:
    """Nearest integer to x * 100 in double precision, halves to even, over 100.

    So 1.015 gives 1.01 (its double lies below 1.015) and 0.125 gives 0.12.
    Spark's ``round`` and ``bround`` work on the decimal value and give 1.02.
    """
    return F.rint(c * F.lit(100.0)) / F.lit(100.0)
