"""Rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int) -> Column:
    """Round half away from zero to ``places`` decimals.

    Spark's ``round`` works on the shortest decimal text of the double, so
    2.675 rounds to 2.68 as a person would expect.  Non-finite values have no
    meaningful rounding and become NULL.
    """
    finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
    return F.when(finite, F.round(col, places))
