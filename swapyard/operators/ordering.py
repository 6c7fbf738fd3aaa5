"""Ordering helpers shared by the series and newest-value operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIME_ORDER = ("created_at", "seq")


def last_row(df: DataFrame, keys: Sequence[str], order: Sequence[str] = TIME_ORDER) -> DataFrame:
    """The newest row per key by ``order`` (whole rows, never merged).

    ``max_by`` keeps one candidate per key in each task before the shuffle,
    so a key with very many rows costs one row per task, not a sort of all
    of them.
    """
    others = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return newest.select(*keys, *[F.col("_row." + c).alias(c) for c in others])


def with_rank(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number the rows of each key from 1 by ``order``, which must tell all
    of them apart.

    The rows are dealt out in ranges of equal size, whatever their keys, and
    numbered inside their range; what a key has in earlier ranges is added.
    So a key with very many rows is no single task.  The ranges are
    checkpointed: a lost executor must not draw them anew.
    """
    by = [F.col(c) for c in (*keys, *order)]
    placed = df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of such an id are the range, the lower ones the place in it.
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy(*keys, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_part", (F.col("_first") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).alias("_zero"))
    return placed.join(parts, [*keys, "_part"]).withColumn(name, (F.col("_id") - F.col("_zero") + 1).cast("int")).drop("_id", "_part", "_zero")
