"""Ordered scans per key that stay parallel under heavy key skew.

Many operators walk each station's rows in time order: the previous row's
value (lag), a running total, the last non-null value carried forward, a
running maximum.  ``Window.partitionBy(station)`` would put a station's whole
history into one task, and the busiest station can hold a large share of all
rows.

Instead the rows are split into contiguous buckets of the ordering (time
ranges, or ranges of ``seq``) of one fixed width: an hour, or 65,536
consecutive ``seq`` numbers.  The rule is the same for every key and every
amount of data.  One shuffle by ``(key, bucket)`` feeds a window inside each
bucket, so no task needs more than one bucket of one key, however long or
uneven a station's history is.
Each bucket is reduced to a one-row summary (its last row, total, maximum,
last non-null value); a second window over the summaries of a key, which is
orders of magnitude smaller than the data, gives what every bucket inherits
from the buckets before it.  The summaries are joined back on
``(key, bucket)``, the partitioning the data already has, so only the small
side moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.functions.time import MICROS_PER_SECOND

BUCKET = "_bucket"

DEFAULT_BUCKET_S = 3600
DEFAULT_SEQ_BUCKET = 1 << 16


def by_time(col: str, bucket_s: int = DEFAULT_BUCKET_S) -> Column:
    """Time buckets of ``col``, ``bucket_s`` seconds wide."""
    return time_bucket_of(col, bucket_s)


def by_seq(col: str = "seq", width: int = DEFAULT_SEQ_BUCKET) -> Column:
    """Ranges of ``width`` consecutive ``seq`` numbers."""
    return seq_bucket_of(col, width)


def time_bucket_of(col: str, bucket_s: int = DEFAULT_BUCKET_S) -> Column:
    """Fixed-width time bucket index of a timestamp column."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(bucket_s * MICROS_PER_SECOND))


def seq_bucket_of(col: str = "seq", width: int = DEFAULT_SEQ_BUCKET) -> Column:
    """Fixed-width range index of a ``seq`` column."""
    return F.floor(F.col(col) / F.lit(width))


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket,
    *,
    lags: Sequence[str] = (),
    running_sums: Mapping[str, Column] | None = None,
    running_max_before: Mapping[str, Column] | None = None,
    carry_forward: Mapping[str, Column] | None = None,
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Add scan columns to ``df``.

    ``bucket`` (see ``by_time`` and ``by_seq``) must not decrease along
    ``order`` within a key.

    * ``lags``: for each column ``c``, ``prev_c`` is its value on the previous
      row of the key (NULL on the first row).
    * ``running_sums``: ``name`` is the sum of the expression over the rows of
      the key up to and including this one (NULL values count as 0).
    * ``running_max_before``: ``name`` is the maximum of the expression over
      the earlier rows of the key (NULL on the first row).
    * ``carry_forward``: ``name`` is the expression's last non-null value at or
      before this row (NULL until the first one).

    ``distinct_on`` keeps one row per key and these columns, which must
    determine the bucket (copies of a row): the de-duplication runs inside
    the scan's own shuffle instead of needing one of its own.
    """
    original = set(df.columns)
    running_sums = dict(running_sums or {})
    running_max_before = dict(running_max_before or {})
    carry_forward = dict(carry_forward or {})
    keys = list(keys)
    part = keys + [BUCKET]
    order_cols = [F.col(c) for c in order]

    pre = df.filter(F.col(keys[0]).isNotNull()).withColumn(BUCKET, bucket)
    for name, expr in {**running_sums, **running_max_before, **carry_forward}.items():
        pre = pre.withColumn("_in_" + name, expr)
    d = pre.repartition(*[F.col(c) for c in part])
    if distinct_on:
        d = d.dropDuplicates(part + list(distinct_on))

    w = Window.partitionBy(*part).orderBy(*order_cols)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    x = d.withColumn("_pos", F.row_number().over(w))
    for c in lags:
        x = x.withColumn("_lag_" + c, F.lag(c).over(w))
    for name in running_sums:
        x = x.withColumn("_loc_" + name, F.sum("_in_" + name).over(upto))
    for name in running_max_before:
        x = x.withColumn("_loc_" + name, F.max("_in_" + name).over(before))
    for name in carry_forward:
        x = x.withColumn("_loc_" + name, F.last("_in_" + name, ignorenulls=True).over(upto))

    rank = F.struct(*order_cols)
    aggs = []
    if lags:
        aggs.append(F.max_by(F.struct(*[F.col(c) for c in lags]), rank).alias("_last"))
    for name in running_sums:
        aggs.append(F.sum("_in_" + name).alias("_tot_" + name))
    for name in running_max_before:
        aggs.append(F.max("_in_" + name).alias("_tot_" + name))
    for name in carry_forward:
        src = F.col("_in_" + name)
        aggs.append(F.max_by(src, F.when(src.isNotNull(), rank)).alias("_tot_" + name))
    # The summary's aggregates are decomposable, so they are computed from the
    # rows before the shuffle and combine partially on the map side; only a
    # running sum over rows that still hold copies needs the de-duplicated rows.
    summary = (d if distinct_on and running_sums else pre).groupBy(*part).agg(*aggs)

    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(c) for c in part]
    if lags:
        carried.append(F.lag("_last").over(wb).alias("_carry_last"))
    for name in running_sums:
        carried.append(F.sum("_tot_" + name).over(earlier).alias("_carry_" + name))
    for name in running_max_before:
        carried.append(F.max("_tot_" + name).over(earlier).alias("_carry_" + name))
    for name in carry_forward:
        carried.append(F.last("_tot_" + name, ignorenulls=True).over(earlier).alias("_carry_" + name))
    summary = summary.select(*carried)

    x = x.join(summary, part, "left")
    for c in lags:
        x = x.withColumn(
            "prev_" + c, F.when(F.col("_pos") == 1, F.col("_carry_last." + c)).otherwise(F.col("_lag_" + c))
        )
    for name in running_sums:
        x = x.withColumn(name, F.coalesce(F.col("_carry_" + name), F.lit(0)) + F.coalesce(F.col("_loc_" + name), F.lit(0)))
    for name in running_max_before:
        x = x.withColumn(name, F.greatest(F.col("_carry_" + name), F.col("_loc_" + name)))
    for name in carry_forward:
        x = x.withColumn(name, F.coalesce(F.col("_loc_" + name), F.col("_carry_" + name)))
    outputs = {"prev_" + c for c in lags} | set(running_sums) | set(running_max_before) | set(carry_forward)
    internal = [c for c in x.columns if c.startswith("_") and c not in original and c not in outputs]
    return x.drop(*internal)
