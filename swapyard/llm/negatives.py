"""Hard negatives for contrastive training, mined by exact scores.

Vectors are whole numbers.  A candidate is stored by bit planes: byte ``g`` of
a plane holds that bit of eight neighbouring components.  For each such group
of an anchor, a table holds the sum of every subset of its eight components,
so one lookup by a candidate's byte multiplies eight components by one bit.
Lookups are summed over the groups and shifted together over the planes, which
gives the inner product exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapyard.llm.storage import stored

#: Candidates and anchors that are scored against each other in one group.
CANDIDATES, ANCHORS = 8192, 1024
#: Anchors whose tables are in use at once; they fit a core's cache.
AT_ONCE = 128
GROUP = 8
#: Components must be smaller, so that scores of 4,096 dimensions fit 64 bits.
LARGEST = 1 << 18


def bit_planes(vector: np.ndarray) -> bytes:
    """A vector's two's complement bits, the sign's plane first, each plane
    with one byte for eight components."""
    width = int(max(vector.max(initial=0), -1 - vector.min(initial=0))).bit_length() + 1
    bits = (vector[None, :] >> np.arange(width)[::-1, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little").tobytes()


def plane_array(planes: list[bytes], groups: np.ndarray) -> np.ndarray:
    """The planes of many vectors as one array by plane, group and vector.
    Shorter vectors get zeros; narrower ones repeat their sign."""
    widths = np.array([len(x) for x in planes]) // np.maximum(groups, 1)
    out = np.zeros((max(1, widths.max(initial=0)), groups.max(initial=0), len(planes)), np.uint8)
    for width, group in set(zip(widths.tolist(), groups.tolist())):
        same = np.flatnonzero((widths == width) & (groups == group))
        if group:
            own = np.frombuffer(b"".join(planes[i] for i in same), np.uint8).reshape(len(same), width, group).transpose(1, 2, 0)
            out[-width:, :group, same] = own
            out[:-width, :group, same] = own[:1]
    return out


def smallest_type(largest: int) -> type:
    return next(kind for kind in (np.int16, np.int32, np.int64) if largest <= np.iinfo(kind).max)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every group of eight components, the sums of all 256 subsets, by
    group, subset and anchor."""
    count, width = anchors.shape
    parts = anchors.T.reshape(width // GROUP, GROUP, 1, count)
    tables = np.zeros((width // GROUP, 1 << GROUP, count), smallest_type(int(np.abs(anchors).sum(axis=1).max(initial=0))))
    for bit in range(GROUP):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + parts[:, bit]
    return tables


def exact_scores(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    tables = subset_sums(anchors)
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << planes.shape[0]
    total = np.zeros((planes.shape[2], len(anchors)), smallest_type(largest))
    part = np.empty(total.shape, tables.dtype)
    looked_up = np.empty_like(part)
    for at, plane in enumerate(planes):
        part[:] = 0
        for table, group in zip(tables, plane):
            part += np.take(table, group, axis=0, out=looked_up, mode="clip")
        total <<= 1
        if at:
            total += part
        else:
            total -= part
    return total


def first_of_each(groups: np.ndarray, count: int) -> np.ndarray:
    """Which rows are among the first ``count`` of their group; groups are sorted."""
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups)))) < count


class Cell:
    """Some anchors and some candidates, in the order of their ids."""

    def __init__(self, table: pa.Table):
        rows = table.to_pandas().sort_values("id", ignore_index=True)
        codes = pd.factorize(rows["label"])[0]
        asks = rows["asks"].to_numpy(bool)
        self.anchors, self.candidates = rows[asks], rows[~asks]
        self.anchor_labels, self.labels = codes[asks], codes[~asks]
        self.ids = self.candidates["id"].to_numpy()
        self.planes = plane_array(self.candidates["planes"].tolist(), self.candidates["groups"].to_numpy(np.int64))
        width = max(self.planes.shape[1], int(self.anchors["groups"].max() if len(self.anchors) else 0))
        self.planes = np.pad(self.planes, ((0, 0), (0, width - self.planes.shape[1]), (0, 0)))
        self.vectors = np.zeros((len(self.anchors), width * GROUP), np.int64)
        for at, vector in enumerate(self.anchors["vector"]):
            self.vectors[at, : len(vector)] = vector

    def positives(self, count: int) -> Iterator[pa.RecordBatch]:
        """The best candidates of each anchor's own label."""
        for label in np.unique(self.anchor_labels):
            same = np.flatnonzero(self.labels == label)
            for own in np.array_split(asking := np.flatnonzero(self.anchor_labels == label), -(-len(asking) // AT_ONCE)):
                scores = exact_scores(self.planes[:, :, same], self.vectors[own])
                ids = self.anchors["id"].to_numpy()[own]
                at, anchor = np.nonzero(self.ids[same][:, None] != ids)
                # One number orders by score, then by the smaller id.
                keys = np.full(scores.shape, np.iinfo(np.int64).min)
                keys[at, anchor] = scores[at, anchor].astype(np.int64) * len(same) + (len(same) - 1 - at)
                best = np.argpartition(keys, -min(count, len(same)), axis=0)[-count:] if len(same) else np.zeros((0, len(own)), int)
                anchor, best = np.tile(np.arange(len(own)), len(best)), best.ravel()
                real = self.ids[same][best] != ids[anchor]
                anchor, best = anchor[real], best[real]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[anchor]), pa.array(self.ids[same][best]), pa.array(scores[best, anchor].astype(np.int64))], names=["anchor_id", "positive_id", "score"]
                )

    def negatives(self, count: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
        """For each positive of an anchor, the best candidates of other labels
        whose score is within the given percentages of the positive's."""
        for first in range(0, len(self.anchors), AT_ONCE):
            some = self.anchors.iloc[first : first + AT_ONCE]
            scores = exact_scores(self.planes, self.vectors[first : first + AT_ONCE])
            known = [[(x["score"], x["id"]) for x in positives] for positives in some["positives"]]
            least = np.array([min(-(-low * s // 100) for s, _ in x) for x in known])
            most = np.array([max(high * s // 100 for s, _ in x) for x in known])
            other = self.labels[:, None] != self.anchor_labels[None, first : first + AT_ONCE]
            at, anchor = np.nonzero((scores >= least) & (scores <= most) & other)
            score = scores[at, anchor].astype(np.int64)
            order = np.lexsort((at, -score, anchor))
            at, anchor, score = at[order], anchor[order], score[order]
            for place in range(max(map(len, known), default=0)):
                own = np.array([x[place] if place < len(x) else (-1, 0) for x in known])
                has = np.array([place < len(x) for x in known])[anchor]
                fits = np.flatnonzero(has & (low * own[anchor, 0] <= 100 * score) & (100 * score <= high * own[anchor, 0]))
                fits = fits[first_of_each(anchor[fits], count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (some["id"].to_numpy()[anchor[fits]], own[anchor[fits], 1], own[anchor[fits], 0], self.ids[at[fits]], score[fits])],
                    names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                )


def packed(vectors: DataFrame, is_anchor: Column, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """``id``, ``label``, ``asks`` (whether it is an anchor), ``vector`` in
    whole numbers, and its bit ``planes`` of so many ``groups``."""
    usable = F.forall(F.col(vector_col), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & usable)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("string").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")

    @F.pandas_udf("binary")
    def planes(whole_vectors: pd.Series) -> pd.Series:
        return whole_vectors.map(lambda vector: bit_planes(np.asarray(vector, np.int64)))

    return rows.select("*", planes("vector").alias("planes"), F.ceil(F.size("vector") / GROUP).cast("int").alias("groups"))


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels whose score is from
    ``low`` to ``high`` percent of the positive's: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``.

    A component ``x`` counts as ``floor(scale * x)``; a score is the inner
    product, and ties go to the smaller id.  All anchors are compared with all
    rows, in groups of bounded size, whatever their labels.

    Rows without id, label or vector take no part, nor do those with a null,
    NaN or infinite component or one that is 262,144 or more after scaling.
    Missing components of shorter vectors are zero.  Of rows with the same id
    the least by label and vector counts.  A positive without a fitting
    negative gives no row, nor does an empty table.
    """
    rows = stored(packed(vectors, is_anchor, id_col, vector_col, label_col, scale), "vectors")
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("anchors")).first()
    across, down = max(1, -(-sizes.rows // CANDIDATES)), max(1, -(-sizes.anchors // ANCHORS))
    part = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    all_of = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))
    no_positives = F.array().cast("array<struct<score:long,id:long>>")
    columns = ["id", "label", "planes", "groups"]
    candidates = rows.select(all_of(down).alias("down"), part(across).alias("across"), *columns, F.lit(None).cast("array<long>").alias("vector"), F.lit(False).alias("asks"), no_positives.alias("positives"))

    def cells(anchors: DataFrame) -> DataFrame:
        asking = anchors.select(part(down).alias("down"), all_of(across).alias("across"), "id", "label", F.lit(None).cast("binary").alias("planes"), "groups", "vector", F.lit(True).alias("asks"), "positives")
        return candidates.union(asking).groupBy("down", "across")

    def best_positives(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(Cell(table).positives(positives), POSITIVE)

    def best_negatives(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(Cell(table).negatives(negatives, low, high), NEGATIVE)

    anchors = rows.where("asks")
    found = cells(anchors.withColumn("positives", no_positives)).applyInArrow(best_positives, "anchor_id long, positive_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id"))
    best = found.withColumn("place", place).where(F.col("place") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("score", F.col("positive_id").alias("id"))).alias("positives"))
    known = stored(anchors.join(best, "id"), "anchors")
    mined = cells(known).applyInArrow(best_negatives, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return mined.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


POSITIVE = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "score")])
NEGATIVE = pa.schema([(name, pa.int64()) for name in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")])
