"""Near duplicates by SimHash fingerprints and deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.components import connected_components
from swapyard.llm.storage import LOCATOR, stored, with_locator

BITS = 64
#: Buckets of up to so many fingerprints are compared pair by pair; larger
#: ones are cut further by a second deleted bit.
PAIRED = 32
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of a UTF-8 text: A-Z lower-cased, words split at ASCII white
    space, XXH64 of every run of ``shingle`` words (repeats count again; a
    shorter text is one run).  A bit is 1 if over half the hashes set it.  A
    text without words gives 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) >= shingle else iter([words])
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), seed) for run in runs)
    counts, total = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, 1 << 16), np.uint64)):
        bits = np.unpackbits(block.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(counts * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every row; a null
    text counts as empty."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            prints = [fingerprint(text or b"", shingle, seed) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(batches, f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _variants(prints: DataFrame) -> DataFrame:
    """The index: each half of a fingerprint with one of its 32 bits deleted.
    Of two fingerprints that differ in at most two bits, one half differs in
    at most one, so they share a ``signature``."""
    half = "(shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L)"
    return prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit")).select(
        "fingerprint", "bit", F.expr(f"shiftleft(cast(bit as long), 32) | ({half} & ~shiftleft(1L, bit % 32))").alias("signature")
    )


def _shared_variants(prints: DataFrame) -> DataFrame:
    """``fingerprint``, ``signature`` and ``bit`` of the variants that several
    fingerprints have, and ``n``, how many have it."""
    # 64 rows come from each fingerprint, so they are spread before they are made.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = _variants(prints.repartition(tasks, F.hash("fingerprint")))
    shared = variants.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    # The planner takes the variants to be as small as the fingerprints and would broadcast them through the driver.
    return variants.join(shared.hint("merge"), "signature")


def _without_two_bits(members: DataFrame) -> DataFrame:
    """Links inside large buckets.  Deleting a second bit leaves at most four
    fingerprints together, all within two bits of each other.  Pairs that
    differ in both halves meet under the deleted bit of the lower half; pairs
    with one half equal meet under that half's first bit and two bits of the
    other half."""
    other = "sequence(if(bit < 32, 32, 0), if(bit < 32, 63, 31))"
    one = f"if(bit < 32, transform({other}, b -> shiftleft(1L, bit) | shiftleft(1L, b)), array())"
    two = f"if(bit % 32 = 0, flatten(transform({other}, a -> transform(filter({other}, b -> b > a), b -> shiftleft(1L, a) | shiftleft(1L, b)))), array())"
    deleted = members.select("fingerprint", F.explode(F.expr(f"concat({one}, {two})")).alias("gone"))
    groups = deleted.groupBy("gone", F.expr("fingerprint & ~gone").alias("rest")).agg(F.collect_set("fingerprint").alias("same"))
    return groups.where(F.size("same") > 1).select(F.array_min("same").alias("u"), F.explode("same").alias("v")).where("u != v")


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` between distinct fingerprints such that two of them
    are connected if and only if a chain of steps of at most two differing
    bits leads from one to the other."""
    members = stored(_shared_variants(prints), "signatures")
    small = members.where(F.col("n") <= PAIRED).select("signature", "fingerprint")
    pairs = (
        small.withColumnRenamed("fingerprint", "u")
        .join(small.withColumnRenamed("fingerprint", "v").hint("merge"), "signature")
        .where("u < v and bit_count(u ^ v) <= 2")
        .select("u", "v")
    )
    return pairs.union(_without_two_bits(members.where(F.col("n") > PAIRED))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest ``doc_id`` that can be reached
    over links of at most two differing fingerprint bits.

    Copies collapse into one fingerprint before any join, so a group of
    copies of any size costs one row there.  Texts that are null, empty or
    blank share fingerprint 0 and are linked like any others; a null
    ``doc_id`` never names a component unless it has no other; repeated rows
    each keep their row; an empty table gives no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle, seed), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = connected_components(near_links(firsts.select("fingerprint")))
    classes = firsts.join(linked, firsts.fingerprint == linked.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(lowest, "component").select("fingerprint", "component_id")
    # Ids can be many times larger than their file, from whose size the planner would broadcast them.
    return prints.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one document of each component, the one with the
    smallest id (a null id is larger than any other; of repeated rows, the
    first stored one).  Columns are unchanged."""
    located = with_locator(docs)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(LOCATOR).alias("locator"))
    groups = near_duplicates(located.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle, seed)
    gone = groups.where("doc_id != component_id").select(F.col("doc_id.locator").alias(LOCATOR))
    return located.join(gone, LOCATOR, "left_anti").select(*docs.columns)
