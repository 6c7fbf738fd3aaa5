"""Phrases whose words stand together more often than chance would have it.

Phrases are counted by dynamic itemset counting.  The texts are dealt into
shards, which are scanned in turn, again and again.  Single words are counted
from the first scan on.  A longer phrase is counted as soon as the phrases
without its last and without its first word have both been seen often enough,
and until every shard has been scanned once since then.  So phrases of several
lengths are counted in one scan, and what comes together from rare parts is
never counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from swapyard.llm.storage import stored
from swapyard.llm.words import Words, bounded, byte_table

SHARDS = 2
SPACES, BREAKS = byte_table(b" \t"), byte_table(b".,;:!?\n\x0b\x0c\r")
UNKNOWN = "und"
#: The filter has so many bits per phrase that can be frequent, within bounds
#: (as powers of two).  A full filter costs time and changes no result.
ROOM, LEAST_BITS, MOST_BITS = 16, 18, 29
BUCKET_BITS = 32_768


@dataclass
class Filter:
    """Hashes of all phrases that can be parts of longer ones.  It never
    misses one; the few that it has by chance are counted in vain."""

    power: int = LEAST_BITS
    bits: np.ndarray = field(default_factory=lambda: np.zeros((1 << LEAST_BITS) // 8, np.uint8))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - self.power)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def with_all(self, hashes: DataFrame) -> Filter:
        """The filter with the values of column ``hash`` added.  It has a
        fixed size, and so has what is collected here."""
        at = F.shiftrightunsigned("hash", 64 - self.power) + 1
        found = hashes.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
        bits = self.bits.copy()
        for row in found.toLocalIterator():
            first = (row.bucket - 1) * BUCKET_BITS // 8
            bits[first : first + BUCKET_BITS // 8] |= np.frombuffer(row.bits, np.uint8)
        return Filter(self.power, bits)


def mixed(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Hashes of phrases, each with one more word."""
    out = (hashes ^ more) * np.uint64(0x9E3779B97F4A7C15)
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


@F.pandas_udf(LongType())
def phrase_hash(keys: pd.Series) -> pd.Series:
    """The hash of a phrase and its language, as the scans compute it."""
    parts = keys.str.split("\t", n=1)
    rows = np.repeat(np.arange(len(keys)), words := parts.str[0].str.count(" ") + 1)
    place = np.arange(len(rows)) - np.repeat(np.cumsum(words) - words, words)
    own = word_hashes(pa.array([word for phrase in parts.str[0] for word in phrase.split(" ")], pa.string()))
    hashes = word_hashes(pa.array(parts.str[1], pa.string()))
    for at in range(max(words, default=0)):
        hashes[rows[place == at]] = mixed(hashes[rows[place == at]], own[place == at])
    return pd.Series(hashes.view(np.int64))


def counted_phrases(batch: pa.RecordBatch, longest: int, words_too: bool, now: Filter | None, before: Filter | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that are active in a scan: those whose parts are
    in the filter ``now`` and were not all there a cycle ago (``before``).  A
    key is a phrase, a tab and its language."""
    texts, coded = Words(batch.column(0), SPACES, BREAKS), batch.column(1).dictionary_encode()
    codes, size = texts.codes, len(texts.distinct)
    langs = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)[texts.rows]

    def counts(at: np.ndarray, length: int) -> pa.RecordBatch:
        """How often each phrase of a length stands at the given positions."""
        ids = langs[at]
        for place in range(length):
            ids, distinct = pd.factorize(ids * size + codes[at + place])
        first = np.zeros(len(distinct), np.int64)
        first[ids[::-1]] = at[::-1]
        words = [texts.distinct.take(pa.array(codes[first + place])) for place in range(length)]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string())) if length > 1 else words[0]
        keys = pc.binary_join_element_wise(phrases.cast(pa.string()), coded.dictionary.take(pa.array(langs[first])).cast(pa.string()), "\t")
        return pa.RecordBatch.from_arrays([keys, pa.array(np.bincount(ids, minlength=len(distinct)))], names=["key", "n"])

    if words_too and len(codes):
        yield counts(np.arange(len(codes)), 1)
    if now is None or not len(codes):
        return
    own = word_hashes(texts.distinct)[codes]
    # Where phrases start whose parts are all frequent, their hashes, and whether that was so a cycle ago.
    at, hashes, old = np.arange(len(codes)), mixed(word_hashes(coded.dictionary)[langs], own), np.full(len(codes), before is not None)
    for length in range(2, longest + 1):
        frequent = now.has(hashes)
        at, hashes, old = at[frequent], hashes[frequent], old[frequent]
        if before:
            old = old & before.has(hashes)
        pairs = np.flatnonzero(np.diff(at) == 1)
        pairs = pairs[texts.pieces[at[pairs]] == texts.pieces[at[pairs] + length - 1]]
        at, hashes, old = at[pairs], mixed(hashes[pairs], own[at[pairs] + length - 1]), old[pairs] & old[pairs + 1]
        if not len(at):
            return
        if not old.all():
            yield counts(at[~old], length)


def frequent_phrases(docs: DataFrame, least: int = 100, longest: int = 5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur at least ``least``
    times in a language, as ``lang``, ``phrase``, ``words`` and ``n``, and the
    number of ``words`` of each ``lang``."""
    texts = docs.select(
        F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.pmod(F.xxhash64(id_col), F.lit(shards)).alias("shard")
    )
    context = docs.sparkSession.sparkContext
    phrase, lang = F.substring_index("key", "\t", 1), F.expr("substring(key, locate('\t', key) + 1)")
    # One filter for every scan: what had been frequent before it.
    filters: list[Filter | None] = [None]
    open_counts, complete, totals = None, [], None
    scan = 0
    while True:
        now, before = filters[scan], filters[scan - shards] if scan >= shards else None
        sent = context.broadcast((now, before))

        def counted(parts: Iterator[pa.RecordBatch], sent=sent, words_too=scan < shards) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for some in bounded(part, 0):
                    yield from counted_phrases(some, longest, words_too, *sent.value)

        found = texts.where(F.col("shard") == scan % shards).select("text", "lang").mapInArrow(counted, "key string, n long").withColumn("since", F.lit(scan))
        both = found if open_counts is None else found.unionByName(open_counts)
        merged = stored(both.groupBy("key").agg(F.sum("n").alias("n"), F.min("since").alias("since")), "phrases")
        ended, frequent = F.col("since") == scan - shards + 1, F.col("n") >= least
        complete.append(merged.where(ended & frequent).select("key", "n"))
        open_counts = merged.where(~ended)
        if scan == 0:
            tokens = merged.agg(F.sum("n")).first()[0] or 0
            power = min(MOST_BITS, max(LEAST_BITS, (ROOM * shards * tokens // least).bit_length()))
            now = Filter(power, np.zeros((1 << power) // 8, np.uint8))
        if scan == shards - 1:
            totals = stored(merged.where(~phrase.contains(" ")).groupBy(lang.alias("lang")).agg(F.sum("n").alias("words")), "word-totals")
        # The longest phrases are no part of others; with them here, the texts would be scanned once more for nothing.
        parts = merged.where(frequent & (F.size(F.split(phrase, " ")) < longest))
        filters.append(now.with_all(parts.select(phrase_hash("key").alias("hash"))))
        sent.unpersist()
        scan += 1
        if scan >= shards:
            if scan > shards:
                filters[scan - shards - 1] = None
            cycle_ago = filters[scan - shards]
            if np.array_equal(filters[scan].bits, cycle_ago.bits if cycle_ago else np.zeros_like(filters[scan].bits)):
                break
    # Phrases that first stood in a later shard than the one from which they were counted.
    every = open_counts.where(frequent).select("key", "n")
    for some in complete:
        every = every.union(some)
    return stored(every.select(lang.alias("lang"), phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("words"), "n"), "frequent-phrases"), totals


def collocations(
    docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, absorb: int = 100, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", shards: int = SHARDS
) -> DataFrame:
    """The ``top`` collocations of every language: ``lang``, ``rank`` (from 1),
    ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its two
    parts), ``n`` (all words of the language) and ``score``.

    Words are separated by spaces and tabs; phrases do not reach over a line
    end or one of ``.,;:!?``.  A-Z are lower-cased.  A phrase of 2 to
    ``longest`` words that occurs ``least`` times is scored by how often it
    stands there against what its parts would give by chance,
    ``1000 a n / (l r)`` rounded down, at the cut where that is least (the
    first of such cuts).  Phrases give way to a longer one around them that
    occurs at least ``absorb`` percent as often.  Ties go to the more frequent
    phrase, then to the first by its bytes.

    Null texts are empty, a null language is ``und``, repeated rows count
    again, texts are read whole, and no texts give no rows.
    """
    frequent, totals = frequent_phrases(docs, least, longest, id_col, text_col, lang_col, shards)
    words = F.split("phrase", " ")
    some = lambda first, count: F.array_join(F.slice(words, first, count), " ")
    longer = frequent.where("words > 2")
    around = longer.select("lang", F.explode(F.array(some(F.lit(1), F.col("words") - 1), some(F.lit(2), F.col("words") - 1))).alias("phrase"), "n")
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    candidates = frequent.where("words > 1").join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {absorb} * n")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "words", F.col("n").alias("a"), cut)
    cuts = cuts.select("lang", "phrase", "a", "cut", some(F.lit(1), F.col("cut")).alias("left"), some(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    count = lambda part, name: frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    known = cuts.join(count("left", "l"), ["lang", "left"]).join(count("right", "r"), ["lang", "right"]).join(totals.withColumnRenamed("words", "n"), "lang")
    # Products of three counts need more than 64 bits.
    scored = known.withColumn("score", F.expr("(cast(a as decimal(18)) * cast(n as decimal(18)) * 1000BD) div (cast(l as decimal(18)) * cast(r as decimal(18)))"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
