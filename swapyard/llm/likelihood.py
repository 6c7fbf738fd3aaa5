"""How likely texts are under a backoff model of word pairs.

The model is Katz's: a pair that was seen gets its frequency after the first
word, lowered by Good and Turing's estimate; what this leaves is dealt out
over all other words by their own frequency, by a weight that makes the
probabilities after each word add up to one.

Texts are held in shards.  A shard sends each of its distinct words, pairs and
first words once, by the range its hash is in; there the counts of all shards
are added up, and every shard gets the sums of what it sent, in the same
order.  So no table of the model has to fit anywhere as a whole, and a word in
every text is one row per shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swapyard.llm.storage import stored
from swapyard.llm.words import AT_ONCE, Words, bounded, byte_table

SPACES = byte_table(b" \t\n\x0b\x0c\r")
#: Stands for the end of a text; no word is a space.
END = pd.util.hash_array(np.array([" "], object))[0]
#: Pairs seen more often than this keep their whole frequency.
DISCOUNTED = 5
#: Pairs are told apart by 56 bits: of a trillion, one in 70,000 shares its
#: count with another.
PAIR_BITS = np.uint64(~0xFF & 0xFFFF_FFFF_FFFF_FFFF)
WORD, PAIR, FIRST = "word", "pair", "first"
#: Shards whose distinct words and pairs are added up together.
RANGE_SHARDS = 2


def squeezed(numbers: np.ndarray) -> bytes:
    """Numbers in few bytes: sorted by the place of their bytes, then packed."""
    wide = np.ascontiguousarray(numbers, np.uint64)
    return zstandard.compress(wide.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def widened(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def encoded(batch: pa.RecordBatch) -> dict:
    """Some texts as one shard: their words' hashes and each text's tokens."""
    texts = Words(batch.column(1), SPACES)
    sizes = np.bincount(texts.rows, minlength=batch.num_rows) + 1
    codes = np.zeros(sizes.sum(), np.int64)
    inside = np.ones(len(codes), bool)
    inside[np.cumsum(sizes) - 1] = False
    codes[inside] = texts.codes + 1
    words = np.append(END, pd.util.hash_array(texts.distinct.to_numpy(zero_copy_only=False), categorize=False)).astype(np.uint64)
    return {"ids": batch.column(0).to_pylist(), "learn": batch.column(2).to_pylist(), "sizes": sizes.tolist(), "words": squeezed(words), "codes": squeezed(codes)}


class Shard:
    """A shard's tokens with what it sends and gets back."""

    def __init__(self, row: dict):
        self.sizes, self.words, self.codes = np.array(row["sizes"]), widened(row["words"]), widened(row["codes"]).astype(np.int64)
        self.learn = np.repeat(np.array(row["learn"], bool), self.sizes)
        # The first word of a text follows the end of another.
        self.before = np.append(0, self.codes[:-1])
        self.order = np.argsort(self.words)
        self.place = np.argsort(self.order)
        pairs = (self.words[self.before] * np.uint64(0x9E3779B97F4A7C15) ^ self.words[self.codes]) * np.uint64(0xD6E8FEB86659FD93)
        pairs &= PAIR_BITS
        self.pairs, self.first_at, self.pair = np.unique(pairs, return_index=True, return_inverse=True)

    def counts(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """Its words and its pairs with how often it teaches them."""
        words = np.bincount(self.place[self.codes[self.learn]], minlength=len(self.words))
        return {WORD: (self.words[self.order], words[None]), PAIR: (self.pairs, np.bincount(self.pair[self.learn], minlength=len(self.pairs))[None])}

    def scores(self, sums: dict, first: dict, total: int, distinct: int, factors: np.ndarray) -> dict:
        """Each text's scores but for the weights of unseen pairs.  These are
        asked for: ``open`` has the text and the first word of such pairs.

        With them go what other shards may ask about first words: how much of
        the word frequencies their followers take up, and how many followers
        were seen once, twice and so on.  Of all shards with a pair, one
        counts it."""
        word, pair = sums[WORD][0][self.place], sums[PAIR][0]
        own = np.flatnonzero(first[PAIR] & (pair > 0))
        at, follower = self.before[self.first_at[own]], self.codes[self.first_at[own]]
        add = lambda x: np.bincount(at, x, len(word)).astype(np.int64)
        seen = np.stack([add(word[follower] + 1), *[add(pair[own] == r) for r in range(1, DISCOUNTED + 1)]])
        pair, base = pair[self.pair], np.log10((word + 1) / (total + distinct + 1))
        unseen = np.flatnonzero((pair == 0) & (word[self.before] > 0))
        asked = np.zeros(len(word), bool)
        asked[self.before[unseen]] = True
        sent_words = self.order[(asked | (seen[0] > 0))[self.order]]
        place = np.zeros(len(word), np.int64)
        place[sent_words] = np.arange(len(sent_words))
        after = np.where(pair > 0, np.log10(np.maximum(factors[np.minimum(pair, DISCOUNTED + 1)] * pair, 1e-9) / room(np.maximum(word, 1))[self.before]), base[self.codes])
        texts, starts = np.repeat(np.arange(len(self.sizes)), self.sizes), np.cumsum(self.sizes) - self.sizes
        total_of = lambda x: np.add.reduceat(x, starts).tolist()
        return {
            "known": total_of((word[self.codes] > 0).astype(np.int64)), "base": total_of(base[self.codes]), "score": total_of(after),
            "open": [squeezed(x) for x in (texts[unseen], place[self.before[unseen]], word[sent_words])],
            "messages": {FIRST: (self.words[sent_words], seen[:, sent_words])},
        }


def room(counts: np.ndarray) -> np.ndarray:
    """What the frequencies after a word are shares of.  The followers of a
    frequent word may all keep their whole counts; one more occurrence leaves
    room for others."""
    return counts + (counts > DISCOUNTED)


def weights(counts: np.ndarray, sums: np.ndarray, total: int, distinct: int, factors: np.ndarray) -> np.ndarray:
    """By how much the frequency of an unseen follower is multiplied, so that
    all probabilities after a word add up to one."""
    taken, *seen = sums
    used = counts - sum((1 - factors[r]) * r * times for r, times in enumerate(seen, 1))
    return (1 - used / room(counts)) / (1 - taken / (total + distinct + 1))


def sent(tables: dict[str, tuple[np.ndarray, np.ndarray]], ranges: int) -> list[dict]:
    """A shard's sorted keys and their values, cut by the keys' range."""
    out = []
    for kind, (keys, values) in tables.items():
        cuts = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32), np.arange(ranges + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            some = slice(cuts[part], cuts[part + 1])
            out.append({"kind": kind, "part": int(part), "keys": squeezed(np.diff(keys[some], prepend=np.uint64(0))), "counts": squeezed(values[:, some].ravel())})
    return out


SUMS = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("shard", pa.int64()), ("sums", pa.binary()), ("first", pa.binary()), ("seen", pa.list_(pa.int64()))])


def added_up(table: pa.Table) -> pa.Table:
    """The sums over all shards for what each of them sent in one range, and
    whether it is the first shard with a key.  One row also has ``seen``: the
    sum of all counts, the keys that were counted at all, once, twice and so on."""
    table = table.sort_by("shard")
    keys = [np.cumsum(widened(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
    ends = np.cumsum([len(x) for x in keys])
    distinct, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    counts = np.concatenate([widened(x).reshape(-1, len(k)) for x, k in zip(table["counts"].to_pylist(), keys)], axis=1)
    sums = np.stack([np.bincount(place, x, len(distinct)).astype(np.int64) for x in counts])
    is_first = np.zeros(len(place), bool)
    is_first[first] = True
    seen = [int(sums[0].sum()), int((sums[0] > 0).sum()), *np.bincount(np.minimum(sums[0], DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()]
    rows = zip(table["kind"].to_pylist(), table["part"].to_pylist(), table["shard"].to_pylist(), np.split(np.arange(len(place)), ends[:-1]))
    return pa.Table.from_pylist(
        [dict(zip(SUMS.names, (kind, part, shard, squeezed(sums[:, place[at]].ravel()), np.packbits(is_first[at]).tobytes(), None if i else seen))) for i, (kind, part, shard, at) in enumerate(rows)], SUMS
    )


def received(table: pa.Table) -> tuple[dict, dict]:
    """The sums that a shard got back, by kind, in the order of its keys."""
    sums, first = {}, {}
    for row in table.sort_by("part").to_pylist():
        values = widened(row["sums"]).astype(np.int64).reshape(1 + DISCOUNTED if row["kind"] == FIRST else 1, -1)
        sums.setdefault(row["kind"], []).append(values)
        first.setdefault(row["kind"], []).append(np.unpackbits(np.frombuffer(row["first"], np.uint8), count=values.shape[1]).astype(bool))
    return {kind: np.concatenate(x, axis=1) for kind, x in sums.items()}, {kind: np.concatenate(x) for kind, x in first.items()}


def discounts(seen: list[int]) -> np.ndarray:
    """Good and Turing's factors for pairs seen 0, 1, ... times, by how many
    pairs were seen once, twice and so on.  Where these counts are too few to
    give a factor between 0 and 1, half an occurrence is taken off."""
    out = np.ones(DISCOUNTED + 2)
    common = (DISCOUNTED + 1) * seen[DISCOUNTED] / seen[0] if seen[0] else 1.0
    for r in range(1, DISCOUNTED + 1):
        own = ((r + 1) * seen[r] / (r * seen[r - 1]) - common) / (1 - common) if seen[r - 1] and common != 1 else 0.0
        out[r] = own if 0 < own < 1 else (r - 0.5) / r
    return out


def likelihoods(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of those for which ``learn`` holds:
    ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens that the model
    has seen), ``train_tokens`` (all tokens it learned from), ``base_score``
    and ``score``.

    A-Z are lower-cased; tokens are the words between white space, then one
    for the end.  ``score`` is the log10 probability of the tokens, each after
    the one before it, ``base_score`` that of the tokens by themselves with
    one added to every count and one more word for all unknown ones.

    A null text is empty and has its end only; texts are read whole; repeated
    rows teach and are scored again; where ``learn`` is null it does not hold;
    if nothing is learned all tokens are unknown; no rows give none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // (RANGE_SHARDS * AT_ONCE)
    message_type = StructType.fromDDL("kind string, part int, shard long, keys binary, counts binary")
    # A row holds a whole shard, so few of them are written and read together.
    few = {"parquet.block.size": str(32 << 20), "parquet.block.size.row.check.min": "1"}

    def shards_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for some in bounded(part, 1):
                yield pa.RecordBatch.from_pylist([encoded(some)], to_arrow_schema(shard_type))

    def counts_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(part.num_rows):
                row = part.slice(at, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist([x | {"shard": row["shard"]} for x in sent(Shard(row).counts(), ranges)], to_arrow_schema(message_type))

    def summed(messages: DataFrame, name: str) -> DataFrame:
        return stored(messages.groupBy("kind", "part").applyInArrow(added_up, "kind string, part int, shard long, sums binary, first binary, seen array<long>"), name)

    def answered(shards: DataFrame, answers: DataFrame, use: Callable[[pa.Table, pa.Table], pa.Table], columns: str) -> DataFrame:
        return shards.groupBy("shard").cogroup(answers.drop("seen").groupBy("shard")).applyInArrow(use, columns)

    shard_type = StructType.fromDDL(f"ids array<{kind}>, learn array<boolean>, sizes array<long>, words binary, codes binary")
    shards = stored(rows.mapInArrow(shards_of, shard_type).withColumn("shard", F.monotonically_increasing_id()), "text-shards", **few)
    # What shards send is most of the data.  It is made on its way to the sums and not stored with the shards.
    known = summed(shards.select("shard", "learn", "sizes", "words", "codes").mapInArrow(counts_of, message_type), "word-and-pair-counts")
    seen = {row.kind: row for row in known.where("seen is not null").groupBy("kind").agg(*[F.sum(F.col("seen")[i]).alias(f"n{i}") for i in range(DISCOUNTED + 3)]).collect()}
    total, distinct = (seen[WORD].n0, seen[WORD].n1) if seen else (0, 0)
    factors = discounts(list(seen[PAIR])[3:] if seen else [0] * (DISCOUNTED + 1))
    half_type = StructType.fromDDL(f"shard long, ids array<{kind}>, learn array<boolean>, sizes array<long>, known array<long>, base array<double>, score array<double>, open array<binary>, messages array<struct<kind:string,part:int,keys:binary,counts:binary>>")

    def half_scored(shard: pa.Table, answers: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        scores = Shard(row).scores(*received(answers), total, distinct, factors)
        own = {name: row[name] for name in ("shard", "ids", "learn", "sizes")} | scores | {"messages": sent(scores["messages"], ranges)}
        return pa.Table.from_pylist([own], to_arrow_schema(half_type))

    half = stored(answered(shards, known, half_scored, half_type), "half-scored", **few)
    asked = half.select("shard", F.explode("messages").alias("message")).select("message.kind", "message.part", "shard", "message.keys", "message.counts")
    followers = summed(asked, "follower-counts")

    def scored(shard: pa.Table, answers: pa.Table) -> pa.Table:
        row = shard.to_pylist()[0]
        texts, words, counts = (widened(x).astype(np.int64) for x in row["open"])
        score = np.array(row["score"])
        if len(texts):
            score += np.bincount(texts, np.log10(weights(counts, received(answers)[0][FIRST], total, distinct, factors)[words]), len(score))
        columns = [row["ids"], row["learn"], row["sizes"], row["known"], row["base"], score]
        return pa.table([pa.array(x, field.type) for x, field in zip(columns, to_arrow_schema(score_type))], schema=to_arrow_schema(score_type))

    score_type = StructType.fromDDL(f"doc_id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double")
    scores = answered(half.drop("messages"), followers, scored, score_type)
    return scores.select("doc_id", "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
