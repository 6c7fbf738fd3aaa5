"""Passages of benchmark questions and answers in a corpus."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from swapyard.llm.storage import LOCATOR, stored, with_locator
from swapyard.llm.workers import kept

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: A-Z become a-z, every other ASCII byte that is no word byte a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Windows in one automaton (about half a kilobyte each in every worker).
#: A larger benchmark is searched in blocks of about this size, one after another.
AUTOMATON = 400_000
#: Runs of hit words, and where they lie in the text.
RUNS = "array<struct<first:long,last:long,start:long,end:long>>"


def words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text: runs of digits, a-z and non-ASCII
    characters."""
    return text.translate(PLAIN).split()


def windows(text: bytes, length: int) -> list[bytes]:
    """Every ``length`` consecutive words; a shorter text is one window."""
    own = words(text)
    return [b" ".join(own[i : i + length]) for i in range(max(1, len(own) - length + 1))] if own else []


def automaton(patterns: Iterable[tuple[str, tuple[str, ...]]]) -> ahocorasick.Automaton:
    """Finds windows that begin and end at word borders; its values are the
    number of words and the items of a window."""
    found = ahocorasick.Automaton()
    for window, items in patterns:
        found.add_word(f" {window} ", (window.count(" ") + 1, items))
    found.make_automaton()
    return found


def scan(own: list[bytes], search: ahocorasick.Automaton) -> tuple[np.ndarray, set[str]]:
    """Which of a text's words lie in an occurrence of a window, and the
    items that these windows come from."""
    plain, items, hit = f" {b' '.join(own).decode('utf-8', 'replace')} ", set(), np.zeros(len(own) + 1, np.int64)
    if found := list(search.iter(plain)) if len(search) else []:
        borders = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), "<u4") == 32)
        for end, (size, sources) in found:
            last = int(np.searchsorted(borders, end))
            hit[last - size] += 1
            hit[last] -= 1
            items.update(sources)
    return np.cumsum(hit)[:-1] > 0, items


def spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words: first and last word, and character offsets in the
    original text."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    if not len(edges):
        return []
    at = [m.span() for m in WORD.finditer(text.translate(PLAIN))]
    chars = lambda byte: len(text[:byte].decode("utf-8", "replace"))
    return [{"first": int(a), "last": int(b) - 1, "start": chars(at[a][0]), "end": chars(at[b - 1][1])} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_windows(benchmark: DataFrame, length: int, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the benchmark with the ids of their items."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = [(i, w.decode("utf-8", "replace")) for i, text in zip(*(c.to_pylist() for c in part.columns)) for w in windows(text or b"", length)]
            yield pa.RecordBatch.from_pylist([{"item": i, "window": w} for i, w in rows], pa.schema([("item", pa.string()), ("window", pa.string())]))

    narrow = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInArrow(batches, "item string, window string").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def joined(runs: list[Row]) -> list[Row]:
    """Runs in order, those that overlap or adjoin as one."""
    found: list[Row] = []
    for run in sorted(runs):
        if found and run.first <= found[-1].last + 1:
            before = found.pop()
            run = Row(first=before.first, last=max(before.last, run.last), start=before.start, end=max(before.end, run.end))
        found.append(run)
    return found


class Search:
    """Looks for a block of windows in one text after another."""

    def __init__(self, windows: DataFrame):
        self.name = uuid.uuid4().hex
        self.windows = windows.sparkSession.sparkContext.broadcast(windows.toArrow())

    def hits(self, text: bytes) -> tuple[np.ndarray, set[str]]:
        return scan(words(text), kept(("benchmark", self.name), self._automaton))

    def _automaton(self) -> ahocorasick.Automaton:
        parts = self.windows.value.to_batches(max_chunksize=10_000)
        return automaton((row["window"], tuple(row["items"])) for part in parts for row in part.to_pylist())


def window_blocks(benchmark: DataFrame, length: int, item_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark's windows, written as a table, in blocks of bounded size."""
    found = stored(benchmark_windows(benchmark, length, item_col, text_col), "benchmark-windows")
    count = max(1, -(-found.count() // AUTOMATON))
    return [found.where(F.pmod(F.xxhash64("window"), F.lit(count)) == block) for block in range(count)]


def in_turn(blocks: list[DataFrame], scanned: Callable[[Search, int], DataFrame]) -> DataFrame:
    """What ``scanned`` finds for each block.  Every scan is written before
    the next one begins, so driver and workers hold one block at a time."""
    parts = []
    for number, block in enumerate(blocks):
        search = Search(block)
        parts.append(stored(scanned(search, number), "benchmark-hits"))
        search.windows.destroy()
    return reduce(DataFrame.union, parts)


def _scanned(texts: DataFrame, search: Search, every: bool) -> DataFrame:
    """``n_words``, ``runs`` and ``items`` of texts, beside their other
    columns: of every text or only of those with hits."""
    run = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])
    result = pa.schema([("n_words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.string()))])

    def judged(text: bytes) -> dict:
        hit, items = search.hits(text)
        return {"n_words": len(hit), "runs": spans(text, hit), "items": sorted(items)}

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            made = [judged(text or b"") for text in part.column("text").to_pylist()]
            at = [i for i, row in enumerate(made) if every or row["runs"]]
            others = part.drop_columns(["text"]).take(pa.array(at, pa.int64()))
            found = pa.RecordBatch.from_pylist([made[i] for i in at], result)
            yield pa.RecordBatch.from_arrays([*others.columns, *found.columns], names=[*others.schema.names, *result.names])

    own = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in texts.drop("text").schema)
    return texts.mapInArrow(batches, f"{own}, n_words long, runs {RUNS}, items array<string>")


def contamination(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of ``length`` consecutive benchmark words), ``items`` (sorted
    ids of the items found) and ``spans`` (hit passages as character offsets
    in the original text).

    Each text is scanned once by one automaton over all windows; if a
    benchmark is too large for that, once for each block of windows.  Null
    texts and texts without words have no hits; an item without words is never
    found; an item without id marks words but is not named; repeated items
    count once; an empty benchmark gives no hits.
    """
    blocks = window_blocks(benchmark, length, item_col, item_text_col)
    columns = [F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")]
    if len(blocks) == 1:
        found = _scanned(docs.select(*columns), Search(blocks[0]), True)
    else:
        texts = with_locator(docs).select(LOCATOR, *columns)
        parts = in_turn(blocks, lambda search, number: _scanned(texts, search, number == 0)).groupBy(LOCATOR, "doc_id")
        items = F.array_sort(F.array_distinct(F.flatten(F.collect_list("items"))))
        found = parts.agg(F.max("n_words").alias("n_words"), F.udf(joined, RUNS)(F.flatten(F.collect_list("runs"))).alias("runs"), items.alias("items"))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", F.transform("runs", lambda run: F.struct(run["start"].alias("start"), run["end"].alias("end"))).alias("spans"))


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, length: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The documents without any benchmark passage, columns unchanged."""
    blocks = window_blocks(benchmark, length, item_col, item_text_col)

    def clean(search: Search) -> Column:
        @F.pandas_udf("boolean")
        def judged(texts: pd.Series) -> pd.Series:
            return pd.Series([not search.hits(text or b"")[0].any() for text in texts], dtype=bool)

        return judged(F.col(text_col).cast("binary"))

    if len(blocks) == 1:
        return docs.where(clean(Search(blocks[0])))
    own = with_locator(docs)
    hit = in_turn(blocks, lambda search, _: own.where(~clean(search)).select(LOCATOR))
    return own.join(hit, LOCATOR, "left_anti").select(*docs.columns)
