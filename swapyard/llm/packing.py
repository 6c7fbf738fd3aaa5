"""Packing token sequences: first-fit decreasing over a tournament tree."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.workers import kept

TOKENIZER = "word_bpe_49k.json"
#: Pieces packed together; a group this large leaves little padding and fits
#: any worker's memory.
GROUP = 8192
#: Distinct words whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 250_000
ID_BYTES = 4
CLOSING = re.compile(r"(?<=[^\W_])([.,])(?=\s|$)")


class WordEncoder:
    """Token ids of whole texts, as unsigned little-endian 32-bit numbers.

    The tokenizer ignores case, and its pieces span neither ASCII white space
    nor the border between a word and a closing ``.`` or ``,``.  So a text's
    ids are those of its words in a row, and a word that comes again is
    looked up.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        # The lower case of these two letters depends on what stands beside them.
        if "\u0130" not in text and "\u03a3" not in text:
            text = CLOSING.sub(r" \1", text.lower())
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        split, known = [self.words(text) for text in texts], self.known
        new = list(set().union(*split).difference(known))
        made = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        fresh = {word: np.array(x.ids, "<u4").tobytes() for word, x in zip(new, made)}
        if len(known) < REMEMBERED:
            known.update(fresh)
            return [b"".join(map(known.__getitem__, words)) for words in split]
        return [b"".join([fresh[word] if word in fresh else known[word] for word in words]) for words in split]


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut every document's token ids, closed by ``end_id``, into pieces of
    at most ``length``: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and
    ``ids`` (unsigned little-endian 32-bit numbers).  ``tokenizer`` is the
    path of a tokenizer file that every executor can read, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.  A null text is
    empty and gives one piece that holds ``end_id`` alone."""
    names = ["doc_id", "start", "length", "doc_tokens", "ids"]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
        encoder = kept(("encoder", path), lambda: WordEncoder(path))
        end, step = end_id.to_bytes(ID_BYTES, "little"), length * ID_BYTES
        for part in parts:
            for first in range(0, part.num_rows, 256):
                some, rows = part.slice(first, 256), []
                for at, ids in enumerate(encoder.encode([text or "" for text in some.column(1).to_pylist()])):
                    ids += end
                    rows += [(at, i // ID_BYTES, len(ids) // ID_BYTES, ids[i : i + step]) for i in range(0, len(ids), step)]
                at, start, total, ids = zip(*rows)
                sizes = pa.array([len(x) // ID_BYTES for x in ids], pa.int64())
                columns = [some.column(0).take(pa.array(at)), pa.array(start, pa.int64()), sizes, pa.array(total, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(batches, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each length.  Longest first, each goes to the first
    bin with room: a tournament tree over the bins holds the larger free
    space of two children in their parent, so the bin is found from the root
    in as many steps as the tree is deep."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    placed = [(0, 0)] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        placed[item] = (node - leaves, capacity - free[node])
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return placed


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row, so that each
    sequence holds at most ``capacity`` and has no gap.

    Rows are dealt out by a hash of their contents, which mixes long and
    short ones of all sources, and packed in groups of ``group`` rows: work
    and memory of a group are bounded whatever the size of the table.  A row
    that is longer than ``capacity`` or has no length is an error.  No rows
    give no rows.
    """

    def packed(rows: pa.Table, task: int, before: int) -> tuple[pa.Table, int]:
        placed = first_fit_decreasing(rows.column(length_col).to_pylist(), capacity)
        sequence = pa.array([(task << 40) + before + at for at, _ in placed], pa.int64())
        rows = rows.append_column("sequence_id", sequence).append_column("offset", pa.array([x for _, x in placed], pa.int64()))
        return rows, before + max(at for at, _ in placed) + 1

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before, waiting = TaskContext.get().partitionId(), 0, []
        for part in parts:
            while part.num_rows:
                room = group - sum(x.num_rows for x in waiting)
                waiting.append(part.slice(0, room))
                part = part.slice(room)
                if sum(x.num_rows for x in waiting) == group:
                    rows, before = packed(pa.Table.from_batches(waiting), task, before)
                    waiting = []
                    yield from rows.to_batches()
        if waiting:
            yield from packed(pa.Table.from_batches(waiting), task, before)[0].to_batches()

    checked = pieces.withColumn(
        length_col,
        F.when(F.col(length_col).between(0, capacity), F.col(length_col)).otherwise(F.raise_error(F.lit("a piece has no length or exceeds the capacity")).cast("long")),
    )
    order = F.xxhash64(*[c for c in pieces.columns])
    mixed = checked.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").drop("_order")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mixed.schema)
    return mixed.mapInArrow(batches, f"{kinds}, sequence_id long, offset long")


def ids_crc32(pieces: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Replace the token ids of each piece by their CRC-32 ``ids_crc32``."""
    return pieces.withColumn("ids_crc32", F.crc32(ids_col)).drop(ids_col)
