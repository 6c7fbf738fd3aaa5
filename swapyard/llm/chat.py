"""Chat formatting: conversations that begin alike become one prefix tree."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Control strings of the template.  A user's turn is ``[INST] text [/INST]``,
#: an assistant's ``text </s>`` and any other ``[TURN role] text [/TURN]``.
CONTROL = ("[INST]", "[/INST]", "</s>", "[TURN", "[/TURN]")
MARKS = re.compile(r"(\\*)(" + "|".join(map(re.escape, CONTROL)) + ")")
RANKS = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens in one tree; only a single longer conversation exceeds it.
TREE = 32_768


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return MARKS.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return MARKS.sub(lambda m: m[1][1:] + m[2], text)


def turn_text(role: str | None, text: str | None) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, what follows it."""
    role, text = role or "", escape(text or "")
    if role == "user":
        return "[INST] ", text, " [/INST]"
    if role == "assistant":
        return " ", text, " </s>"
    return f"[TURN {base64.b64encode(role.encode()).decode()}] ", text, " [/TURN]"


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        if formatted.startswith("[INST] ", at):
            role, at, end = "user", at + 7, " [/INST]"
        elif formatted.startswith("[TURN ", at):
            close = formatted.index("]", at)
            role, at, end = base64.b64decode(formatted[at + 6 : close]).decode(), close + 2, " [/TURN]"
        else:
            role, at, end = "assistant", at + 1, " </s>"
        close = formatted.index(end, at)
        turns.append((role, unescape(formatted[at:close])))
        at = close + len(end)
    return turns


@lru_cache(maxsize=1)
def encoding(path: str):
    """A byte-level encoding, which gives back every text exactly."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def joined(intervals: list[dict], start: int, end: int) -> list[dict]:
    """Add an interval; one that goes on where the last ends extends it."""
    if intervals and intervals[-1]["end"] == start:
        return [*intervals[:-1], {"start": intervals[-1]["start"], "end": end}]
    return [*intervals, {"start": start, "end": end}]


class Tree:
    """A prefix tree, built from conversations in the order of their turns."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self.path: list[tuple] = []
        self.tokens, self.positions, self.nodes, self.loss, self.conversations = [], [], [], [], []

    def shared(self, turns: list[tuple]) -> int:
        """How many first turns are those of the conversation before."""
        same = 0
        while same < min(len(turns), len(self.path)) and self.path[same][0] == turns[same]:
            same += 1
        return same

    def add(self, conversation, turns: list[tuple]) -> None:
        """Emit the turns that the conversation before does not share."""
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            _, depth, seen, _ = self.path[-1] if self.path else (None, 0, [], None)
            before, text, after = map(self.encode, turn_text(*turn))
            start, own = len(self.tokens), [*before, *text, *after]
            if turn[0] == "assistant":
                self.loss.append({"start": start + len(before), "end": start + len(before) + len(text)})
            self.tokens += own
            self.positions += range(depth, depth + len(own))
            self.nodes.append({"start": start, "end": start + len(own), "attends": seen})
            self.path.append((turn, depth + len(own), joined(seen, start, start + len(own)), len(self.nodes) - 1))
        self.conversations.append({"conv_id": conversation, "node": self.path[-1][3]})

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "nodes": self.nodes, "loss": self.loss, "conversations": self.conversations}


INTERVAL = pa.struct([("start", pa.int64()), ("end", pa.int64())])
NODE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("attends", pa.list_(INTERVAL))])


def chat_trees(
    turns: DataFrame, ranks: str | None = None, tree: int = TREE, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per prefix tree of conversations that share their first turns.

    ``tokens`` holds the formatted turns depth-first, each shared turn once;
    ``positions`` the place of each token in its own conversation; ``nodes``
    the turns as ranges of tokens, with the ranges of their ancestors that
    they attend to; ``loss`` the ranges of assistants' texts to learn from;
    ``conversations`` every ``conv_id`` with its last node.

    Sorting by the hashes of their turns puts conversations with a common
    beginning side by side, and a range partition may cut between any two: a
    first turn that very many share is spread over tasks and repeated once
    per tree.  A tree is closed when it has ``tree`` tokens.  ``ranks`` is the
    path of a byte-level rank file that every executor can read.

    Null roles and texts are empty; turns are ordered by number, then role
    and text, those without number last; repeated rows are repeated turns;
    rows without ``conv_id`` are one conversation; no rows give no trees.
    """
    kind = turns.schema[id_col].dataType
    schema = pa.schema([
        ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())), ("nodes", pa.list_(NODE)), ("loss", pa.list_(INTERVAL)),
        ("conversations", pa.list_(pa.struct([("conv_id", to_arrow_type(kind)), ("node", pa.int64())]))),
    ])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).encode_ordinary
        now = Tree(encode)
        for part in parts:
            for conversation, rows in zip(*(c.to_pylist() for c in part.columns)):
                own = [(row["role"] or "", row["text"] or "") for row in rows]
                if now.conversations and (not now.shared(own) or len(now.tokens) >= tree):
                    yield pa.RecordBatch.from_pylist([now.row()], schema)
                    now = Tree(encode)
                now.add(conversation, own)
        if now.conversations:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    turn = F.struct(F.col(turn_col).isNull().alias("last"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    whole = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(F.coalesce(t.role, F.lit("")), F.coalesce(t.text, F.lit(""))))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    interval = "array<struct<start:long,end:long>>"
    return ordered.mapInArrow(
        batches,
        f"tokens array<int>, positions array<int>, nodes array<struct<start:long,end:long,attends:{interval}>>, loss {interval}, "
        f"conversations array<struct<conv_id:{kind.simpleString()},node:long>>",
    )


def read_conversations(trees: DataFrame, ranks: str | None = None) -> DataFrame:
    """Every conversation of the trees as a model sees it: ``conv_id``, its
    ``turns`` (role and text), the ``formatted`` text and the ``learned``
    text under the loss mask, unescaped."""
    kind = trees.schema["conversations"].dataType.elementType["conv_id"].dataType
    schema = pa.schema([
        ("conv_id", to_arrow_type(kind)), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("formatted", pa.string()), ("learned", pa.string())
    ])

    def seen(row: dict, decode: Callable[[list[int]], str]) -> Iterator[dict]:
        for leaf in row["conversations"]:
            node = row["nodes"][leaf["node"]]
            visible = joined(node["attends"], node["start"], node["end"])
            formatted = "".join(decode(row["tokens"][x["start"] : x["end"]]) for x in visible)
            learned = [x for v in visible for x in row["loss"] if v["start"] <= x["start"] and x["end"] <= v["end"]]
            yield {
                "conv_id": leaf["conv_id"],
                "turns": [{"role": role, "text": text} for role, text in read_turns(formatted)],
                "formatted": formatted,
                "learned": "".join(unescape(decode(row["tokens"][x["start"] : x["end"]])) for x in learned),
            }

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoding(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)).decode
        for part in parts:
            for at in range(part.num_rows):
                yield pa.RecordBatch.from_pylist(list(seen(part.slice(at, 1).to_pylist()[0], decode)), schema)

    return trees.select("tokens", "nodes", "loss", "conversations").mapInArrow(
        batches, f"conv_id {kind.simpleString()}, turns array<struct<role:string,text:string>>, formatted string, learned string"
    )
