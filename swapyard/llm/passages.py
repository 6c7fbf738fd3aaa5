"""Passages that documents share, exactly or nearly, by chains of word seeds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapyard.llm.storage import stored
from swapyard.llm.words import Words, bounded, byte_table

#: Words in a seed.
SEED = 5
#: Seeds in one group on average, and the fewest groups.
GROUP, GROUPS = 1 << 20, 24
#: Seeds that a task deals out to the groups at once.
CHUNK = 1 << 21
#: Places of a seed among those from which on it is a frequent one.
FREQUENT = 64
#: Score of a seed in a chain, and cost of each word that a chain skips.
WORTH, SKIP = 5.0, 0.05
#: Words beside a chain in which its passage may still go on.
MARGIN = 32
#: How far the count of equal words may fall behind where a passage is
#: followed to its end, and how many more words one text may have there.
DIP, AHEAD = 6, 3
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash of several, in their order."""
    made = np.zeros(len(hashes[0]), np.uint64)
    for one in hashes:
        made = (made ^ one) * MULTIPLIER
        made ^= made >> np.uint64(29)
    return made


def word_codes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``words`` of every text with a seed: 32 bits of hash for
    each word, in lower case.  Only whether words are equal matters here."""
    spaces = byte_table(b" \t\n\x0b\x0c\r")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (some for batch in parts for some in bounded(batch, 1)):
            words = Words(part.column(1), spaces)
            known = pc.utf8_lower(words.distinct).cast(pa.large_binary()).to_pylist()
            codes = np.fromiter(map(xxhash.xxh32_intdigest, known), np.uint32, len(known))[words.codes]
            ends = np.searchsorted(words.rows, np.arange(part.num_rows + 1)).astype(np.int32)
            made = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes.view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), made], names=["doc_id", "words"]).filter(pa.array(np.diff(ends) >= SEED))

    return docs.mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, words array<int>")


def seeds(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all seeds of some texts, one for each word where a seed can
    begin, with the text and the place of each."""
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    codes = words.flatten().to_numpy().view(np.uint32).astype(np.uint64)
    runs = max(len(codes) - SEED + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), sizes)[:runs]
    place = np.arange(runs) - (np.cumsum(sizes) - sizes)[owner]
    whole = place <= sizes[owner] - SEED
    return mixed([codes[i : i + runs] for i in range(SEED)])[whole], owner[whole], place[whole]


def edges(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of equal values."""
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return first, np.append(first[1:], len(values))[: len(first)] - 1


def several(found: np.ndarray, ids: pa.Array, owner: np.ndarray, place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the seeds are that stand at ``least`` places or more: each seed's
    places in the order of id and place, the first and last index of each
    seed among them, and whether these two are in different documents."""
    order = np.argsort(found, kind="stable")
    first, last = edges(found[order])
    order = order[np.repeat(last - first + 1 >= least, last - first + 1)]
    rank = pc.rank(ids, sort_keys="ascending", tiebreaker="dense").to_numpy()[owner[order]]
    by = np.lexsort((place[order], rank, found[order]))
    first, last = edges(found[order[by]])
    return order[by], first, last, rank[by[first]] != rank[by[last]]


def dealt(ids: pa.Array, words: pa.Array, groups: int) -> pa.RecordBatch:
    """Seeds of some texts, one row for each group.  Of a seed that stands at
    ``FREQUENT`` places or more, only the first and the last go to its own
    group, as ``common`` ones; the others are dealt out over all groups, where
    they wait to be linked (``away``).  So a frequent seed fills no group."""
    found, owner, place = seeds(words)
    order, first, last, _ = several(found, ids, owner, place, FREQUENT)
    kind = np.full(len(found), 2)
    kind[order] = 0
    kind[order[np.concatenate([first, last])]] = 1
    group = np.where(kind == 0, np.arange(len(found)) % groups, found % np.uint64(groups)).astype(np.int64)
    order = np.argsort(3 * group + kind, kind="stable")
    starts = pa.array(np.searchsorted(group[order], np.arange(groups + 1)).astype(np.int32))
    columns = {"group": pa.array(np.arange(groups, dtype=np.int32))}
    for name, value in (("away", 0), ("common", 1)):
        columns[name] = pa.array(np.bincount(group[kind == value], minlength=groups).astype(np.int32))
    for name, values in (("seeds", pa.array(found[order].view(np.int64))), ("ids", ids.take(pa.array(owner[order]))), ("places", pa.array(place[order].astype(np.int32)))):
        columns[name] = pa.ListArray.from_arrays(starts, values)
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def seed_links(words: DataFrame) -> DataFrame:
    """``seed``, ``doc_id`` and ``place`` of all seeds that stand in more than
    one text, at every place, with the first document that has the seed
    (``other_id``) and its first place there (``other_place``)."""
    groups = max(GROUPS, (words.agg(F.sum(F.size("words"))).first()[0] or 0) // GROUP)
    kind = words.schema["doc_id"].dataType.simpleString()

    def deal(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0

        def all_dealt() -> pa.RecordBatch:
            return dealt(*(pa.concat_arrays([some.column(i) for some in waiting]) for i in range(2)), groups)

        for part in parts:
            for first in range(0, part.num_rows, 64):
                waiting.append(part.slice(first, 64))
                count += pc.sum(pc.list_value_length(waiting[-1].column(1))).as_py()
                if count >= CHUNK:
                    yield all_dealt()
                    waiting, count = [], 0
        if waiting:
            yield all_dealt()

    def compared(group: pa.Table) -> pa.Table:
        flat = lambda name: pa.concat_arrays([chunk.flatten() for chunk in group[name].chunks])
        sizes = np.array([len(x) for x in group["seeds"]])
        found, ids, places, chunk = flat("seeds"), flat("ids"), flat("places"), np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        away = group["away"].to_numpy()[chunk]
        common = (at >= away) & (at < away + group["common"].to_numpy()[chunk])
        own = np.flatnonzero(at >= away)
        order, first, last, shared = several(found.to_numpy()[own], ids, own, places.to_numpy()[own], 2)
        sizes, waiting = (last - first + 1) * shared, np.flatnonzero(at < away)
        linked = own[order[np.repeat(shared, last - first + 1)]]
        rows = pa.array(np.append(linked, waiting))
        other = pa.array(np.append(own[order[np.repeat(first, sizes)]], waiting), mask=np.arange(len(rows)) >= len(linked))
        columns = {"seed": found.take(rows), "doc_id": ids.take(rows), "place": places.take(rows), "other_id": ids.take(other), "other_place": places.take(other)}
        return pa.table(columns | {"common": pa.array(common).take(rows)})

    lists = words.mapInArrow(deal, f"group int, away int, common int, seeds array<long>, ids array<{kind}>, places array<int>")
    found = stored(lists.groupBy("group").applyInArrow(compared, f"seed long, doc_id {kind}, place int, other_id {kind}, other_place int, common boolean"), "seeds")
    ready, waiting = found.where("other_id is not null").drop("common"), found.where("other_id is null").select("seed", "doc_id", "place")
    firsts = found.where("common and other_id is not null").select("seed", "other_id", "other_place").distinct()
    return ready.union(waiting.join(firsts, "seed"))


def linked(found: DataFrame) -> DataFrame:
    """Add the first document that has a seed, and its first place there."""
    first = found.groupBy("seed").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.max("doc_id").alias("last"))
    shared = first.where("first.doc_id != last").select("seed", F.col("first.doc_id").alias("other_id"), F.col("first.place").alias("other_place"))
    return found.join(shared, "seed")


def long_runs(links: DataFrame, least: int) -> DataFrame:
    """Longer seeds, of up to ``least`` words, where the links of the short
    ones do not lead to one passage: ``seed``, ``doc_id``, ``place`` and
    ``reach``, from the first short seed in it to the last."""
    kind = links.schema["doc_id"].dataType.simpleString()
    reaches = [r for r in (SEED << i for i in range(30)) if r < least - SEED] + [max(least - SEED, 1)]

    def made(rows: pa.Table, starts: int) -> Iterator[pa.RecordBatch]:
        differ = lambda name: pc.not_equal(rows[name].slice(1), rows[name].slice(0, len(rows) - 1)).to_numpy()
        place, other = rows["place"].to_numpy().astype(np.int64), rows["other_place"].to_numpy()
        text = np.concatenate([[0], np.cumsum(differ("doc_id"))])
        turns = np.concatenate([[0], np.cumsum(differ("other_id") | (np.diff(other - place) != 0))])
        hashes = rows["seed"].to_numpy().view(np.uint64)
        for reach in reaches:
            at = np.arange(min(starts, len(rows) - reach))
            at = at[(text[at] == text[at + reach]) & (place[at + reach] - place[at] == reach) & (turns[at] != turns[at + reach])]
            if len(at):
                seed = mixed([hashes[at + i] for i in [*range(0, reach, SEED), reach]])
                columns = [pa.array(seed.view(np.int64)), rows["doc_id"].take(pa.array(at)).combine_chunks(), pa.array(place[at].astype(np.int32)), pa.array(np.full(len(at), reach, np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["seed", "doc_id", "place", "reach"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for part in parts:
            rows = pa.Table.from_batches([part])
            rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
            done = max(len(rows) - reaches[-1], 0)
            if done:
                yield from made(rows, done)
            rest = rows.slice(done)
        if rest:
            yield from made(rest.combine_chunks(), len(rest))

    ordered = links.select("doc_id", "place", "seed", "other_id", "other_place").repartition("doc_id").sortWithinPartitions("doc_id", "place")
    return ordered.mapInArrow(batches, f"seed long, doc_id {kind}, place int, reach int")


def thinned(row: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct matches of all ``row`` in order; where both texts go on
    alike, the first, the last and one for every ``SEED`` words between."""
    row, ahead, a = (x[np.lexsort((a, a - b, row))] for x in (row, a - b, a))
    alike = (row[1:] == row[:-1]) & (ahead[1:] == ahead[:-1])
    new = np.append(True, ~alike | (a[1:] != a[:-1]))[: len(a)]
    row, ahead, a = row[new], ahead[new], a[new]
    goes_on = (row[1:] == row[:-1]) & (ahead[1:] == ahead[:-1]) & (a[1:] == a[:-1] + 1)
    kept = (a % SEED == 0) | ~(np.append(False, goes_on) & np.append(goes_on, False))[: len(a)]
    row, a, b = row[kept], a[kept], (a - ahead)[kept]
    order = np.lexsort((b, a, row))
    return row[order], a[order], b[order]


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches, given in order of their first place, that go
    forward in both texts.

    The best chain that ends with a match extends the one before it that is
    best after the cost of all skipped words.  A Fenwick tree over the places
    in the second text holds the best prefix; since the cost is linear, what
    is stored need not change as the scan goes on.
    """
    order = {place: i for i, place in enumerate(sorted({b for _, b in matches}), 1)}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(order) + 1)
    score, before, waiting = [], [], []

    def store(item: int) -> None:
        a, b = matches[item]
        value, at = (score[item] + SKIP * (a + b), item), order[b]
        while at < len(tree):
            tree[at] = max(tree[at], value)
            at += at & -at

    for item, (a, b) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < a:
            store(waiting.pop(0))
        best, at = (-np.inf, -1), order[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - SKIP * (a + b)
        score.append(WORTH + max(gain, 0.0))
        before.append(best[1] if gain > 0 else -1)
        waiting.append(item)
    used, found = set(), []
    for item in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while item >= 0 and item not in used:
            used.add(item)
            chain.append(matches[item])
            item = before[item]
        if chain:
            found.append(chain[::-1])
    return found


def common(a: list, b: list) -> int:
    """Words that two texts have in common in the same order.  A bit of
    ``row`` stands for each word of the first text; one that is 0 counts."""
    places: dict = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    row = every = (1 << len(a)) - 1
    for word in b:
        if word in places:
            met = row & places[word]
            row = (row + met | row - met) & every
    return len(a) - row.bit_count()


def extended(a: list, b: list) -> tuple[int, int, int]:
    """How far two texts go on alike from their beginning: words of each, and
    equal ones.  An equal word counts 1, a changed, added or missing one -1;
    the end is where the sum is highest.  It may fall by up to ``DIP`` on the
    way, so changed words near the end of a passage do not cut it short."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    best = (0, same, same, same)
    # Sum and equal words for each number of words that the second text is ahead.
    row = {ahead: (-ahead, same) for ahead in range(AHEAD + 1)}
    for i, word in enumerate(a[same:], same + 1):
        new = {}
        for ahead in range(max(-AHEAD, same - i), min(AHEAD, len(b) - i) + 1):
            ways = []
            if ahead in row:
                equal = word == b[i + ahead - 1]
                ways.append((row[ahead][0] + (1 if equal else -1), row[ahead][1] + equal))
            for one in (row.get(ahead + 1), new.get(ahead - 1)):
                if one:
                    ways.append((one[0] - 1, one[1]))
            if ways:
                new[ahead] = max(ways)
                best = max(best, (new[ahead][0], i, i + ahead, new[ahead][1]), key=lambda end: end[0])
        row = new
        if not row or max(row.values())[0] < best[0] - DIP:
            break
    return best[1:]


def align(a: list, b: list, chain: list[tuple[int, int]]) -> tuple[int, int, int, int, float]:
    """Align two texts along a chain: first and last word of the passage in
    each, and the share of equal words.  Words between two matches are
    compared if the texts do not simply go on alike."""
    (i, j), same = chain[0], 0
    back_a, back_b, more = extended(a[:i][::-1], b[:j][::-1])
    start_a, start_b, same = i - back_a, j - back_b, more
    for next_a, next_b in chain[1:]:
        while i < next_a and j < next_b and a[i] == b[j]:
            i, j, same = i + 1, j + 1, same + 1
        if i < next_a and j < next_b:
            same += common(a[i:next_a], b[j:next_b])
        i, j = max(i, next_a), max(j, next_b)
    more_a, more_b, more = extended(a[i:], b[j:])
    i, j, same = i + more_a, j + more_b, same + more
    return start_a, i, start_b, j, same / max(i - start_a, j - start_b, 1)


def most_equal(chain: pa.Array, a: pa.Array, b: pa.Array) -> np.ndarray:
    """For each pair of texts, at least as many words as ``align`` can find
    equal: all words inside the chain, and those beside it that have an equal
    one at most ``AHEAD`` words from their place in the other text.  Most
    texts that meet by chance have too few."""
    sizes = pc.list_value_length(chain).to_numpy()
    first, inner, sides = np.cumsum(sizes) - sizes, [], []
    for name, side in (("a", a), ("b", b)):
        places, begins, words = chain.flatten().field(name).to_numpy().astype(np.int64), side.field("from").to_numpy(), side.field("words")
        ends = np.cumsum(pc.list_value_length(words).to_numpy().astype(np.int64))
        starts = np.append(0, ends[:-1])[: len(ends)]
        inner.append(places[first + sizes - 1] - places[first])
        sides.append((words.flatten().to_numpy(), starts, ends, [places[at] - begins + starts for at in (first, first + sizes - 1)]))
    most = np.minimum(*inner)

    def read(side: tuple, end: int, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words, starts, ends, at = side
        at = at[end][:, None] + steps
        return words[np.clip(at, 0, len(words) - 1)], (at >= starts[:, None]) & (at < ends[:, None])

    for end, steps in ((0, np.arange(-MARGIN, 0)), (1, np.arange(SEED + MARGIN))):
        word, inside = read(sides[0], end, steps)
        found = np.zeros(word.shape, bool)
        for ahead in range(-AHEAD, AHEAD + 1):
            other, there = read(sides[1], end, steps + ahead)
            found |= there & (word == other)
        most = most + (found & inside).sum(axis=1)
    return most


def _regions(matches: DataFrame, least: int) -> DataFrame:
    """Chains of every pair of documents that may grow to ``least`` words."""
    kinds = matches.schema["doc_id"].dataType.simpleString()

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows, sizes, found = [], pc.list_value_length(part.column(2)).to_numpy(), part.column(2).flatten()
            places = (found.field(name).to_numpy().astype(np.int64) for name in ("place", "other_place"))
            row, a, b = thinned(np.repeat(np.arange(len(sizes)), sizes), *places)
            matches, ends = list(zip(a.tolist(), b.tolist())), np.searchsorted(row, np.arange(len(sizes) + 1)).tolist()
            for at, (first, last) in enumerate(zip(ends, ends[1:])):
                for chain in chains(matches[first:last]):
                    if chain[-1][0] - chain[0][0] + SEED + 2 * MARGIN >= least and len(chain) > 1:
                        rows.append((at, [{"a": a, "b": b} for a, b in chain]))
            at = pa.array([x for x, _ in rows], pa.int64())
            made = pa.array([x for _, x in rows], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))
            yield pa.RecordBatch.from_arrays([part.column(0).take(at), part.column(1).take(at), made], names=["doc_id", "other_id", "chain"])

    return matches.mapInArrow(batches, f"doc_id {kinds}, other_id {kinds}, chain array<struct<a:int,b:int>>")


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 40, identity: float = 0.8) -> DataFrame:
    """Passages of at least ``least`` words that a document shares with an
    earlier one: ``doc_id``, ``start`` and ``end`` (words), ``other_id``,
    ``other_start``, ``other_end`` and ``identity``, the share of equal words.

    Each seed links every document that has it to the first one only, so
    there are never all pairs.  Where the seeds of a passage lead to different
    documents, longer ones, up to ``least`` words, lead to the first document
    that has more of it.  Seeds of a pair are chained, and the words along a
    chain aligned.

    Documents without id, text or five words share nothing; rows of one id
    are one document; a passage that repeats only inside its own document is
    not reported; an empty table gives no rows.
    """
    named = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    words = stored(word_codes(named), "words")
    links = seed_links(words)
    longer = linked(stored(long_runs(links, least), "long-seeds")).withColumn("i", F.explode(F.array(F.lit(0), F.col("reach"))))
    longer = longer.select("doc_id", "other_id", (F.col("place") + F.col("i")).alias("place"), (F.col("other_place") + F.col("i")).alias("other_place"))
    matches = links.select(*longer.columns).union(longer).where("doc_id != other_id").groupBy("doc_id", "other_id")
    matches = matches.agg(F.collect_list(F.struct("place", "other_place")).alias("matches")).where(F.size("matches") > 1)
    regions = stored(_regions(matches, least).withColumn("region", F.monotonically_increasing_id()), "passages")
    ends = F.element_at("chain", -1)

    def cut(regions: DataFrame, side: str, owner: str) -> DataFrame:
        """Add the words around the chain on one side."""
        start = F.greatest(F.col("chain")[0][side] - MARGIN, F.lit(0))
        passage = F.slice("words", start + 1, ends[side] + SEED + MARGIN - start)
        texts = words.repartition("doc_id").distinct().withColumnRenamed("doc_id", owner).hint("merge")
        return regions.join(texts, owner).where(ends[side] + SEED <= F.size("words")).withColumn(side, F.struct(start.alias("from"), passage.alias("words"))).drop("words")

    return _aligned(cut(cut(regions, "a", "doc_id"), "b", "other_id"), least, identity)


def _aligned(regions: DataFrame, least: int, identity: float) -> DataFrame:
    kinds = regions.schema["doc_id"].dataType.simpleString()
    names = ["start", "end", "other_start", "other_end"]

    def aligned(chain: list[dict], a: dict, b: dict) -> tuple[int, int, int, int, float]:
        start, end, other_start, other_end, same = align(a["words"], b["words"], [(x["a"] - a["from"], x["b"] - b["from"]) for x in chain])
        return start + a["from"], end + a["from"], other_start + b["from"], other_end + b["from"], same

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            part = part.filter(pa.array(most_equal(*part.columns[3:]) / least >= identity))
            made = [aligned(*row) for row in zip(*(c.to_pylist() for c in part.columns[3:]))]
            good = [i for i, (start, end, *_, same) in enumerate(made) if end - start >= least and same >= identity]
            at, kept = pa.array(good, pa.int64()), [made[i] for i in good]
            columns = [*(part.column(i).take(at) for i in range(3)), *(pa.array([x[i] for x in kept], pa.int64()) for i in range(4))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([x[4] for x in kept], pa.float64())], names=["doc_id", "other_id", "region", *names, "identity"])

    kept = f"doc_id {kinds}, other_id {kinds}, region long, {', '.join(f'{n} long' for n in names)}, identity double"
    result = regions.select("doc_id", "other_id", "region", "chain", "a", "b").mapInArrow(batches, kept)
    # Different texts under one id are all compared; the best of them counts.
    best = result.groupBy("region").agg(F.max(F.struct("identity", *names, "doc_id", "other_id")).alias("best"))
    return best.select("best.*").select("doc_id", "start", "end", "other_id", "other_start", "other_end", "identity")
