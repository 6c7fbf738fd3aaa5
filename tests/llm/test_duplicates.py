"""Exact duplicates, fingerprints, components and shared passages."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from swapyard.llm.components import connected_components
from swapyard.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from swapyard.llm.passages import FREQUENT, SEED, align, chains, common, extended, most_equal, seed_links, shared_passages, word_codes
from swapyard.llm.simhash import PAIRED, _shared_variants, drop_near_duplicates, near_duplicates, near_links

DOCS = "doc_id long, text string, locator string"


def components(nodes, linked):
    """Lowest reachable node of each node, by plain search."""
    lowest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


def odd_docs(spark):
    rows = [(3, "a  b"), (1, "a\tb"), (2, "a b "), (5, None), (4, ""), (None, "a b"), (7, "x"), (7, "x"), (8, "x " * 5000), (9, "A b")]
    return spark.createDataFrame([(i, t, "own column") for i, t in rows], DOCS)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(spark, weak):
    """Also with a digest under which different texts clash: the bytes decide."""
    digest = (lambda text: F.pmod(F.length(text), F.lit(2)).cast("string")) if weak else (lambda text: F.sha2(text, 256))
    docs = odd_docs(spark)
    texts = {}
    for row in docs.collect():
        texts.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    expected = []
    for ids in texts.values():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids)) for i in ids]
    found = exact_duplicates(docs, digest=digest).collect()
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in found), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(texts)
    if not weak:
        assert {r.digest for r in found} == {hashlib.sha256(t.encode()).hexdigest() for t in texts}


def test_copies_are_dropped_and_columns_stay(spark):
    left = drop_exact_duplicates(odd_docs(spark))
    assert left.columns == ["doc_id", "text", "locator"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 4, 7, 8, 9]
    assert drop_exact_duplicates(odd_docs(spark).limit(0)).count() == 0


def test_components_match_a_plain_search(spark):
    rng = random.Random(1)
    linked = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(45)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame([*linked, (None, 3), (7, 7)], "u long, v long")).collect()}
    expected = components({n for pair in linked for n in pair}, linked)
    assert found == {n: c for n, c in expected.items() if any(n in pair and pair[0] != pair[1] for pair in linked)}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "One", "É two", "É two"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(300)]
        texts.append(" ".join(base))
        for _ in range(4):
            base[rng.randrange(300)] = rng.choice(words)
            texts.append(" ".join(base))
    prints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = components(prints, [p for p in combinations(prints, 2) if (prints[p[0]] ^ prints[p[1]]).bit_count() <= 2])
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}


def test_crowded_buckets_lose_no_link(spark):
    """More fingerprints around one value than are compared pair by pair."""
    rng = random.Random(3)
    middle = rng.getrandbits(63)
    near = {middle ^ (1 << a) ^ (1 << b) for a, b in (rng.sample(range(63), 2) for _ in range(6 * PAIRED))} | {middle ^ (1 << a) for a in range(0, 63, 2)}
    near |= {middle ^ (7 << a) for a in range(0, 60, 5)} | {rng.getrandbits(63) for _ in range(20)}
    found = {r.node: r.component for r in connected_components(near_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"))).collect()}
    expected = components(near, [p for p in combinations(near, 2) if (p[0] ^ p[1]).bit_count() <= 2])
    assert {n: found.get(n, n) for n in near} == expected


def test_variants_are_not_sent_through_the_driver(spark):
    prints = spark.createDataFrame([(i,) for i in range(300)], "fingerprint long")
    members = _shared_variants(prints)
    assert members.where("n < 2").isEmpty()
    assert members.collect()
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_near_duplicate_stays(spark):
    left = drop_near_duplicates(odd_docs(spark))
    assert left.columns == ["doc_id", "text", "locator"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 4, 7, 8]


def test_chains_go_forward_and_split_at_long_gaps():
    one = [(i, i + 3) for i in range(0, 50, 5)]
    far = [(i, i + 700) for i in range(2000, 2050, 5)]
    assert sorted(chains(sorted([*one, (22, 1), *far]))) == sorted([one, far, [(22, 1)]])


def test_alignment_passes_over_changed_words():
    a = "x y a b c d e f g h i j k l m n".split()
    b = "q a b c d E f g h i j k l m n z".split()
    assert align(a, b, [(2, 1)])[:4] == (2, 16, 1, 15)
    assert align(a, b, [(2, 1)])[4] == pytest.approx(13 / 14)


def test_passages(spark):
    rng = random.Random(4)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, changed = text(80), None
    changed = [*passage[:30], "new", *passage[31:60], *passage[61:]]
    rows = [(1, text(90) + passage + text(20)), (2, text(200)), (3, passage + text(40)), (4, text(15) + changed), (5, text(10) + passage[:20] + text(50))]
    rows = [(i, " ".join(t)) for i, t in rows] + [(6, None), (7, ""), (None, " ".join(passage)), (2, "repeated id")]
    found = shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.end, r.other_id, r.other_start, r.other_end) for r in found] == [(3, 0, 80, 1, 90, 170), (4, 15, 94, 1, 90, 170)]
    assert found[0].identity == 1 and found[1].identity == pytest.approx(78 / 80)
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_passages_beside_earlier_parts_of_them(spark):
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = text(60)
    rows = [(1, passage[:30] + text(50)), (2, text(50) + passage[30:]), (3, text(50) + passage), (4, passage + text(50))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, r.other_id, r.other_start, r.other_end) for r in found] == [(4, 0, 60, 3, 50, 110)]


def test_seeds_lead_to_their_first_document(spark):
    """Also those that stand at too many places for one group."""
    rng = random.Random(10)
    often = "so it goes on and on"
    texts = {i: " ".join([often, *(f"w{rng.randrange(4)}" for _ in range(12)), often]) for i in range(FREQUENT)} | {900: "x " * 3 * FREQUENT, 901: "a b"}
    places = {}
    for i, text in texts.items():
        words = text.split()
        for at in range(len(words) - SEED + 1):
            places.setdefault(tuple(words[at : at + SEED]), []).append((i, at))
    expected = [(*place, *min(found)) for found in places.values() if len({i for i, _ in found}) > 1 for place in found]
    found = seed_links(word_codes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))).collect()
    assert sorted((r.doc_id, r.place, r.other_id, r.other_place) for r in found) == sorted(expected)


def test_no_alignment_has_more_equal_words_than_expected():
    """In texts that go on for at most ``MARGIN`` words beside the chain."""
    rng = random.Random(11)
    for _ in range(300):
        a = [rng.randrange(9) for _ in range(50)]
        b = [x for x in a if rng.random() < 0.9]
        at = next(((i, j) for i in range(15, 30) for j in range(15, 30) if a[i : i + SEED] == b[j : j + SEED]), None)
        if at:
            start, end, other_start, other_end, same = align(a, b, [at])
            chain, one, other = (pa.array([x]) for x in ([{"a": at[0], "b": at[1]}], {"from": 0, "words": a}, {"from": 0, "words": b}))
            assert most_equal(chain, one, other)[0] >= round(same * max(end - start, other_end - other_start))


def test_common_words_in_order():
    assert common(list("abcab"), list("xbacb")) == 3 == common(list("xbacb"), list("abcab"))
    assert common([], list("ab")) == 0 == common(list("ab"), []) == common(list("ab"), list("cd"))


def test_passage_twice_in_one_document(spark):
    rng = random.Random(7)
    text = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = text(50)
    rows = [(1, text(20) + passage), (2, passage + text(100) + passage + text(9))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert sorted((r.start, r.end, r.other_start, r.other_end) for r in found) == [(0, 50, 20, 70), (150, 200, 20, 70)]


def test_changed_passages(spark):
    """Passages of 40 words, five of them changed at random places between
    the first and the last five."""
    rng = random.Random(8)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(300):
        passage = text(40)
        changed = list(passage)
        for at in rng.sample(range(5, 35), 5):
            changed[at] = "new"
        rows += [(i, text(20) + passage + text(20)), (1000 + i, text(30) + changed + text(9))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    missing = set(range(300)) - {r.other_id for r in found if r.doc_id == r.other_id + 1000}
    assert not missing


def test_passages_changed_at_any_place(spark):
    """Passages of 45 words, seven of them changed, at the ends too."""
    rng = random.Random(9)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(300):
        passage = text(45)
        changed = list(passage)
        for at in rng.sample(range(45), 7):
            changed[at] = "new"
        rows += [(i, text(20) + passage + text(20)), (1000 + i, text(30) + changed + text(9))]
    found = shared_passages(spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")).collect()
    assert len({r.other_id for r in found if r.doc_id == r.other_id + 1000}) >= 270


def test_ends_of_passages():
    same, other = list("abcdefgh"), list("ABCDEFGH")
    assert extended(same, same) == (8, 8, 8)
    assert extended(same, other) == (0, 0, 0) == extended([], same)
    assert extended([*same, "x", "1", "2", "3", *other], [*same, "y", "1", "2", "3", "z"]) == (12, 12, 11)
    assert extended([*same, "x", "1", "2"], [*same, "1", "2"]) == (11, 10, 10)
    assert extended([*same, "1", "2"], [*same, "x", "1", "2"]) == (10, 11, 10)
    assert extended([*same, "x", "1", "y", "2", "3", "4"], [*same, "z", "1", "z", "2", "3", "4"]) == (14, 14, 12)
