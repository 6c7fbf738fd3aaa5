"""Phrase counts and collocations against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa

from swapyard.llm import phrases
from swapyard.llm.phrases import BREAKS, SPACES, collocations, frequent_phrases
from swapyard.llm.storage import stored
from swapyard.llm.words import Words, byte_table

DOCS = "doc_id long, text string, lang string, words int, n string"


def lower(text):
    return re.sub("[A-Z]", lambda x: x.group().lower(), text or "")


def plain_counts(rows, longest):
    counts, words = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            counts.update((lang, tuple(own[i : i + n])) for n in range(1, longest + 1) for i in range(len(own) - n + 1))
    return counts, words


def plain_collocations(rows, least, longest, top):
    counts, words = plain_counts(rows, longest)
    found = {}
    kept = {key: a for key, a in counts.items() if a >= least and len(key[1]) > 1}
    for (lang, phrase), a in kept.items():
        inside = lambda x: any(x[i : i + len(phrase)] == phrase for i in range(len(x) - len(phrase) + 1))
        if any(own == lang and len(x) > len(phrase) and n >= a and inside(x) for (own, x), n in kept.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]], k) for k in range(1, len(phrase))]
        score, _, left, right = min((1000 * a * words[lang] // (x * y), k, x, y) for x, y, k in cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return {(lang, i, p.decode(), -a, x, y, words[lang], -s) for lang, own in found.items() for i, (s, a, p, x, y) in enumerate(sorted(own)[:top], 1)}


def made_up(count, seed=3):
    """Texts of a few words of which some stand together often."""
    some = random.Random(seed)
    vocabulary = ["New", "york", "city", "a", "b", "c", "d,", "e", "É", "f.", "zz", "\x85", "g\nh", " "]
    for i in range(count):
        words = some.choices(vocabulary, k=some.choice([0, 1, 5, 40])) + ["new york city hall"] * some.choice([0, 0, 2])
        yield (i // 2, some.choice([" ", "  ", "\t "]).join(words), some.choice(["en", "de", None, ""]), 1, "x")


def test_words_and_pieces():
    texts = pa.array(["", "A b,c", None, "d", " É  e\n", "f"])
    found = Words(texts[1:], SPACES, BREAKS)
    assert [found.distinct[i].as_py() for i in found.codes] == ["a", "b", "c", "d", "É", "e", "f"]
    assert found.rows.tolist() == [0, 0, 0, 2, 3, 3, 4]
    assert len(set(found.pieces[[0, 2, 3, 4, 6]].tolist())) == 5 and found.pieces[0] == found.pieces[1] and found.pieces[4] == found.pieces[5]
    assert len(Words(pa.array([None, ""], pa.string()), byte_table(b" ")).codes) == 0


def test_frequent_phrases_are_counted_whole(spark):
    rows = [*made_up(400), (900, "long " * 30_000, "en", 1, "x")]
    counts, words = plain_counts(rows, 4)
    for shards in (1, 2, 3):
        found, totals = frequent_phrases(spark.createDataFrame(rows, DOCS), 20, 4, shards=shards)
        assert {(r.lang, tuple(r.phrase.split(" "))): r.n for r in found.collect()} == {key: n for key, n in counts.items() if n >= 20}
        assert {r.lang: r.words for r in totals.collect()} == dict(words)


def test_the_longest_phrases_cause_no_further_scan(spark, monkeypatch):
    names = []
    monkeypatch.setattr(phrases, "stored", lambda df, name: names.append(name) or stored(df, name))
    rows = [(i, "new york", "en", 1, "x") for i in range(100)]
    found, _ = frequent_phrases(spark.createDataFrame(rows, DOCS), 10, 2)
    assert {r.phrase: r.n for r in found.collect()} == {"new": 100, "york": 100, "new york": 100}
    # Two shards: both words are frequent after the first scan, and pairs are counted in the next two.
    assert names.count("phrases") == 3


def test_collocations_equal_a_plain_version(spark):
    rows = [*made_up(300, 5)]
    found = {tuple(row) for row in collocations(spark.createDataFrame(rows, DOCS), 5, 5, 25).collect()}
    assert found == plain_collocations(rows, 5, 5, 25) and len(found) > 50
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations(spark.createDataFrame([(1, None, None, None, None)], DOCS)).collect() == []
