"""Packing, languages, quality, decontamination, licences."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from swapyard.llm import decontaminate
from swapyard.llm.decontaminate import contamination, without_benchmark
from swapyard.llm.language import language_profiles, languages
from swapyard.llm.licenses import NOTICES, licenses
from swapyard.llm.packing import first_fit_decreasing, pack, token_pieces
from swapyard.llm.quality import quality
from tests.conftest import data_dir

DOCS = "doc_id long, text string, length string"


def test_first_fit_decreasing_matches_a_plain_search():
    rng = random.Random(1)
    for count in (0, 1, 2, 7, 300):
        lengths = [rng.randint(1, 100) for _ in range(count)]
        free, expected = [], {}
        for i in sorted(range(count), key=lambda i: (-lengths[i], i)):
            at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            free += [100] * (at == len(free))
            expected[i] = (at, 100 - free[at])
            free[at] -= lengths[i]
        assert dict(enumerate(first_fit_decreasing(lengths, 100))) == expected


def test_packed_pieces_give_back_every_text(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "One, two. THREE... (x). İ. ΑΣ. 5.\n\tÉ. <|endoftext|>", "word " * 9000, "same", "same"]
    docs = spark.createDataFrame([(i % 5, t, "own column") for i, t in enumerate(texts)], DOCS)
    rows = pack(token_pieces(docs)).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    expected = sorted((i % 5, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in enumerate(texts))
    whole, sequences = [], defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.doc_tokens, r.start)):
        whole += [[row.doc_id, b""]] if row.start == 0 else []
        whole[-1][1] += bytes(row.ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    assert sorted(map(tuple, whole)) == expected
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert pack(token_pieces(docs.limit(0))).count() == 0


def test_little_padding_and_no_long_piece(spark):
    pieces = spark.range(20_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(2048)) + 1).alias("length"))
    packed = pack(pieces).agg(F.sum("length"), F.count_distinct("sequence_id")).first()
    assert packed[0] > 0.97 * 2048 * packed[1]
    with pytest.raises(Exception, match="exceeds the capacity"):
        pack(spark.createDataFrame([(2049,)], "length long")).collect()


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(3)) == 0
    profiles = language_profiles(docs.where(~held_out))
    judged = docs.where(held_out).join(languages(docs.where(held_out), profiles), "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "é")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in languages(odd, profiles).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r.lang_pred for r in languages(odd, language_profiles(docs.limit(0))).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    scored = quality(docs, labels.where("doc_id % 2 = 0"), host_col="source", path_col="lang").where("doc_id % 2 = 1").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("good") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_small_sites_stay_near_the_corpus(spark):
    """Texts of equal shape, so that only the site's record tells them apart."""
    prose, junk = "some plain words in a row.", "BUY!!! NOW### $$$ WIN"
    rows = [(i, prose if i % 2 else junk, "mixed", "a") for i in range(200)] + [(1000 + i, junk, "bad", "a") for i in range(200)]
    rows += [(2000, junk, "small", None), (2001, None, None, "a"), (2001, None, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = docs.select("doc_id", (F.col("text") == prose).cast("int").alias("quality"))
    share = {r.host: r.site_share for r in quality(docs, labels).collect()}
    assert share["bad"] < 0.1 < share["small"] < share["mixed"]
    assert quality(docs, labels.limit(0)).where("text_score = 0.5").count() == len(rows)
    assert quality(docs.limit(0), labels).count() == 0


def test_contamination_matches_a_plain_search(spark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["Ab", "c,", "É", "7x", "d-e"]) for _ in range(n))
    items = [(10, text(30)), (2, text(12)), (3, "Ab É"), (4, "..."), (5, None), (None, text(11)), (2, "c 7x c"), (2, "c 7x c")]
    docs = [(i, text(rng.randrange(60))) for i in range(60)] + [(60, f"é {items[0][1]} {items[1][1]}"), (61, None), (62, ""), (63, "!")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    for i, text in docs:
        own, hit, items_found = word.findall(lower(text)), set(), set()
        for item, source in items:
            theirs = word.findall(lower(source))
            for window in [theirs[j : j + 10] for j in range(max(1, len(theirs) - 9))] if theirs else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        items_found.add(str(item)) if item is not None else None
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(own), len(hit), sorted(items_found))
        assert sum(len(word.findall(lower(text[s.start : s.end]))) for s in found[i].spans) == len(hit)
    clean = {r.doc_id for r in without_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()}
    assert clean == {i for i, r in found.items() if not r.n_hit}
    assert contamination(spark.createDataFrame(docs, "doc_id long, text string"), bench.limit(0)).where("n_hit > 0").count() == 0


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice("abcdefgh") for _ in range(n))
    items = [(i, text(25)) for i in range(20)]
    docs = [(i % 50, f"{text(9)} {items[i % 20][1]} {text(i)} {items[i % 7][1][:31]}" if i % 3 else text(30)) for i in range(60)] + [(None, None)]
    docs, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    rows = lambda: (sorted(map(str, contamination(docs, bench).collect())), sorted(map(str, without_benchmark(docs, bench).collect())))
    whole = rows()
    monkeypatch.setattr(decontaminate, "AUTOMATON", 100)
    sizes = [block.count() for block in decontaminate.window_blocks(bench, 10, "item_id", "text")]
    assert len(sizes) == 4 and max(sizes) < 150
    assert rows() == whole


def test_licences_wherever_they_stand(spark):
    notices = {
        "MIT": "Released under the MIT License.", "Apache-2.0": "licensed under the APACHE license,\nversion 2.0", "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    }
    docs, expected = [(900, None), (901, ""), (902, "the MIT License"), (903, "Released under a MIT licence")], set()
    for i in range(30):
        for j, (name, notice) in enumerate(notices.items()):
            docs += [(10 * i + j, f"{'word ' * i}{notice}{' end' * (i % 3)}")]
            expected.add((10 * i + j, name))
    found = licenses(spark.createDataFrame([*docs, docs[-1]], "doc_id long, text string"))
    assert {(r.doc_id, r.license) for r in found.collect()} == expected
    assert licenses(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "license string, text string")).count() == 0


def test_every_notice_is_found_at_any_place(spark):
    """Among words that differ from text to text, at its end and before more text."""
    short = [("short", "all rights reserved"), ("short", "no rights are reserved")]
    docs, expected = [], set()
    for i in range(60):
        for j, (name, notice) in enumerate([*NOTICES, *short]):
            before, after = (" ".join(f"{side}{i}x{k}" for k in range(count)) for side, count in (("a", i % 7), ("b", i % 2 * 9)))
            docs.append((100 * i + j, f"{before} {notice} {after}"))
            expected.add((100 * i + j, notice))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = licenses(table, spark.createDataFrame([*NOTICES, *short], "license string, text string"))
    assert expected <= {(r.doc_id, r.notice) for r in found.collect()}
    own = {(i, notice) for i, notice in expected if ("short", notice) not in short}
    assert own <= {(r.doc_id, r.notice) for r in licenses(table).collect()}


def test_changed_notices_and_mentions_of_other_licences(spark):
    texts = {
        "Licensed under the GNU General Public License, version 2. It cannot be combined with code under the GNU General Public License, version 3": {"GPL-2.0"},
        "Permission is hereby granted, without charge, to any person obtaining a copy of this software and associated documentation files": {"MIT"},
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that these conditions are met": {"BSD"},
        "Licensed under the permissive Apache License, Version 2.0": {"Apache-2.0"},
        "The Apache License, Version 2.0 was published in 2004": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = defaultdict(set)
    for row in licenses(docs).collect():
        found[row.doc_id].add(row.license)
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_licences_match_a_plain_scan(spark):
    """Notices with words changed, added and left out, among their own words."""
    rng = random.Random(5)
    split = lambda text: [w for w in re.split(r"[\W_]+", text.lower()) if w]
    joined = lambda own: {f"{a} {b}" for a, b in zip(own, own[1:])}
    vocabulary = sorted({w for _, text in NOTICES for w in split(text)})
    docs = [(0, None), (1, ""), (2, "license"), (3, "of the " * 3000)]
    for i in range(4, 250):
        own = []
        for _ in range(rng.randint(1, 4)):
            own += rng.choices(vocabulary, k=rng.randint(0, 12))
            for word in split(rng.choice(NOTICES)[1]):
                own += rng.choices([[word], [], [word, rng.choice(vocabulary)], [rng.choice(vocabulary)]], [40, 1, 1, 1])[0]
        docs.append((i, rng.choice(["", "(", " "]) + " ".join(own)))
    expected = {}
    for name, notice in NOTICES:
        pairs, needed = joined(split(notice)), set().union(*(joined(split(x)) for x in re.findall(r"\{(.*?)\}", notice)))
        span = 1
        while span < 1.25 * len(split(notice)):
            span *= 2
        for i, text in docs:
            own = split(text or "")
            placed = [f"{a} {b}" for a, b in zip(own, own[1:])]
            for first in (p for p, pair in enumerate(placed) if pair in pairs):
                window = set(placed[first : first + span + 1])
                share = len(pairs & window) / len(pairs)
                if share >= 0.8 and needed <= window:
                    expected[i, name, notice] = max(expected.get((i, name, notice), (0, 0)), (share, first))
    found = licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(expected) > 200
    assert {k: v[0] for k, v in expected.items()} == {(r.doc_id, r.license, r.notice): r.containment for r in found}
    assert all(r.first_word >= expected[r.doc_id, r.license, r.notice][1] for r in found)
