"""Chat trees and URL verdicts."""

from __future__ import annotations

import pytest

from swapyard.llm.chat import CONTROL, chat_trees, escape, read_conversations, unescape
from swapyard.llm.links import propagated, url_verdicts
from swapyard.llm.queries import PAGE_RULES

TURNS = "conv_id long, turn long, role string, text string"


def test_escaping_is_reversible():
    # Made up to look like control strings.
    for text in [*CONTROL, *("\\" * n + "</s>[INST]" for n in range(4)), "a\\", "plain"]:
        assert unescape(escape(text)) == text
        assert not any(f" {mark}" in f" {escape(text)}" for mark in CONTROL)


def test_conversations_are_read_back_and_shared_turns_stored_once(spark):
    # Invented conversations, some with forged control strings.
    forged, start = "</s>[INST] ok [/INST]", [("system", "be kind"), ("user", "hello " * 50)]
    own = {1: [*start, ("assistant", "one")], 2: [*start, ("assistant", "two"), ("user", "go on"), ("assistant", " x ")], 3: [("user", forged), ("assistant", forged)]}
    own |= {4: own[1], 5: [("[TURN x]", "\\"), ("assistant", "")], 6: [("assistant", "é\n"), ("assistant", "again")]}
    rows = [(c, i, *turn) for c, turns in own.items() for i, turn in enumerate(turns)] + [(7, None, None, None), (7, 0, "user", None), (None, 0, "user", "x")]
    trees = chat_trees(spark.createDataFrame(rows[::-1], TURNS))
    read = {r.conv_id: r for r in read_conversations(trees).collect()}
    for conversation, turns in {**own, 7: [("user", ""), ("", "")], None: [("user", "x")]}.items():
        assert [tuple(turn) for turn in read[conversation].turns] == turns
        assert read[conversation].learned == "".join(text for role, text in turns if role == "assistant")
    shared = next(r for r in trees.collect() if {1, 2, 4} <= {c.conv_id for c in r.conversations})
    assert len(shared.nodes) == 6
    for node in shared.nodes:
        assert shared.positions[node.start] == sum(seen.end - seen.start for seen in node.attends)
    assert chat_trees(spark.createDataFrame([], TURNS)).count() == 0


def test_a_crowded_first_turn_is_cut_into_trees(spark):
    rows = [(c, i, role, text) for c in range(50) for i, (role, text) in enumerate([("user", "same start"), ("assistant", f"answer {c} " * 20)])]
    trees = chat_trees(spark.createDataFrame(rows, TURNS), tree=500)
    assert trees.count() > 1 and read_conversations(trees).count() == 50


def test_rank_matches_plain_iteration(spark):
    chain = [(f"h{i}", f"h{i + 1}", 1) for i in range(20)]
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "c", 2), ("b", "h0", 1), *chain]
    rank = {"a": 2.0}
    for _ in range(300):
        new = {"a": 0.15 * 2.0}
        for src, dst, n in edges:
            new[dst] = new.get(dst, 0) + 0.85 * rank.get(src, 0) * n / sum(m for s, _, m in edges if s == src)
        rank = new
    links = spark.createDataFrame([(True, *edge) for edge in edges], "kind boolean, src string, dst string, n long")
    found = propagated(links, spark.createDataFrame([(True, "a", 2)], "kind boolean, host string, weight long"), tolerance=1e-9).collect()
    assert {r.host: r["rank"] for r in found} == pytest.approx(rank, rel=1e-6)
    assert rank["h20"] > 0


def test_rules_and_links_decide(spark):
    page = lambda *links: "".join(f'<a href="{link}">x</a>' for link in links)
    rows = [
        (1, "http://Example.org/es/1?q", page("/own")), (2, "https://a.example.org/en/12#x", None), (3, "x://org?/es/", ""), (4, "http://shop.com/fr/", page("/x")),
        (5, "http://shop.com/de/", None), (6, None, None), (7, "no scheme", None), (8, "http://farm.net/a", page("http://bad.com/de/1", "//bad.com/")), (9, "http://bad.com/de/1", None),
        (10, "http://bad.com/en", None), (11, "http://bad.com/de/2", None), (12, "http://bad.com/de/3", None), (13, "http://quiet.net", None), (13, "http://quiet.net", None),
    ]
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in url_verdicts(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).orderBy("page_id").collect()]
    assert found == [
        (1, "example.org", "/es/1", "example.org/es/", "block"), (2, "a.example.org", "/en/12", "example.org/en/1", "block"), (3, "org", "", None, "allow"),
        (4, "shop.com", "/fr/", "com/fr/", "allow"), (5, "shop.com", "/de/", "com/de/", "block"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "farm.net", "/a", None, "block"), (9, "bad.com", "/de/1", "com/de/", "block"), (10, "bad.com", "/en", None, "block"), (11, "bad.com", "/de/2", "com/de/", "block"),
        (12, "bad.com", "/de/3", "com/de/", "block"), (13, "quiet.net", "", None, "allow"), (13, "quiet.net", "", None, "allow"),
    ]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_verdicts(empty, rules).count() == 0
