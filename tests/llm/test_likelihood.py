"""Text likelihoods against a plain backoff model, and on held-out texts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from swapyard.llm import likelihood, words
from swapyard.llm.likelihood import DISCOUNTED, discounts, likelihoods
from swapyard.llm.storage import stored

DOCS = "doc_id long, text string, learned boolean, shard string"


def tokens(text):
    text = re.sub("[A-Z]", lambda x: x.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", text), None]


class Plain:
    """The same model in dictionaries."""

    def __init__(self, texts):
        own = [tokens(text) for text in texts]
        self.words = Counter(word for text in own for word in text)
        self.pairs = Counter(pair for text in own for pair in zip([None, *text], text))
        self.size = self.words.total() + len(self.words) + 1
        seen = Counter(self.pairs.values())
        self.factors = discounts([seen[r] for r in range(1, DISCOUNTED + 2)])

    def alone(self, word):
        return (self.words[word] + 1) / self.size

    def after(self, before, word):
        followers = {w: n for (v, w), n in self.pairs.items() if v == before}
        if not followers:
            return self.alone(word)
        size = self.words[before] + (self.words[before] > DISCOUNTED)
        lowered = {w: self.factors[min(n, DISCOUNTED + 1)] * n / size for w, n in followers.items()}
        rest = (1 - sum(lowered.values())) / (1 - sum(map(self.alone, followers)))
        return lowered.get(word, rest * self.alone(word))


def made_up(count, seed):
    """Texts in which each word makes a few others likely."""
    some = random.Random(seed)
    for i in range(count):
        word, text = 0, []
        for _ in range(some.choice([0, 3, 30])):
            word = (word * 7 + some.choice([1, 1, 1, 2, 3])) % 40 if some.random() < 0.95 else some.randrange(400)
            text.append(f"{'W' if word % 3 else 'É'}{word}")
        yield i, some.choice([" ", "\n\t"]).join(text), i % 5 != 0, "x"


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(words, "AT_ONCE", 500)
    monkeypatch.setattr(likelihood, "AT_ONCE", 500)
    rows = [*made_up(150, 1), (7, "w1 w2", True, None), (900, None, True, None), (901, "new words", None, None), (902, " \x85 ", False, None)]
    rows += [(903 + i, "always together", True, "") for i in range(9)] + [(950, "always apart", False, "")]
    model = Plain([text for _, text, learn, _ in rows if learn])
    for before in [None, "w1", "always", "together", "unseen"]:
        assert sum(model.after(before, word) for word in [*model.words, "unseen"]) == pytest.approx(1)
    found = likelihoods(spark.createDataFrame(rows, DOCS).repartition(3), F.col("learned")).collect()
    assert len(found) == len(rows)
    expected = {}
    for doc_id, text, learn, _ in rows:
        own = tokens(text)
        base, score = sum(math.log10(model.alone(w)) for w in own), sum(math.log10(model.after(*x)) for x in zip([None, *own], own))
        expected.setdefault(doc_id, []).append((len(own), sum(w in model.words for w in own), bool(learn), base, score))
    for doc_id, wanted in expected.items():
        got = sorted((r.n_tokens, r.n_known, r.learned, r.base_score, r.score) for r in found if r.doc_id == doc_id)
        assert len(got) == len(wanted)
        for one, other in zip(got, sorted(wanted)):
            assert one == pytest.approx(other)
    assert {r.train_tokens for r in found} == {model.words.total()}


def test_held_out_texts_are_likelier_than_by_their_words_alone(spark):
    found = likelihoods(spark.createDataFrame([*made_up(1500, 2)], DOCS), F.col("learned")).where("not learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.8 * found[1]


def test_nothing_to_learn_from(spark):
    assert likelihoods(spark.createDataFrame([], DOCS), F.lit(True)).collect() == []
    row = likelihoods(spark.createDataFrame([(1, "a b", None, None)], DOCS), F.lit(None).cast("boolean")).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)


def test_stored_shards_are_smaller_than_their_texts(spark, monkeypatch):
    sizes = {}

    def measured(df, name, **options):
        out = stored(df, name, **options)
        sizes[name] = sum(os.path.getsize(urlparse(file).path) for file in out.inputFiles())
        return out

    monkeypatch.setattr(likelihood, "stored", measured)
    some = random.Random(1)
    texts = [" ".join(f"w{some.randrange(5000)}" for _ in range(2000)) for _ in range(50)]
    docs = spark.createDataFrame([(i, text, True, "x") for i, text in enumerate(texts)], DOCS).coalesce(1)
    assert likelihoods(docs, F.col("learned")).count() == len(texts)
    assert sizes["text-shards"] < sum(map(len, texts))
