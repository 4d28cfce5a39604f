"""Lexical search against a score worked out for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from retailflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id string, text string, query int"


def count_text(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(TERM.findall(lowered))


def every_score(docs, items, k):
    counted = [(i, count_text(t)) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counted:
            length = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in count_text(text)
                if c[t]
            )
            if score > 0:
                scores.append((-score, i is not None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    lexicon = [rng.choice("abcdeÉ日") * rng.randint(1, 3) + str(i) for i in range(120)]
    say = lambda n: " ".join(rng.choices(lexicon, weights=[1 / (i + 1) for i in range(120)], k=n))
    docs = [(i, say(rng.randint(0, 80))) for i in range(300)]
    docs += [(900, docs[7][1]), (901, docs[7][1]), (901, docs[7][1]), (None, docs[7][1]), (902, None), (903, " .,\n"), (904, say(30_000))]
    items = [(f"q{i}", say(25).upper().replace("É", "é")) for i in range(12)] + [("copy", docs[7][1]), ("none", None), (None, "a0-a0;b1"), ("new", "zzz")]
    return docs, items


@pytest.mark.parametrize("terms_at_once", [search.TERMS_AT_ONCE, 60])
def test_search_ranks_as_scoring_every_document_does(spark, rows, monkeypatch, terms_at_once):
    monkeypatch.setattr(search, "TERMS_AT_ONCE", terms_at_once)
    docs, items = rows
    tables = spark.createDataFrame([(*d, "x") for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in items], ITEMS)
    assert sorted(map(tuple, search.search(*tables, k=7).collect()), key=str) == every_score(docs, items, 7)


def test_empty_tables_give_no_rows(spark, rows):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([("a", "one two", 1)], ITEMS)
    assert search.search(docs, items).count() == 0
    assert search.search(spark.createDataFrame([(1, "one", "")], DOCS), items.limit(0)).count() == 0


def test_a_repeated_item_is_answered_twice(spark):
    docs = spark.createDataFrame([(1, "one two", ""), (2, "three", ""), (3, "three four", "")], DOCS)
    items = spark.createDataFrame([("a", "one", 1), ("a", "one", 1)], ITEMS)
    assert [r.doc_id for r in search.search(docs, items).collect()] == [1, 1]
