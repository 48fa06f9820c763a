"""Ranked search against a version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from flatcast.llm import lexical_search
from flatcast.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _ in items if i is not None}:
        wanted = set().union(*(terms(t) for i, t in items if i == item))
        scores = []
        for doc, c in counts:
            length = 50 + 50 * sum(c.values()) * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                for t in wanted & c.keys()
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        found += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=repr)


# Made-up texts: null, empty, repeated, without an id, one very long, terms that lie within others.
WORDS = ["a", "an", "and", "sand", "Straße", "straße", "ÉTÉ", "été", "x1", "1", "日本", "the", "THE", "it's", "under_score", "n\x00o"]


@pytest.fixture(scope="module")
def texts():
    choice = random.Random(3)
    docs = [(k, " ".join(choice.choices(WORDS, k=choice.randrange(30)))) for k in range(400)]
    docs += [(1000 + k, "sand and the 日本") for k in range(60)]
    docs += [(2000, None), (2001, ""), (2002, "-- . !"), (None, "été x1 été"), (2003, "été, sand-a " * 30_000), (7, docs[7][1])]
    items = [(k, " ".join(choice.choices(WORDS, k=5))) for k in range(12)]
    items += [(50, None), (51, ""), (52, "unheard"), (53, "an"), (53, "x1"), (None, "an")]
    return docs, items


@pytest.mark.parametrize("limits", [(1_000_000, 2_000_000, 2_000_000), (40, 300, 50)])
def test_ranking(spark, texts, monkeypatch, limits):
    for name, value in zip(("BLOCK_BYTES", "STRETCH_BYTES", "HELD_SCORES"), limits):
        monkeypatch.setattr(lexical_search, name, value)
    docs, items = texts
    found = search_documents(
        spark.createDataFrame([(i, t, 0, 0) for i, t in docs], "doc_id long, text string, item_id int, score int"),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int"),
        top=10,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == brute_force(docs, items, 10)


def test_nothing_to_find(spark, texts):
    docs, items = (spark.createDataFrame(rows, f"{name} long, text string") for rows, name in zip(texts, ("doc_id", "item_id")))
    assert search_documents(docs.limit(0), items).count() == 0
    found = search_documents(docs, items.limit(0))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
