"""Ranked search, compared with scoring every document for every item."""

import math
import random
import re
from collections import Counter

from feedrecon.llm import ranked_search
from feedrecon.llm.ranked_search import search_documents

DOCUMENTS = "doc_id long, text string, score string, _id string"
ITEMS = "item_id long, text string, rank string"


def terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def scored_one_by_one(documents, items, limit):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    total, size = sum(1 for _, found in counted if found), sum(sum(found.values()) for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc, found in counted:
            m = 50 + 50 * sum(found.values()) * total // size
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * m))
                for t in wanted & found.keys()
            )
            if score > 0:
                scores.append((-score, doc is None, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:limit], 1)]
    return rows


def test_best_documents_are_those_of_full_scoring(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"{c}{i}" for i in range(40) for c in "abÉ"]

    def text(longest):
        return " ".join(rng.choice(vocabulary[: rng.choice([5, 30, 120])]) for _ in range(rng.randrange(longest)))

    documents = [(i, text(80)) for i in range(900)]
    # Copies tie; their ids decide. One text is very long, others have no terms.
    documents += [(1000 + i, documents[7][1]) for i in range(300)] + [(2000, "A0-b1_É2 " * 50_000), (2001, None), (2002, ""), (None, "a0 b0"), documents[3]]
    rng.shuffle(documents)
    items = [(i, text(12)) for i in range(30)] + [(50, None), (51, "nowhere"), (None, "a0"), (3, "b7 b8"), (60, documents[5][1]), (60, documents[5][1])]
    # Small trees, so that each task grows several.
    monkeypatch.setattr(ranked_search, "COUNTS_PER_TREE", 20_000)
    corpus = spark.createDataFrame([(*row, "x", "y") for row in documents], DOCUMENTS).repartition(3)
    asked = spark.createDataFrame([(*row, "z") for row in items], ITEMS)
    expected = sorted(scored_one_by_one(documents, items, 20), key=str)
    assert sorted(map(tuple, search_documents(corpus, asked, 20).collect()), key=str) == expected
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 12)
    assert sorted(map(tuple, search_documents(corpus, asked, 20).collect()), key=str) == expected


def test_search_of_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "a", "z")], ITEMS)
    assert search_documents(none, items).count() == 0
    assert search_documents(spark.createDataFrame([(1, "a", "x", "y")], DOCUMENTS), items.limit(0)).count() == 0
    assert search_documents(spark.createDataFrame([(1, None, "x", "y")], DOCUMENTS), items).count() == 0
