"""Ranked search against scoring every document."""

import collections
import math
import random
import re

import numpy as np
from tarmac.llm import search
from tests.llm.conftest import prose


def slow_ranks(documents, items, best):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                 re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    split = [(i, collections.Counter(terms(t)), len(terms(t))) for i, t in documents]
    n_docs, total = sum(n > 0 for _, _, n in split), sum(n for _, _, n in split)
    held_by, found = collections.Counter(t for _, tf, _ in split for t in tf), []
    for item, text in set(items):
        scored = []
        for doc, tf, n in split:
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                        * (10 ** 9 * tf[t] // (1000 * tf[t] + 12 * (75 + 25 * n * n_docs // total)))
                        for t in terms(text) if tf[t])
            if score > 0:
                scored.append((-score, doc is not None, doc))
        found += [(item, rank, doc, -s) for rank, (s, _, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found, key=str)


def test_ranks_equal_scoring_every_document(spark, odd_documents, monkeypatch):
    rng = random.Random(4)
    documents = [(i, prose(rng.randrange(120), i)) for i in range(1000, 2500)]
    documents += [(3000 + i, "Old stone houses, é漢字 boats") for i in range(40)]  # ties
    frame = spark.createDataFrame(documents, "doc_id long, text string").unionByName(odd_documents.select("doc_id", "text"))
    rows = [(r.doc_id, r.text) for r in frame.collect()]
    items = [(i, prose(rng.randrange(1, 60), i * 31)) for i in range(30)] + [
        (40, "stone STONE boats é漢字"), (41, None), (42, "..."), (43, "absent"), (44, "river"), (44, "river")]
    wanted = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(search, "BLOCK_TERMS", 300)  # several blocks
    got = search.rank_documents(frame.repartition(5), wanted)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == slow_ranks(rows, items, 20)


def test_bounds_hold_and_spare_leaves():
    rng = np.random.default_rng(2)
    groups = rng.integers(0, 20, 3000)  # the documents of a group are much alike
    term = (groups[:, None] * 10 + np.arange(6)).ravel()
    value = 10 ** 8 * (1 + groups[:, None] % 7 + np.arange(6)) + rng.integers(0, 10 ** 6, (3000, 6))
    documents = search.Vectors(np.arange(3000), np.arange(0, 18_001, 6), term, value.ravel())
    texts = search.Vectors(np.arange(20), np.arange(0, 101, 5), np.arange(200).reshape(20, 10)[:, :5].ravel(), np.ones(100, np.int64))
    tree, seen = search.build_tree(documents, search.group_terms(texts, np.arange(200))), []

    def check(node):
        if node.halves:
            return np.concatenate([check(half) for half in node.halves])
        for i in range(20):
            text = np.zeros(200, np.int64)
            text[texts.term[texts.first[i]:texts.first[i + 1]]] = 1
            assert (node.documents.dot(text) <= node.bound[i]).all()
        seen.append(node)
        return node.documents.row

    assert sorted(check(tree)) == list(range(3000))
    text = np.zeros(200, np.int64)
    text[:5] = 1
    held = search.search_tree(tree, 0, text, [], 10, list(range(3000)))
    assert [s for s, _ in held] == sorted(documents.dot(text).tolist(), reverse=True)[:10]
    assert sum(node.bound[0] >= held[-1][0] for node in seen) < len(seen) / 2


def test_search_of_nothing(spark, odd_documents):
    items = spark.createDataFrame([(1, "one river")], "item_id long, text string")
    assert search.rank_documents(odd_documents.limit(0), items).count() == 0
    assert search.rank_documents(odd_documents, items.limit(0)).count() == 0
