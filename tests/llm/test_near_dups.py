"""Near duplicates against all pairs, and signatures against exact similarities."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from loginlens.llm import near_dups


def _bag(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def _similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def _classes(texts):
    """Groups by comparing all pairs, as doc_id to smallest doc_id."""
    bags, root = {d: _bag(t or "") for d, t in texts.items()}, {d: d for d in texts}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for d in texts:
        for e in texts:
            if d < e and ((texts[d] or "") == (texts[e] or "") or bags[d] and _similarity(bags[d], bags[e]) >= 0.8):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: find(d) for d in texts}


def test_signatures_estimate_weighted_similarity():
    pick = random.Random(4)
    for weights in ((1,), (1, 2, 3, 7, 30)):
        errors = []
        for _ in range(60):
            base = {i: pick.choice(weights) for i in range(60)}
            other = {i: w if pick.random() < 0.7 else pick.choice((0, 1, *weights)) for i, w in base.items()}
            bags = [Counter({k: w for k, w in bag.items() if w}) for bag in (base, other)]
            rows = np.concatenate([np.full(len(b), i) for i, b in enumerate(bags)])
            hashes = near_dups._mix(np.array([k for b in bags for k in b], np.uint64) + np.uint64(pick.getrandbits(60)))
            found = near_dups.signatures(rows, hashes, np.array([w for b in bags for w in b.values()]), 2)
            errors.append((found[0] == found[1]).mean() - _similarity(*bags))
        assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 0.08


def test_parities_never_differ_in_more_places_than_the_multisets():
    pick = random.Random(9)
    for size in (3, 40, 900):
        base = pick.choices(range(size), k=size * 2)
        texts = [" ".join(f"w{pick.choice((w, w, w, 0))}" for w in base) for _ in range(12)] + ["", "w0 " * size]
        bags = [_bag(text) for text in texts]
        found = near_dups.parities(*near_dups.shingles(texts), len(texts))
        for i, a in enumerate(bags):
            for j, b in enumerate(bags):
                differing = int(np.bitwise_count((found[i] ^ found[j]).view(np.uint64)).sum())
                assert differing <= sum(((a | b) - (a & b)).values())
                assert i != j or differing == 0


def test_shingles_are_counted():
    texts = ["a b c d e f", "", " x  y\n", "a b c d e a b c d e a b c d e", "É é É é É é"]
    rows, hashes, counts = near_dups.shingles(texts)
    for i, text in enumerate(texts):
        assert sorted(counts[rows == i]) == sorted(_bag(text).values())
    assert hashes[rows == 0].tolist() != hashes[rows == 3].tolist()
    assert set(hashes[rows == 0]) & set(hashes[rows == 3])


def test_groups_equal_those_of_all_pairs(spark):
    # Made-up texts: chains of small edits, many copies, and odd rows.
    pick = random.Random(6)
    vocabulary = [f"w{i}" for i in range(500)]
    texts, d = {}, 0
    for _ in range(25):
        words = pick.choices(vocabulary, k=pick.randint(30, 120))
        for _ in range(pick.randint(1, 9)):
            texts[d] = " ".join(words)
            d += 1
            for _ in range(pick.randint(0, 3)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
    for text in (None, "", " ", "\n", "one two", "ONE  two", "one three", "same " * 500, "same " * 480, "same " * 100):
        texts[d] = text
        d += 1
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    want = _classes(texts)
    got = {r.doc_id: r for r in near_dups.near_copies(docs).collect()}
    assert {i: r.group_id for i, r in got.items()} == want
    assert {i for i, r in got.items() if r.kept} == set(want.values())
    kept = near_dups.drop_near_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_only_texts_without_words(spark):
    texts = [None, "", " ", "\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.group_id for r in near_dups.near_copies(docs).collect()} == _classes(dict(enumerate(texts)))


def test_no_documents(no_docs):
    assert near_dups.near_copies(no_docs).collect() == []
    assert near_dups.drop_near_copies(no_docs).collect() == []
