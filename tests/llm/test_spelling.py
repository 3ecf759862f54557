"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import duckdb
from hypothesis import given
from hypothesis import strategies as st

from loginlens.llm import spelling
from tests.llm.conftest import ODD_TEXTS


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_words(docs):
    found = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1 :]
            if len(run) >= 6:
                found[run] += 1
    return {w: n for w, n in found.items() if n >= 5}


def neighbours(words):
    """Near words by trying every change; letters beyond those of the words can't match."""
    letters = sorted(set("".join(words)))
    near = {}
    for w in words:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        tries = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
        tries |= {a + c + b[1:] for a, b in cuts if b for c in letters}
        near[w] = sorted(x for x in tries - {w} if x in words)
    return near


def plain(docs):
    words = plain_words(docs)
    near = neighbours(words)
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 5 * words[w]:
            form[w] = best
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    return rows


def test_equals_trying_every_change(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        docs = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet' WHERE doc_id IS NOT NULL").fetchall()
        found = spelling.variants(spark.createDataFrame(docs, "doc_id long, text string")).collect()
        wanted = plain(docs)
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_odd_rows_and_chains(spark, no_docs):
    # Made-up words: a chain of forms, ties, letters beyond A-Z, the two signs inside the letter range.
    counts = {"colours": 5, "colour": 25, "colourd": 25, "colouré": 130, "façade×": 7, "façades": 7, "ΑΒΓΔΕΖΗ": 9}
    texts = [*ODD_TEXTS, *(" ".join([w.upper() if w.isascii() else w] * n) for w, n in counts.items())]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, n int, word string")
    found = {tuple(r) for r in spelling.variants(frame).collect()}
    assert found == plain(docs)
    assert ("colours", "colouré", "colouré", 5, 3, 130) in found
    assert spelling.variants(no_docs).collect() == []


def test_near_words_of_a_dense_vocabulary(spark, monkeypatch):
    # Words over two letters share most grams; small limits make the dictionary extend and repeat them.
    monkeypatch.setattr(spelling, "SHORT_LIST", 3)
    rng = random.Random(5)
    words = {"".join(rng.choices("ab", k=rng.randint(6, 12))) for _ in range(900)}
    frame = spark.createDataFrame([(w, 9) for w in words], "word string, n long")
    found = sorted((r.word, r.near) for r in spelling.near_words(frame).collect())
    assert found == sorted((w, x) for w, others in neighbours(words).items() for x in others)


@given(st.text("abc", min_size=6, max_size=14), st.integers(0, 13), st.sampled_from("abcz"), st.sets(st.text("abc$", min_size=2, max_size=5)))
def test_a_change_spares_all_but_the_affected_grams(word, at, letter, frequent):
    at %= len(word)
    for changed in (word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]):
        (one, affected), (other, _) = spelling.variable_grams(word, frequent), spelling.variable_grams(changed, frequent)
        assert len(one) - sum((Counter(one) & Counter(other)).values()) <= affected
        assert changed == word or one_apart(word, changed)
