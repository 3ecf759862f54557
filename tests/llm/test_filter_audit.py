"""Filter audit against a plain replay of every order, document by document."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

import duckdb

from loginlens.llm import filter_audit
from tests.llm.conftest import ODD_TEXTS

FAILS = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
    "D": lambda text, words: bool(re.search("[#$%&*|]", text)),
}


def replay(docs, labels):
    """Rows (part, order, step, kept, removed, redundant, unique fails, good lost, toxic lost, shapley) one by one."""
    texts = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            texts[text or ""] = min(doc_id, texts.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {f for f, fails in FAILS.items() if fails(text, words)}
        if doc_id is not None and texts[text] < doc_id:
            failed.add("E")
        parts[lang or ""].append((doc_id, failed))
    good = {d for d, q, _ in labels if q == 1}
    toxic = {d for d, _, t in labels if t == 1}
    rows = {}
    for part, members in parts.items():
        share = defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [m for m in left if f in m[1]]
                left = [m for m in left if f not in m[1]]
                share[f] += len(gone)
                rows[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(f in m[1] for m in members) - len(gone),
                    sum(m[1] == {f} for m in members),
                    sum(m[0] in good for m in gone),
                    sum(m[0] in toxic for m in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(share[order[step - 1]])
    return rows


def found(audit):
    return {(r[0], r[1], r[2]): list(r[3:]) for r in audit.collect()}


def test_equals_a_replay(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        docs = duckdb.sql(f"SELECT doc_id, text, lang FROM '{folder}/documents.parquet'").fetchall()
        labels = duckdb.sql(f"SELECT doc_id, quality, toxic FROM '{folder}/labels.parquet'").fetchall()
        assert found(filter_audit.audit_of_documents(spark, folder)) == replay(docs, labels)


def test_odd_rows(spark, no_docs):
    # Made-up rows: repeated and null ids, copies across parts, repeated and missing labels.
    fair = " ".join(f"word{i}" for i in range(120))
    rows = [(i, text, None) for i, text in enumerate(ODD_TEXTS)]
    rows += [(50, fair, "en"), (50, fair, "en"), (60, fair, "de"), (None, fair, "en"), (None, fair, ""), (70, "A" * 50, "en")]
    marks = [(60, 1, 0), (60, None, 1), (50, 0, None), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, mask int")
    labels = spark.createDataFrame([(*m, "x") for m in marks], "doc_id long, quality int, toxic int, part string")
    assert found(filter_audit.audit(docs, labels)) == replay(rows, [m for m in marks if m[0] is not None])
    assert filter_audit.audit(no_docs, labels).collect() == []


def test_fields_hold_large_sums():
    # 2**40 documents of every kind leave each field below its width.
    total = sum((1 << 40) * wide for wide in filter_audit.outcomes())
    fields = [total >> (64 * i) & ((1 << 64) - 1) for i in range(filter_audit.STEPS + 1)]
    assert fields[-1] == 32 << 40
    assert sum(fields[:5]) == 31 << 40 and total >> (64 * len(fields)) == 0
