"""Line deduplication against a plain dictionary of lines."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pytest

from loginlens.llm import line_dups
from tests.llm.conftest import ODD_TEXTS


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def plain(docs):
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    rows = set()
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id
        ]
        rows.add((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return rows


def test_equals_a_dictionary(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        docs = duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()
        wanted = {(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in plain(docs)}
        found = line_dups.lines_of_documents(spark, folder).collect()
        assert len(found) == len(docs) and {tuple(r) for r in found} == wanted


@pytest.mark.parametrize("batches", [1, 3, 8])
def test_odd_rows_in_any_number_of_batches(spark, no_docs, batches):
    # Made-up lines: case and white space variants, repeats in one text, lines around 20 code points.
    shared, twenty, nineteen = "Subscribe to our newsletter", "ÄÖÜäöüßéèêñçøåæœÿïîô", "ÄÖÜäöüßéèêñçøåæœÿïî"
    texts = [*ODD_TEXTS]
    texts += [f"own {i}\n\t{shared.upper()} \r\n{shared}\n{twenty}\n{nineteen}\n\n{shared} " for i in range(9)]
    texts += ["only two have this long line", "ONLY two have this long line", shared, shared]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, 1, "x") for r in docs], "doc_id long, text string, n_lines int, line string")
    assert {tuple(r) for r in line_dups.drop_repeated_lines(frame, batches).collect()} == plain(docs)
    assert line_dups.drop_repeated_lines(no_docs, batches).collect() == []


def test_repeated_and_null_ids(spark):
    line = "a line that every row of the table has"
    docs = spark.createDataFrame([(1, line), (1, line), (None, line), (None, "x")], "doc_id long, text string")
    rows = sorted((r.doc_id or 0, r.n_dropped, r.text) for r in line_dups.drop_repeated_lines(docs).collect())
    assert rows == [(0, 0, "x"), (0, 1, ""), (1, 0, line), (1, 0, line)]


def test_settled_lines_enter_no_further_run(spark, tmp_path):
    runs = line_dups.LineRuns(str(tmp_path / "runs"))
    known = [(doc, bytes(16)) for doc in (7, 8, 9)]
    runs.add(spark.createDataFrame(known, "doc long, line binary"))
    runs.add(spark.createDataFrame([(1, bytes(16)), (2, b"y" * 16)], "doc long, line binary"))
    (level, run), = runs.runs
    assert level == 1
    assert sorted((bytes(r.line), r.docs, r.keeper) for r in run.collect()) == [(bytes(16), 3, 9), (b"y" * 16, 1, 2)]
    plan = run.groupBy("line").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
