"""Exact deduplication against plain SQL and on odd rows."""

from __future__ import annotations

import duckdb

from loginlens.llm import exact_dups
from tests.conftest import assert_same


def test_equals_the_statement(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
        assert_same(exact_dups.exact_copies_of_documents(spark, folder), con, exact_dups.EXACT_COPIES_SQL)


def test_odd_rows(odd_docs, no_docs):
    by_id = {r.doc_id: r for r in exact_dups.exact_copies(odd_docs).collect()}
    assert len(by_id) == odd_docs.count()
    assert (by_id[0].keep_id, by_id[0].group_size, by_id[0].kept) == (1, 2, False)
    assert (by_id[4].keep_id, by_id[4].kept, by_id[5].kept) == (5, False, True)
    assert by_id[2].kept and by_id[2].group_size == 1
    assert exact_dups.exact_copies(no_docs).collect() == []
    assert exact_dups.drop_exact_copies(no_docs).collect() == []


def test_one_row_of_each_text_stays(spark):
    # Made-up rows: case variants, repeated ids, null ids; É and é differ since only A-Z is lower-cased.
    rows = [(1, "Ab", "x"), (2, "aB", None), (2, "aB", "y"), (None, "q", "z"), (None, "Q", None)]
    rows += [(3, "É", "x"), (4, "é", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = exact_dups.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text.lower() for r in kept.collect()) == ["ab", "q", "é", "é"]
    assert [r.doc_id for r in kept.collect() if r.text.lower() == "ab"] == [2]


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(exact_dups, "BITS_PER_DOCUMENT", 0)
    docs = spark.range(200_000).selectExpr("id AS doc_id", "CAST(id % 150000 AS string) AS text")
    assert exact_dups.exact_copies(docs).where("kept").count() == 150_000
