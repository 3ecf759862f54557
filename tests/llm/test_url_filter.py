"""Url verdicts: rules against plain SQL, trees against urls that they have not seen."""

from __future__ import annotations

import duckdb

from loginlens.llm import url_filter
from tests.conftest import assert_same


def test_rules_equal_the_statement(spark, tables_dir, odd_dir):
    for folder in (tables_dir, odd_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{folder}/pages.parquet')")
        found = url_filter.judged_pages(spark, folder)
        assert_same(found.drop("verdict"), con, url_filter.URL_RULES_SQL)
        wrong = found.where("rule IN ('net/', 'example.com/de/') AND verdict != 'block'")
        assert wrong.count() == found.where("verdict IS NULL OR verdict NOT IN ('allow', 'block')").count() == 0


def test_odd_urls(spark):
    urls = [None, "", "x", "http://", "HTTP://A.NET", "http://a.net/", "http://xnet/", "a://b://c/d?e#f", "://É.ORG/fr/x#/de/"]
    urls += ["http://example.net/en/?q", "http://example.com/de", "http://w.example.com/de/" + "1" * 5000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge(pages).collect()}
    assert [found[i].host for i in range(9)] == ["", "", "", "", "a.net", "a.net", "xnet", "b:", "É.org"]
    assert [found[i].path for i in range(9)] == ["", "", "", "", "", "/", "/", "//c/d", "/fr/x"]
    assert [found[i].rule for i in range(12)] == [None] * 5 + [
        "net/", None, None, "org/fr/", "example.net/en/", None, "example.com/de/",
    ]
    assert url_filter.judge(pages.where("page_id < 3")).where("verdict = 'allow'").count() == 3
    assert url_filter.judge(pages.where("page_id < 0")).collect() == []


def test_trees_learn_from_the_url_alone(spark):
    # Made-up urls: blocked hosts are long and full of digits; half of them fall under no rule.
    good, bad = "concat('http://news', id % 7, '.{}/a/', id)", "concat('http://x', id * 7919, '-9', id, '.{}/?a=1&b=', id)"
    urls = [(f, t) for f in (good, bad) for t in ("example", "test")]
    pages = None
    for n, (form, ending) in enumerate(urls):
        part = spark.range(300).selectExpr(f"id + {n * 300} AS page_id", f"{form.format(ending)} AS url")
        pages = part if pages is None else pages.union(part)
    rules = tuple(url_filter.Rule("allow", f"news{i}.example", "/") for i in range(7))
    rules += (url_filter.Rule("block", "example", "/"),)
    found = url_filter.judge(pages, rules).where("rule IS NULL")
    right = found.where("(page_id >= 600) = (verdict = 'block')").count()
    assert found.count() == 600 and right > 570


def test_rare_host_endings_keep_their_share(spark, monkeypatch):
    # Made-up urls: only the host ending tells good from bad, and few of the labelled ones are learned from.
    monkeypatch.setattr(url_filter, "TRAINING_URLS", 60)
    url = "concat('http://a.', IF(id % 2 = 0, 'g', 'b'), 100 + id % 60, IF(id < 600, '/in/', '/up/'), 10000 + id)"
    pages = spark.range(660).selectExpr("id AS page_id", f"{url} AS url")
    rules = tuple(url_filter.Rule("block" if i % 2 else "allow", f"{'gb'[i % 2]}{100 + i}", "/in/") for i in range(60))
    found = url_filter.judge(pages, rules).where("rule IS NULL")
    right = found.where("(page_id % 2 = 1) = (verdict = 'block')").count()
    assert found.count() == right == 60


def test_two_urls_in_many_rows(spark):
    # Made-up pages: whichever rows are drawn for learning, both verdicts are among them.
    for n in range(3):
        url = f"IF(id % 3000 = 0, 'http://a.example.net/en/{n}', 'http://b.net/{n}')"
        pages = spark.range(60_000).selectExpr("id AS page_id", f"{url} AS url")
        found = {(r.rule, r.verdict): r["count"] for r in url_filter.judge(pages).groupBy("rule", "verdict").count().collect()}
        assert found == {("net/", "block"): 59_980, ("example.net/en/", "allow"): 20}
