"""Allow or block urls by host and path rules, and by boosted trees where no rule fits.

The trees learn from the urls that the rules decide.  They see only the url's
own text: lengths, depth, digits, entropy, parameters, and how often urls with
the same host ending are blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table

# Urls to learn from, chosen by a hash of the url.
TRAINING_URLS = 20_000
TREES = 10
DEPTH = 3


class Rule(NamedTuple):
    """Holds for ``host`` and all its subdomains where a url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

URL_RULES_SQL = """
WITH parts AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '^(?s:.*?)://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '^(?s:.*?)://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, host, path,
  CASE WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
       WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
       WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
       WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
FROM parts
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a url; both empty without ``://``."""
    mark = F.locate("://", url)
    rest = F.coalesce(F.when(mark > 0, F.substring(url, mark + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, null where none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.concat(F.lit("."), host).endswith("." + rule.host) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (size - F.length(F.replace(url, c))) / size
    letters = F.array_distinct(F.split(url, ""))
    return {
        "url_length": F.length(url).cast("double"),
        "host_length": F.length(host).cast("double"),
        "host_depth": F.size(F.split(host, r"\.")).cast("double"),
        "path_depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
        "entropy": F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c))),
    }


def judge(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages`` (``page_id``, ``url``); other columns are ignored.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is judged by the trees.  Where the rules decide no url, or give
    all urls the same verdict, there is nothing to learn: the rest then gets
    that one verdict, or ``allow``.
    """
    url = F.coalesce(pages["url"], F.lit(""))
    host, path = host_and_path(pages["url"])
    rows = pages.select(pages["page_id"], url.alias("url"), host.alias("host"), path.alias("path"))
    name, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ending = F.substring_index("host", ".", -1)
    rows = rows.withColumns({"rule": name, "ruled": verdict, "ending": ending})

    ruled = rows.where("ruled IS NOT NULL")
    known = {r["ruled"]: r["count"] for r in ruled.groupBy("ruled").count().collect()}
    if len(known) < 2:
        return rows.select("page_id", "host", "path", "rule", F.lit(next(iter(known), "allow")).alias("verdict"))

    blocked = (F.col("ruled") == "block").cast("double")
    # Rows are drawn one by one, so a repeated url can't be all of the sample or none; each verdict gets its share.
    wanted = {v: max(TRAINING_URLS * n / sum(known.values()), TRAINING_URLS / 20) for v, n in known.items()}
    sample = ruled.sampleBy("ruled", {v: min(1.0, wanted[v] / n) for v, n in known.items()}, seed=1)
    # Host endings have a few thousand values at most; the join leaves it to Spark how to bring them over.
    endings = ruled.groupBy("ending").agg(((F.sum(blocked) + 1) / (F.count("*") + 2)).alias("ending_blocked"))
    features = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    assembler = VectorAssembler(inputCols=[*features, "ending_blocked"], outputCol="features")

    def described(urls: DataFrame) -> DataFrame:
        joined = urls.join(endings, "ending", "left").fillna(0.5, ["ending_blocked"])
        return assembler.transform(joined.withColumns(features))

    learner = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=1)
    model = learner.fit(described(sample.withColumn("blocked", blocked)).select("features", "blocked"))
    judged = model.transform(described(rows))
    method = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", method).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return judge(read_table(spark, tables_dir, "pages"))
