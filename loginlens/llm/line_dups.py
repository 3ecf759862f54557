"""Drop lines that several documents share, such as menus, notices and boilerplate, but for one document each.

The lines seen so far are kept as sorted runs of line hashes.  Documents come
in batches: each batch leaves out the lines that the runs already settle and
adds the others as a run of its own.  Whenever two runs have the same level
they are merged into one of the next, so a hash is rewritten a few times only
and a batch meets few runs, however many came before.  Runs are stored in
buckets by hash; they are merged and compared without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table, written
from loginlens.operators.reuse import checkpoint_dir
from loginlens.sources.clustered import write_clustered

LEAST_CHARACTERS = 20
LEAST_DOCUMENTS = 3
BATCHES = 4
# Stands for a null id, below every other.
NO_ID = -(1 << 63)


def line_hashes(lines: list[bytes]) -> list[bytes | None]:
    """128-bit hash of each line's key, None for keys that are too short to count.

    The key is the line without white space at its ends, A-Z lower-cased.
    """
    found = []
    for line in lines:
        # strip() and lower() of bytes know the white space 0x20, 0x09-0x0D and the letters A-Z alone.
        key = line.strip().lower()
        short = len(key) < LEAST_CHARACTERS or (
            len(key) < 4 * LEAST_CHARACTERS and len(key.decode()) < LEAST_CHARACTERS
        )
        found.append(None if short else xxhash.xxh3_128_digest(key))
    return found


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc, line)``: the hashes of each document's countable lines, every line once."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                own = set(line_hashes((text.as_py() or "").encode().split(b"\n"))) - {None}
                ids += [doc] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc", "line"])

    return docs.select("doc", "text").mapInArrow(split, "doc long, line binary")


class LineRuns:
    """Levelled runs of line hashes, each row ``(line, docs, keeper)``.

    ``docs`` counts the documents that a run's batches hold the line in,
    ``keeper`` is the largest id among them.
    """

    def __init__(self, folder: str, least_documents: int = LEAST_DOCUMENTS):
        self.folder, self.least_documents = folder, least_documents
        self.runs: list[tuple[int, DataFrame]] = []

    def _stored(self, run: DataFrame) -> DataFrame:
        return write_clustered(run, f"{self.folder}/{uuid4().hex}", ["line"])

    def add(self, lines: DataFrame) -> None:
        """Take in the ``(doc, line)`` rows of documents that weren't added before."""
        new = lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper"))
        for _, run in self.runs:
            # A line that is known to repeat, and stays in a later document, needs no further count.
            settled = run.where(F.col("docs") >= self.least_documents).select(
                F.col("line").alias("known"), F.col("keeper").alias("stays")
            )
            new = new.join(settled, (F.col("line") == F.col("known")) & (F.col("keeper") <= F.col("stays")), "left_anti")
        level, run = 0, self._stored(new)
        while self.runs and self.runs[-1][0] == level:
            run = self._stored(self._merged(self.runs.pop()[1], run))
            level += 1
        self.runs.append((level, run))

    @staticmethod
    def _merged(one: DataFrame, other: DataFrame) -> DataFrame:
        b = other.select("line", F.col("docs").alias("more"), F.col("keeper").alias("later"))
        return one.join(b, "line", "full").select(
            "line",
            (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"),
            F.greatest("keeper", "later").alias("keeper"),
        )

    def repeated(self) -> DataFrame:
        """``(line, keeper)`` of every line that enough documents hold."""
        all_runs = self.runs[0][1]
        for _, run in self.runs[1:]:
            all_runs = self._merged(all_runs, run)
        return all_runs.where(F.col("docs") >= self.least_documents).select("line", "keeper")


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each document's text without the lines that it shares with at least two other documents.

    Lines are equal when their keys are (see ``line_hashes``); the document
    with the largest ``doc_id`` keeps all its copies of a line, shorter lines
    stay everywhere.  Returns ``doc_id``, ``n_lines`` before dropping,
    ``n_dropped`` and the remaining ``text``, a row for every row of ``docs``;
    other columns are ignored.

    * A null or empty text is one empty line.  Long texts are read whole.
    * Rows that repeat a ``doc_id`` count as several documents and keep or lose
      a line together.  A null id ranks below all others.
    """
    texts = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc"), docs["text"])
    batch = F.pmod(F.hash("doc"), F.lit(batches)).alias("batch")
    lines = written(lines_of(texts).select("doc", "line", batch), "batch")
    runs = LineRuns(checkpoint_dir(docs))
    for i in range(batches):
        runs.add(lines.where(F.col("batch") == i))
    # Written first, so that the join below is free to split a line that many documents share.
    repeated = written(runs.repeated())
    gone = lines.join(repeated, "line").where("doc < keeper").groupBy("doc").agg(F.collect_list("line").alias("gone"))

    def drop(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for text, lost in zip(part[1], part[2]):
                text, lost = text.as_py() or "", set(lost.as_py() or ())
                if lost:
                    all_lines = text.encode().split(b"\n")
                    kept = [line for line, key in zip(all_lines, line_hashes(all_lines)) if key not in lost]
                    rows.append((len(all_lines), len(all_lines) - len(kept), b"\n".join(kept).decode()))
                else:
                    rows.append((text.count("\n") + 1, 0, text))
            n_lines, n_dropped, kept_texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [part[0], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept_texts, pa.string())],
                ["doc", "n_lines", "n_dropped", "text"],
            )

    return (
        texts.join(gone, "doc", "left")
        .select("doc", "text", "gone")
        .mapInArrow(drop, "doc long, n_lines long, n_dropped long, text string")
        .select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_lines", "n_dropped", "text")
    )


def lines_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its lines, how many went, and the digest of the text that stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
