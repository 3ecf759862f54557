"""Format conversations as training texts, with the spans that a model learns to write.

Turns are marked with control strings.  Where a text or role holds one itself,
a backslash goes before it, so a formatted conversation can be read back
exactly and no text can pass for a turn of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.templates import compile_template

TEMPLATE = """{% for turn in turns %}### {{ turn.role | escape }} ###
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}\
{{ turn.text | escape }}{% endif %}</turn>
{% endfor %}"""

BATCH_CHARS = 1 << 20
CONTROLS = re.compile(r"\\|###|</turn>")
ESCAPED = re.compile(r"\\(\\|###|</turn>)")
TURN = re.compile(
    r"### ((?:\\(?:\\|###|</turn>)|(?!###)[^\\])*) ###\n"
    r"((?:\\(?:\\|###|</turn>)|(?!</turn>)[^\\])*+)</turn>\n"
)


def escape(text: str) -> str:
    return CONTROLS.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_back(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    at = 0
    while at < len(formatted):
        turn = TURN.match(formatted, at)
        if not turn:
            raise ValueError(f"no turn starts at character {at}")
        yield unescape(turn[1]), unescape(turn[2])
        at = turn.end()


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans``, the parts to learn, as character positions.

    ``conversations`` has a row per turn (``conv_id``, ``turn``, ``role``,
    ``text``); other columns are ignored.  Turns go by ``turn``, nulls first,
    then by role and text.  A null role or text counts as empty.  Repeated
    rows are turns of their own.  Rows stream through a task in order, so it
    holds no more than ``BATCH_CHARS`` and one conversation at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        rows = (row for batch in batches for row in batch.to_pylist())
        out, size = [], 0
        for conv_id, turns in groupby(rows, itemgetter("conv_id")):
            pieces, spans, at = [], [], 0
            for text, learned in render({"turns": turns}):
                if learned:
                    spans.append({"start": at, "end": at + len(text)})
                pieces.append(text)
                at += len(text)
            out.append({"conv_id": conv_id, "formatted": "".join(pieces), "loss_spans": spans})
            size += at
            if size >= BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(out, schema)
                out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    position = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("loss_spans", pa.list_(position))])
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, their digest, and the digest of what is learned."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, formatted, spans in batch.itertuples(index=False):
                turns = list(read_back(formatted))
                told = "".join(f"{role}\n{text}\n" for role, text in turns)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                digests = [hashlib.sha256(text.encode()).hexdigest() for text in (told, learned)]
                rows.append((conv_id, len(turns), digests[0], len(learned), digests[1], len(formatted)))
            yield pd.DataFrame(rows, columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = ["long", "long", "string", "long", "string", "long"]
    schema = ", ".join(map(" ".join, zip(names, kinds)))
    return format_conversations(conversations).mapInPandas(digest, schema)
