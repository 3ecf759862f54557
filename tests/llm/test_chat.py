"""Chat formatting: templates, exact read-back and loss spans."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loginlens.llm import chat
from loginlens.llm.templates import Text, TemplateError, compile_template, fold, parse

# Made-up turns built from the control strings themselves.
HOSTILE = st.lists(st.sampled_from(["\\", "#", "###", " ###\n", "</turn>", "</turn>\n", "a", " ", "\n"])).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.fixed_dictionaries({"role": HOSTILE, "text": HOSTILE})))
def test_any_turns_are_read_back(turns):
    render = compile_template(chat.TEMPLATE, {"escape": chat.escape})
    formatted = "".join(text for text, _ in render({"turns": turns}))
    assert list(chat.read_back(formatted)) == [(t["role"], t["text"]) for t in turns]


def _render(source, **scope):
    return list(compile_template(source, {"upper": str.upper})(scope))


def test_template_language():
    assert _render("a{{ x }}b", x="1") == [("a", False), ("1", False), ("b", False)]
    assert _render("{% for t in ts %}{{ t.n | upper ~ '!' }}{% endfor %}", ts=[{"n": "a"}, {"n": None}])[0][0] == "A!"
    assert _render("{% if x == 'b' %}yes{% else %}no{% endif %}", x="b") == [("yes", False)]
    assert _render("{% generation %}{{ x }}{% endgeneration %}.", x="q") == [("q", True), (".", False)]
    assert fold(parse("a{{ 'b' | upper }}{% if 'x' == 'y' %}c{% else %}d{% endif %}", {"upper": str.upper})) == (
        Text("aBd"),
    )


@pytest.mark.parametrize("source", ["{{ x.__class__() }}", "{{ x | open }}", "{% if x %}", "{% import os %}", "{{ }}"])
def test_templates_reach_nothing_else(source):
    with pytest.raises(TemplateError):
        _render(source, x="1")


def test_conversations(spark):
    # Made-up conversations with missing, repeated and unordered turns.
    rows = [(1, 2, "assistant", "c", "z"), (1, 0, "user", None, "z"), (1, 1, "assistant", "###b", None)]
    rows += [(2, None, None, "x", "z"), (2, None, None, "x", "z"), (None, 0, "user", "u", "z")]
    rows += [(3, 0, "user", "w" * 10**6, "")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    found = {r.conv_id: r for r in chat.conversation_digests(talks).collect()}
    assert {c: r.n_turns for c, r in found.items()} == {1: 3, 2: 2, None: 1, 3: 1}
    assert found[1].loss_chars == 5
    assert found[1].loss_sha256 == hashlib.sha256(b"###bc").hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(b"user\n\nassistant\n###b\nassistant\nc\n").hexdigest()
    assert chat.conversation_digests(talks.where("turn > 9")).collect() == []
