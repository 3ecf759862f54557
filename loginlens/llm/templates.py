"""Chat templates: a small sandboxed language compiled to Python closures.

A template holds text, ``{{ value }}``, ``{% for x in xs %} … {% endfor %}``,
``{% if … %} … {% else %} … {% endif %}`` and ``{% generation %} …
{% endgeneration %}``, which marks what a model learns to write.  Values are
names, fields of names (``turn.text``), quoted strings, ``a ~ b`` and filters
(``turn.text | escape``); conditions compare values with ``==`` and ``!=``.
A template reaches only the values and filters given to it: there are no
calls, no attributes and no imports.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]  # rendered text, and whether it lies in a generation block
Scope = Mapping[str, Any]

TAGS = re.compile(r"({{.*?}}|{%.*?%})", re.DOTALL)
WORDS = re.compile(r"\s*(?:('[^']*')|([A-Za-z_]\w*(?:\.\w+)?)|(==|!=|[|~]))")


class TemplateError(ValueError):
    pass


@dataclass(frozen=True)
class Text:
    value: str


@dataclass(frozen=True)
class Field:
    name: str
    key: str | None


@dataclass(frozen=True)
class Apply:
    """A filter, a join of two values or a comparison over its arguments."""

    how: Callable[..., Any]
    args: tuple


@dataclass(frozen=True)
class Loop:
    name: str
    over: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    test: Any
    yes: tuple
    no: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _show(value: Any) -> str:
    return "" if value is None else str(value)


def _expression(source: str, filters: Mapping[str, Callable[[str], str]]) -> Any:
    words, at = [], 0
    source = source.strip()
    while at < len(source):
        if not (word := WORDS.match(source, at)):
            raise TemplateError(f"can't read {source[at:]!r}")
        words.append(word)
        at = word.end()

    def value(i: int) -> tuple[Any, int]:
        if i >= len(words) or words[i][3]:
            raise TemplateError(f"a value is missing in {source!r}")
        node = Text(words[i][1][1:-1]) if words[i][1] else Field(*(words[i][2].split(".") + [None])[:2])
        i += 1
        while i < len(words) and words[i][3] == "|":
            if i + 1 >= len(words) or words[i + 1][2] not in filters:
                raise TemplateError(f"unknown filter in {source!r}")
            node = Apply(lambda x, f=filters[words[i + 1][2]]: f(_show(x)), (node,))
            i += 2
        return node, i

    node, i = value(0)
    while i < len(words):
        right, after = value(i + 1)
        how = {"~": lambda a, b: _show(a) + _show(b), "==": lambda a, b: a == b, "!=": lambda a, b: a != b}
        if words[i][3] not in how:
            raise TemplateError(f"an operator is missing in {source!r}")
        node, i = Apply(how[words[i][3]], (node, right)), after
    return node


def parse(source: str, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """Syntax tree of a template."""
    parts = [p for p in TAGS.split(source) if p]

    def block(i: int, ends: tuple[str, ...]) -> tuple[tuple, int, str]:
        nodes = []
        while i < len(parts):
            part = parts[i]
            i += 1
            if part.startswith("{{"):
                nodes.append(_expression(part[2:-2], filters))
            elif not part.startswith("{%"):
                nodes.append(Text(part))
            else:
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), i, word
                if word == "for" and (head := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest)):
                    body, i, _ = block(i, ("endfor",))
                    nodes.append(Loop(head[1], _expression(head[2], filters), body))
                elif word == "if":
                    yes, i, end = block(i, ("else", "endif"))
                    no, i, _ = block(i, ("endif",)) if end == "else" else ((), i, "")
                    nodes.append(Choice(_expression(rest, filters), yes, no))
                elif word == "generation":
                    body, i, _ = block(i, ("endgeneration",))
                    nodes.append(Generation(body))
                else:
                    raise TemplateError(f"can't read {part!r}")
        if ends:
            raise TemplateError(f"{' or '.join(ends)} is missing")
        return tuple(nodes), i, ""

    return block(0, ())[0]


def fold(nodes: tuple) -> tuple:
    """The same tree with constant values computed, constant choices made and neighbouring texts joined."""
    out: list = []
    for node in nodes:
        match node:
            case Apply():
                node = _fold_value(node)
                new = (Text(_show(node.value)),) if isinstance(node, Text) else (node,)
            case Choice():
                test = _fold_value(node.test)
                yes, no = fold(node.yes), fold(node.no)
                new = (yes if test.value else no) if isinstance(test, Text) else (Choice(test, yes, no),)
            case Loop():
                new = (Loop(node.name, node.over, fold(node.body)),)
            case Generation():
                new = (Generation(fold(node.body)),)
            case _:
                new = (node,)
        for part in new:
            if isinstance(part, Text) and out and isinstance(out[-1], Text):
                part = Text(out.pop().value + part.value)
            out.append(part)
    return tuple(out)


def _fold_value(node: Any) -> Any:
    if not isinstance(node, Apply):
        return node
    args = tuple(map(_fold_value, node.args))
    return Text(node.how(*(a.value for a in args))) if all(isinstance(a, Text) for a in args) else Apply(node.how, args)


def _value(node: Any) -> Callable[[Scope], Any]:
    match node:
        case Text(value):
            return lambda scope: value
        case Field(name, None):
            return lambda scope: scope[name]
        case Field(name, key):
            return lambda scope: scope[name][key]
        case Apply(how, (one,)):
            only = _value(one)
            return lambda scope: how(only(scope))
        case Apply(how, (one, two)):
            left, right = _value(one), _value(two)
            return lambda scope: how(left(scope), right(scope))
    raise TemplateError(f"not a value: {node!r}")


def _renderer(nodes: tuple, marked: bool) -> Callable[[Scope], Iterator[Piece]]:
    steps = [_step(node, marked) for node in nodes]

    def render(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return render


def _step(node: Any, marked: bool) -> Callable[[Scope], Iterator[Piece]]:
    match node:
        case Text(value):
            return lambda scope: ((value, marked),)
        case Generation(body):
            return _renderer(body, True)
        case Choice(test, yes, no):
            holds, first, second = _value(test), _renderer(yes, marked), _renderer(no, marked)
            return lambda scope: (first if holds(scope) else second)(scope)
        case Loop(name, over, body):
            items, inner = _value(over), _renderer(body, marked)
            return lambda scope: (piece for item in items(scope) for piece in inner({**scope, name: item}))
    shown = _value(node)
    return lambda scope: ((_show(shown(scope)), marked),)


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Iterator[Piece]]:
    """Function that renders the template for a scope of named values, piece by piece."""
    return _renderer(fold(parse(source, filters)), False)
