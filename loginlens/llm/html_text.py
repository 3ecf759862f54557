"""Extract the main text of web pages with wrappers learned from pages of the same host.

All pages of a host are aligned by simple tree matching into one wrapper: the
elements that they share, with the texts that never change.  Blocks of such
constant texts are the host's template; in an article only whole paragraphs
are, since headings, labels and parts of a sentence belong to what they stand
with.  What remains of a page outside menus, adverts and other furniture is
its article.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.llm.inputs import read_table, written

# A text must stay the same over this many pages of a host, all with different texts, to count as its template.
LEAST_PAGES = 8
# Hosts whose wrappers a task holds before it passes them on.
HELD_HOSTS = 2000
BATCH_CHARS = 1 << 20
# Levels of a wrapper; recursion stays far below Python's limit.
DEEPEST = 100
# Scores of node pairs that an alignment remembers: some 100 MB at most.
REMEMBERED_SCORES = 1 << 19

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
# What an opening tag ends when it is still open, up to the nearest of the named containers.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
FURNITURE = frozenset(
    "aside button dialog footer head iframe menu nav noscript object script select style svg template textarea".split()
)
# Whole class names and ids; longer names such as content-sidebar-wrap often belong to what surrounds an article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent cookie-notice main-menu "
    "main-nav nav-menu newsletter-signup related-articles related-posts share-buttons site-footer site-header "
    "site-navigation social-share".split()
)
COMMENT_NAMES = frozenset("comment comments comment-body".split())
# The blocks that can be a host's template inside an article.
NOTICES = frozenset("address div p section".split())
# Names that an article also gives to parts of its own text, such as a restaurant's menu.
ARTICLE_NAMES = frozenset("disclaimer menu notice notices".split())
# Blocks of fewer words are labels and captions, no running text.
RUNNING_WORDS = 10
FURNITURE_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())


class Element:
    __slots__ = ("tag", "furniture", "in_article", "parts")

    def __init__(self, tag: str, furniture: bool = False, in_article: bool = False):
        self.tag, self.furniture, self.in_article = tag, furniture, in_article
        self.parts: list[Element | str] = []


def _is_furniture(tag: str, attributes: dict[str, str | None], in_article: bool) -> bool:
    # A form outside an article may be the whole page.
    if tag in FURNITURE or tag == "header" and not in_article or tag == "form" and in_article:
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().replace("_", "-").split()
    if tag == "article" and not COMMENT_NAMES.isdisjoint(names):
        return True
    if "hidden" in attributes or (attributes.get("role") or "").lower() in FURNITURE_ROLES:
        return True
    marks = FURNITURE_NAMES.intersection(names)
    return tag not in ("html", "body", "article", "main") and bool(marks - ARTICLE_NAMES if in_article else marks)


class _Reader(HTMLParser):
    """Builds the tree of a page, closing what browsers close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        in_article = self.open[-1].in_article
        furniture = _is_furniture(tag, dict(attrs), in_article)
        element = Element(tag, furniture, in_article or tag in ("article", "main"))
        if tag in ("article", "main") and not furniture:
            self._show_around()
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or any(e.tag == tag for e in self.open[-8:]):
            self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)

    def _show_around(self) -> None:
        """What holds an article is no furniture, whatever its name, unless its tag says so."""
        for element in reversed(self.open):
            if element.tag not in FURNITURE:
                element.furniture = False
            if element.tag in ("article", "main"):
                return

    def _close(self, tags: set[str], within: Iterable[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return


def read_page(html: str) -> Element:
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.root


def _own_text(element: Element) -> str:
    return " ".join(" ".join(p for p in element.parts if isinstance(p, str)).split())


# A wrapper is a nested list: tag, constant text or None where it varies, wrappers of the shared children.
def wrapper_of(element: Element, own: dict[int, Element] | None = None, depth: int = 1) -> list:
    """The wrapper that fits one page: everything but furniture, which goes anyway.

    Elements below ``DEEPEST`` levels follow each other on the last one.
    ``own`` collects the element behind each node, by the node's identity.
    """
    node = [element.tag, _own_text(element), []]
    if own is not None:
        own[id(node)] = element
    if depth < DEEPEST:
        node[2] = [wrapper_of(part, own, depth + 1) for part in _shown(element)]
        return node
    below = _shown(element)[::-1]
    while below:
        deeper = below.pop()
        node[2].append([deeper.tag, _own_text(deeper), []])
        if own is not None:
            own[id(node[2][-1])] = deeper
        below += _shown(deeper)[::-1]
    return node


def _shown(element: Element) -> list[Element]:
    return [part for part in element.parts if isinstance(part, Element) and not part.furniture]


def _texts(wrapper: list) -> set[str]:
    found, nodes = set(), [wrapper]
    while nodes:
        _, text, children = nodes.pop()
        if text:
            found.add(text)
        nodes += children
    return found


class _Matching:
    """Simple tree matching: the most nodes of two wrappers that pair up in order, parents with parents.

    A pair with the same text counts twice, so constant texts find each other.
    Nodes that look alike are one kind, where texts that only one of the
    wrappers has don't count.  Lists of siblings are aligned by Hirschberg's
    method, whose memory grows with their lengths and not with the product.
    """

    def __init__(self, a: list, b: list):
        self.shared = _texts(a) & _texts(b)
        self.numbers: dict[tuple, int] = {}
        self.kinds: list[tuple[str, str | None, tuple[int, ...]]] = []
        # Per kind: its score against itself, which no other kind exceeds, and the same kind without texts.
        self.full: list[int] = []
        self.bare: list[int] = []
        self.scores: dict[tuple[int, int], int] = {}
        self.kind_of: dict[int, int] = {}
        self._name(a)
        self._name(b)

    def _name(self, node: list) -> int:
        tag, text, children = node
        kind = self._number(tag, text if text in self.shared else None, tuple([self._name(c) for c in children]))
        self.kind_of[id(node)] = kind
        return kind

    def _number(self, tag: str, text: str | None, children: tuple[int, ...]) -> int:
        key = (tag, text, children)
        if key not in self.numbers:
            bare = tuple([self.bare[c] for c in children])
            same = self._number(tag, None, bare) if text is not None or bare != children else len(self.kinds)
            self.numbers[key] = len(self.kinds)
            self.kinds.append(key)
            self.full.append(1 + (text is not None) + sum(self.full[c] for c in children))
            self.bare.append(same)
        return self.numbers[key]

    def pairs(self, a: list, b: list) -> list[tuple[list, list]]:
        """Children of two nodes that pair up."""
        places = self._places([self.kind_of[id(c)] for c in a[2]], [self.kind_of[id(c)] for c in b[2]], 0, 0)
        return [(a[2][i], b[2][j]) for i, j in places]

    def _places(self, xs: list[int], ys: list[int], i: int, j: int) -> Iterator[tuple[int, int]]:
        head, tail = _same_ends(xs, ys)
        yield from ((i + n, j + n) for n in range(head))
        ends = i + len(xs), j + len(ys)
        xs, ys, i, j = xs[head : len(xs) - tail], ys[head : len(ys) - tail], i + head, j + head
        if len(xs) == 1 and ys:
            scores = self._against(ys)(xs[0])
            if scores.any():
                yield i, j + int(scores.argmax())
        elif xs and ys:
            half = len(xs) // 2
            cut = int((self._row(xs[:half], ys) + self._row(xs[:half - 1 : -1], ys[::-1])[::-1]).argmax())
            yield from self._places(xs[:half], ys[:cut], i, j)
            yield from self._places(xs[half:], ys[cut:], i + half, j + cut)
        yield from ((ends[0] - n, ends[1] - n) for n in range(tail, 0, -1))

    def _row(self, xs: list[int], ys: list[int]) -> np.ndarray:
        """Score of all of ``xs`` with the first 0, 1, 2 and so on of ``ys``."""
        row, against = np.zeros(len(ys) + 1, np.int64), self._against(ys)
        for x in xs:
            row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + against(x)))
        return row

    def _against(self, ys: list[int]) -> Callable[[int], np.ndarray]:
        """A function that scores a kind with each of ``ys``."""
        bare, at = np.unique([self.bare[y] for y in ys], return_inverse=True)
        bare, holders = bare.tolist(), defaultdict(list)
        for j, y in enumerate(ys):
            for text in self._texts_in(y):
                holders[text].append(j)

        def scores(x: int) -> np.ndarray:
            # Only kinds that share a text score more than their shapes do.
            found = np.array([self._score(self.bare[x], y) for y in bare])[at]
            for j in {j for text in self._texts_in(x) for j in holders.get(text, ())}:
                found[j] = self._score(x, ys[j])
            return found

        return scores

    def _texts_in(self, kind: int) -> set[str]:
        found, kinds = set(), [kind]
        while kinds:
            kind = kinds.pop()
            if kind != self.bare[kind]:
                _, text, children = self.kinds[kind]
                if text is not None:
                    found.add(text)
                kinds += children
        return found

    def _score(self, x: int, y: int) -> int:
        if x == y:
            return self.full[x]
        (tag, text, xs), (other, its, ys) = self.kinds[x], self.kinds[y]
        if tag != other:
            return 0
        own = 1 + (text is not None and text == its)
        if not xs or not ys:
            return own
        if (x, y) not in self.scores:
            head, tail = _same_ends(xs, ys)
            score = own + sum(self.full[k] for k in (*xs[:head], *xs[len(xs) - tail :]))
            xs, ys = xs[head : len(xs) - tail], ys[head : len(ys) - tail]
            if xs and ys:
                score += int(self._row(xs, ys)[-1])
            if len(self.scores) >= REMEMBERED_SCORES:
                self.scores.clear()
            self.scores[x, y] = score
            return score
        return self.scores[x, y]


def _same_ends(xs: Sequence[int], ys: Sequence[int]) -> tuple[int, int]:
    """How many kinds two lists share at their starts, and then at their ends."""
    least = min(len(xs), len(ys))
    head = next((n for n in range(least) if xs[n] != ys[n]), least)
    return head, next((n for n in range(least - head) if xs[-1 - n] != ys[-1 - n]), least - head)


def align(a: list, b: list) -> list | None:
    """What two wrappers share: paired nodes, with their text where it is the same in both."""
    return _align(a, b, _Matching(a, b)) if a[0] == b[0] else None


def _align(a: list, b: list, matching: _Matching) -> list:
    return [a[0], a[1] if a[1] == b[1] else None, [_align(x, y, matching) for x, y in matching.pairs(a, b)]]


def _constant(wrapper: list) -> bool:
    return bool(wrapper[1]) or any(map(_constant, wrapper[2]))


def template_texts(page: Element, wrapper: list | None) -> set[int]:
    """Elements of ``page`` whose own text is its host's template, by identity.

    A block goes as a whole, with its inline parts, or not at all.
    """
    if wrapper is None:
        return set()
    found: set[int] = set()
    own: dict[int, Element] = {}
    tree = wrapper_of(page, own)
    matching = _Matching(tree, wrapper)
    pairs = [(tree, wrapper)]
    while pairs:
        node, known = pairs.pop()
        if known[1] and known[1] == node[1]:
            found.add(id(own[id(node)]))
        pairs += matching.pairs(node, known)

    template: set[int] = set()
    blocks = [page]
    while blocks:
        block = blocks.pop()
        holders, inline = [], [block]
        while inline:
            element = inline.pop()
            if _own_text(element):
                holders.append(id(element))
            for part in _shown(element):
                (blocks if part.tag in BLOCKS else inline).append(part)
        notice = not block.in_article or block.tag in NOTICES and id(block) in found
        if notice and found.issuperset(holders):
            template.update(holders)
    return template


def main_text(html: str, wrapper: list | None = None) -> str:
    """Blocks of the article, white space folded, with an empty line between them.

    The article is what ``article`` or ``main`` holds, with a title that stands
    before it.  It is the whole body where neither exists or where more running
    text lies outside, as around a teaser.  Furniture and the wrapper's
    constant texts go.
    """
    page = read_page(html)
    return _text(page, template_texts(page, wrapper))


def _text(page: Element, skipped: set[int]) -> str:
    articles = _articles(page)
    blocks, line = [], []

    def end_block() -> None:
        if text := " ".join("".join(line).split()):
            blocks.append(text)
        line.clear()

    # Parts still to come, the next one last; None ends a block.
    parts: list[Element | str | None] = articles[::-1]
    while parts:
        part = parts.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            line.append(part)
        elif not part.furniture:
            if part.tag in BLOCKS:
                end_block()
                parts.append(None)
            elif part.tag == "br":
                line.append(" ")
            texts = id(part) not in skipped
            parts += [p for p in reversed(part.parts) if texts or isinstance(p, Element)]
    end_block()
    return "\n\n".join(blocks)


def _articles(page: Element) -> list[Element]:
    """The elements that hold the article, in page order."""
    articles, title, outside = [], None, 0
    elements = [page]
    while elements:
        element = elements.pop()
        if element.tag in ("article", "main"):
            articles.append(element)
            continue
        if element.tag == "h1" and not articles:
            title = element
        elif element.tag in BLOCKS:
            outside += _running_words(element)
        elements += _shown(element)[::-1]
    within = [element for article in articles for element in _all_shown(article)]
    if not articles or outside > sum(len(_own_text(element).split()) for element in within):
        return [page]
    # A title that was never closed holds the article itself.
    if title is None or any(e.tag == "h1" for e in within) or any(e is articles[0] for e in _all_shown(title)):
        return articles
    return [title, *articles]


def _all_shown(element: Element) -> Iterator[Element]:
    """An element and all that it holds, in any order."""
    elements = [element]
    while elements:
        element = elements.pop()
        yield element
        elements += _shown(element)


def _running_words(element: Element) -> int:
    words = len(_own_text(element).split())
    return words if words >= RUNNING_WORDS else 0


def _digest(page: Element) -> int:
    return int.from_bytes(blake2b(_text(page, set()).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def _merged(rows: Iterable[tuple[str, set[int], list]]) -> Iterator[tuple[str, set[int], list]]:
    """Wrappers, one per host, from any number per host in any order.

    With each come digests of its pages' texts: all different ones, or ``LEAST_PAGES`` of them.
    """
    held: dict[str, tuple[set[int], list]] = {}
    for host, texts, wrapper in rows:
        if host in held:
            before, known = held[host]
            held[host] = (before if len(before) >= LEAST_PAGES else before | texts, align(known, wrapper))
        else:
            if len(held) >= HELD_HOSTS:
                yield from ((h, *w) for h, w in held.items())
                held.clear()
            held[host] = (texts, wrapper)
    yield from ((h, *w) for h, w in held.items())


def _batch(rows: Iterable[tuple[str, set[int], list]]) -> Iterator[pa.RecordBatch]:
    for host, texts, wrapper in rows:
        columns = [pa.array([host]), pa.array([list(texts)], pa.list_(pa.int64())), pa.array([json.dumps(wrapper)])]
        yield pa.RecordBatch.from_arrays(columns, ["host", "texts", "wrapper"])


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host`` whose pages share a constant text: its ``wrapper`` over all of its pages.

    ``pages`` needs ``host`` and ``html``.  Copies of one page can't tell what
    is constant, so a host needs ``LEAST_PAGES`` different texts.  Each task
    first merges the pages it reads, so a host gives at most a few rows per
    task to merge after the shuffle, however many pages it has.
    """

    def of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = ((host.as_py(), read_page(html.as_py())) for batch in batches for host, html in zip(batch[0], batch[1]))
        yield from _batch(_merged((host, {_digest(page)}, wrapper_of(page)) for host, page in pages))

    def of_hosts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for host, parts in groupby(rows, itemgetter(0)):
            for _, texts, wrapper in _merged((host, set(t), json.loads(w)) for _, t, w in parts):
                if len(texts) >= LEAST_PAGES and _constant(wrapper):
                    yield from _batch([(host, texts, wrapper)])

    schema = "host string, texts array<long>, wrapper string"
    parts = pages.where("host IS NOT NULL AND trim(html) != ''").select("host", "html").mapInArrow(of_pages, schema)
    return parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(of_hosts, schema)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    A null or empty page gives an empty text.  A page without a host in its
    url is read without a wrapper.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                main_text(html.as_py() or "", json.loads(wrapper.as_py()) if wrapper.is_valid else None)
                for html, wrapper in zip(batch[2], batch[3])
            ]
            columns = [batch[0], batch[1], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    host = F.lower(F.regexp_extract("url", r"^[^:]*://([^/?#]*)", 1))
    pages = pages.select(pages["page_id"].cast("long"), "url", "html", F.nullif(host, F.lit("")).alias("host"))
    wrappers = written(learn_wrappers(pages)).select("host", "wrapper")
    return (
        pages.join(wrappers, "host", "left")
        .select("page_id", "url", "html", "wrapper")
        .mapInArrow(texts, "page_id long, url string, text string, n_chars long")
    )


def text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read_table(spark, tables_dir, "pages"))
