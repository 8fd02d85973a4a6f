"""Main text of web pages by a graphical model over the DOM tree.

Every block element is a node that either belongs to the main text or does not.
A node's tag, class words and links speak for one or the other, and so does its
parent: what stands in a menu is not main text, whatever it looks like. The model
is a tree of such binary variables. Sum-product messages passed up from the
leaves and down from the root give each node's exact probability. Its tables are
counted on labelled pages.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.llm.labelled_pages import PAGES

#: Elements that stay inside the line of text around them; the last two lines are those of formulas.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle "
    "msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)

#: Elements whose content is never shown as text, with everything in them.
HIDDEN = "script|style|noscript|template|title|iframe|object|svg|canvas|audio|video|annotation-xml|annotation"

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements that end when one like them begins, or when another of the set does.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"}]

#: Elements that open tags like the above do not reach beyond.
SCOPES = frozenset("ul ol dl table select html body".split())

#: A self-closed svg or math element is empty; other elements here ignore the slash. Names like svg-icon are other elements.
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(?:svg|math)(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({HIDDEN})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>|(<[!?/a-zA-Z][^>]*)\Z",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"(class|id|role|data-main)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?(?=\s|/|$)", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Node:
    """A block element."""

    tag: str
    parent: int
    words: frozenset[str] = frozenset()
    label: bool | None = None
    text: int = 0
    linked: int = 0

    def features(self) -> Iterable[str]:
        yield f"<{self.tag}>"
        yield from self.words
        if self.text:
            yield "links" if 2 * self.linked > self.text else "prose"


@dataclass
class Page:
    """Block elements in page order, and the runs of text directly in them."""

    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Reads a page as browsers do where it matters for text: missing end tags are implied.

    Open elements are looked up by tag, so that elements without end tags, and end
    tags without elements, cost no more than others.
    """
    page, at = Page(), 0
    stack: list[tuple[str, int]] = []  # open elements; inline ones carry their block's number
    places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag stands in the stack
    blocks: list[int] = []  # where the block elements stand
    run: list[str] = []

    def begin(tag: str, node: int) -> None:
        places[tag].append(len(stack))
        if tag not in INLINE:
            blocks.append(len(stack))
        stack.append((tag, node))

    def end_block() -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            page.blocks.append((stack[-1][1], text))

    def add(text: str) -> None:
        if text:
            text = html.unescape(text) if "&" in text else text
            run.append(text)
            node, size = page.nodes[stack[-1][1]], len(text.strip())
            node.text += size
            node.linked += size if places["a"] else 0

    def close(place: int) -> None:
        if blocks[-1] >= place:
            end_block()
        while len(stack) > place:
            tag, _ = stack.pop()
            places[tag].pop()
            if tag not in INLINE:
                blocks.pop()

    begin("html", 0)
    for found in _MARKUP.finditer(source):
        add(source[at : found.start()])
        at = found.end()
        ends, tag, attributes, unfinished = found[2], found[3], found[4], found[5]
        if tag is None:
            add(unfinished or "")
            continue
        tag = tag.lower()
        if ends:
            # an inline end tag does not close blocks, and nothing closes the page itself
            least = blocks[-1] if tag in INLINE else 0
            if places[tag] and places[tag][-1] > least:
                close(places[tag][-1])
            continue
        if tag in ("html", "br") or tag in VOID:
            if tag not in INLINE:
                end_block()
            elif tag in ("br", "wbr", "img"):
                run.append(" " if tag == "br" else "")
            continue
        if tag in INLINE:
            begin(tag, stack[-1][1])
            continue
        like = next((like for like in SIBLINGS if tag in like), None)
        if like:
            scope = max(places[outer][-1] for outer in SCOPES if places[outer])
            after = [(places[t], bisect_right(places[t], scope)) for t in like | {"p"}]
            if inside := [where[first] for where, first in after if first < len(where)]:
                close(min(inside))
        elif stack[blocks[-1]][0] == "p":
            close(blocks[-1])
        end_block()
        node = Node(tag, stack[-1][1])
        if attributes:
            words: set[str] = set()
            for name, *values in _ATTRIBUTE.findall(attributes):
                value = "".join(values)
                if name.lower() == "data-main":
                    node.label = value != "0"
                else:
                    words.update(word.lower() for word in _WORD.findall(value))
            node.words = frozenset(words)
        page.nodes.append(node)
        begin(tag, len(page.nodes) - 1)
    add(source[at:])
    end_block()
    return page


@dataclass(frozen=True)
class Model:
    """Potentials: log odds of each feature, and of a node given its parent."""

    features: dict[str, float]
    under_main: float
    under_other: float

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability that each node is, or holds, main text; two passes of messages."""
        # in log odds: what a node's own features and its children say
        up = [sum(self.features.get(word, 0.0) for word in node.features()) for node in nodes]
        sent = [0.0] * len(nodes)
        main, other = _odds(self.under_main), _odds(self.under_other)
        for at in range(len(nodes) - 1, 0, -1):
            sent[at] = _message(up[at], main, other)
            up[nodes[at].parent] += sent[at]
        belief = up[:]
        for at in range(1, len(nodes)):
            above = belief[nodes[at].parent] - sent[at]
            p = _odds(above)
            given_main, given_other = main, other
            share = p * given_main + (1 - p) * given_other
            belief[at] = up[at] + log(share / (1 - share))
        return [_odds(value) for value in belief]


def _odds(value: float) -> float:
    """Probability for log odds, kept away from 0 and 1."""
    return 1 / (1 + exp(-max(-30.0, min(30.0, value))))


def _message(up: float, main: float, other: float) -> float:
    """What a child tells its parent: how much likelier its evidence is under main text."""
    ratio = exp(max(-30.0, min(30.0, up)))
    return log((main * ratio + 1 - main) / (other * ratio + 1 - other))


def train(pages: Iterable[str]) -> Model:
    """Counts the model's tables on pages labelled with ``data-main``.

    A node counts as main if it is marked, stands in a marked one, or holds one.
    """
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    total: Counter = Counter()
    steps: Counter = Counter()
    for source in pages:
        nodes = parse(source).nodes
        marked = [False] * len(nodes)
        for at, node in enumerate(nodes):
            marked[at] = node.label if node.label is not None else at > 0 and marked[node.parent]
        main = marked[:]
        for at in range(len(nodes) - 1, 0, -1):
            main[nodes[at].parent] |= main[at]
        for at, node in enumerate(nodes):
            seen[main[at]].update(set(node.features()))
            total[main[at]] += 1
            if at:
                steps[main[node.parent], main[at]] += 1

    def share(count: int, of: int) -> float:
        return (count + 0.1) / (of + 0.2)

    words = seen[True].keys() | seen[False].keys()
    features = {w: log(share(seen[True][w], total[True]) / share(seen[False][w], total[False])) for w in words}
    under = [share(steps[parent, True], steps[parent, True] + steps[parent, False]) for parent in (True, False)]
    return Model(features, *[log(p / (1 - p)) for p in under])


@lru_cache(maxsize=1)
def default_model() -> Model:
    """The model of the labelled pages that come with the package."""
    return train(PAGES)


def main_text(source: str | None, model: Model) -> str:
    """The page's main text: blocks in page order, one a line; empty if there is none."""
    page = parse(source or "")
    if not page.blocks:
        return ""
    chances = model.marginals(page.nodes)
    return "\n".join(text for node, text in page.blocks if chances[node] >= 0.5)


def main_text_column(source: Column, model: Model | None = None) -> Column:
    """Main text of a column of pages; null and empty pages give an empty text."""
    fitted = model or default_model()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, fitted) for page in pages], dtype=object)

    return extract(source)
