"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is either content or not.  What an element looks
like (its tag, the words of its class and id, how much of its text is linked)
speaks for one or the other, and so does the state of its parent.  Messages
passed up and down the tree combine all of this into a probability for every
element.  The weights are trained on labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

# Comments, drawings that end in their own tag, elements whose text is never shown, declarations, tags, and a tag cut
# off by the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL)
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An opening tag of the key ends an open element of these kinds first.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
# Where looking for an element to end stops.
SCOPES = frozenset("ul ol dl table".split())
NAMES = re.compile(r"\b(class|id|role|itemprop|data-main)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """A block element: its place in the tree, and the text directly in it."""

    parent: int
    tag: str
    attributes: str
    text: int = 0
    linked: int = 0


@dataclass
class Page:
    """Block elements in page order, and text blocks with the element that each lies in."""

    elements: list[Element] = field(default_factory=lambda: [Element(-1, "page", "")])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Build the tree of block elements; unclosed, misplaced and cut-off tags are tolerated."""
    page, path, parts, links, last = Page(), [0], [], 0, 0
    waiting: Counter[str] = Counter()  # open elements by tag

    def add(text: str) -> None:
        if text:
            text = unescape(text)
            parts.append(text)
            size = len(text)
            page.elements[path[-1]].text += size
            page.elements[path[-1]].linked += size if links > 0 else 0

    def end_block() -> None:
        if parts:
            if text := " ".join("".join(parts).split()):
                page.blocks.append((path[-1], text))
            parts.clear()

    def close(tags: set[str] | frozenset[str], within: frozenset[str] = frozenset()) -> None:
        if not any(waiting[t] for t in tags):
            return
        for depth in range(len(path) - 1, 0, -1):
            tag = page.elements[path[depth]].tag
            if tag in tags:
                waiting.subtract(page.elements[e].tag for e in path[depth:])
                del path[depth:]
                return
            if tag in within:
                return

    for m in MARKUP.finditer(html):
        add(html[last:m.start()])
        last = m.end()
        if not m["tag"]:
            continue
        tag = m["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m["end"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        end_block()
        links = 0
        if m["end"]:
            close({tag})
        elif tag not in VOID:
            if tag in ENDS:
                close(ENDS[tag], SCOPES)
            else:
                close({"p"}, SCOPES)
            page.elements.append(Element(path[-1], tag, m["attributes"]))
            path.append(len(page.elements) - 1)
            waiting[tag] += 1
    add(html[last:])
    end_block()
    return page


def look_features(tag: str, attributes: str) -> list[str]:
    """Features of an element's tag and names."""
    words = {w.lower() for name, *value in NAMES.findall(attributes) if name.lower() != "data-main"
             for w in NAME_WORD.findall("".join(value))}
    return ["tag " + tag, *("name " + w for w in sorted(words))]


def text_features(element: Element) -> list[str]:
    """Features of how much text an element has and how much of it is linked."""
    if not element.text:
        return ["no text"]
    return [f"length {min(element.text.bit_length() // 2, 5)}", f"linked {4 * element.linked // element.text}"]


@dataclass
class PageModel:
    """Feature weights, and log potentials of (parent state, child state); state 1 is content."""

    weights: dict[str, float] = field(default_factory=dict)
    edges: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])
    looks: dict[tuple[str, str], float] = field(default_factory=dict)

    def evidence(self, element: Element) -> float:
        """What an element's own features say, as log odds of being content."""
        key = element.tag, element.attributes
        look = self.looks.get(key)
        if look is None:
            if len(self.looks) > 50_000:
                self.looks.clear()
            look = self.looks[key] = sum(self.weights.get(f, 0.0) for f in look_features(*key))
        return look + sum(self.weights.get(f, 0.0) for f in text_features(element))

    def pass_messages(self, elements: list[Element]) -> tuple[list[float], list[float]]:
        """For each element the log odds from itself and all below it, and those of its parent from all else."""
        (e00, e01), (e10, e11) = [[math.exp(v) for v in row] for row in self.edges]
        below = [self.evidence(e) for e in elements]
        upward = [0.0] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            odds = math.exp(max(-50.0, min(50.0, below[i])))
            upward[i] = math.log((e10 + e11 * odds) / (e00 + e01 * odds))
            below[elements[i].parent] += upward[i]
        beside, whole = [0.0] * len(elements), below[:1] + [0.0] * (len(elements) - 1)
        for i in range(1, len(elements)):
            beside[i] = whole[elements[i].parent] - upward[i]
            odds = math.exp(max(-50.0, min(50.0, beside[i])))
            whole[i] = below[i] + math.log((e01 + e11 * odds) / (e00 + e10 * odds))
        return whole, beside

    def main_text(self, html: str | None) -> str:
        """The blocks whose element is more likely content than not, in page order."""
        page = parse_page(html or "")
        odds, _ = self.pass_messages(page.elements)
        return "\n\n".join(text for element, text in page.blocks if odds[element] > 0)


def labels_of(page: Page) -> list[int]:
    """Labels of an annotated page: ``data-main`` is 1 or 0 and holds for all that lies within."""
    labels: list[int] = []
    for e in page.elements:
        own = next(("".join(v) for name, *v in NAMES.findall(e.attributes) if name.lower() == "data-main"), None)
        labels.append(int(own) if own else labels[e.parent] if e.parent >= 0 else 0)
    return labels


def fit_page_model(pages: list[str], rounds: int = 100, rate: float = 0.5, penalty: float = 0.002) -> PageModel:
    """Train on annotated pages by gradient steps on the likelihood of their labels.

    In each page, elements carry ``data-main="1"`` where main text begins and
    ``data-main="0"`` where something else begins within it.
    """
    parsed = [(page, labels_of(page), [look_features(e.tag, e.attributes) + text_features(e) for e in page.elements])
              for page in map(parse_page, pages)]
    model, steps = PageModel(), {}

    def move(key: object, value: float, gradient: float) -> float:
        steps[key] = steps.get(key, 1e-6) + gradient * gradient
        return value + rate * gradient / math.sqrt(steps[key])

    for _ in range(rounds):
        change: dict[str, float] = {}
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        model.looks.clear()
        for page, labels, features in parsed:
            odds, beside = model.pass_messages(page.elements)
            for i, e in enumerate(page.elements):
                error = labels[i] - 1 / (1 + math.exp(max(-50.0, min(50.0, -odds[i]))))
                for f in features[i]:
                    change[f] = change.get(f, 0.0) + error
                if i:
                    content = 1 / (1 + math.exp(max(-50.0, min(50.0, -odds[i]))))
                    # Given the child's state, the parent's odds are those from elsewhere and from the edge.
                    for child, p in ((0, 1 - content), (1, content)):
                        up = beside[i] + model.edges[1][child] - model.edges[0][child]
                        parent = 1 / (1 + math.exp(max(-50.0, min(50.0, -up))))
                        pairs[1][child] -= p * parent
                        pairs[0][child] -= p * (1 - parent)
                    pairs[labels[e.parent]][labels[i]] += 1
        for f, gradient in change.items():
            old = model.weights.get(f, 0.0)
            model.weights[f] = move(f, old, gradient / len(parsed) - penalty * old)
        for a in (0, 1):
            for b in (0, 1):
                model.edges[a][b] = move((a, b), model.edges[a][b],
                                         pairs[a][b] / len(parsed) - penalty * model.edges[a][b])
    model.looks.clear()
    return model


def extract_main_text(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", html_col: str = "html",
                      most_labelled: int = 2000) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, by a model trained on ``labelled`` pages.

    ``labelled`` has annotated pages in its column ``html`` (see
    :func:`fit_page_model`); at most ``most_labelled`` of them are used.  Blocks of
    text are separated by an empty line, white space within a block is one space,
    and character references are decoded.  A null or empty page has an empty text.
    Repeated rows are kept, and other columns are not read.
    """
    chosen = labelled.select("html").dropna().orderBy(F.xxhash64("html"), "html").limit(most_labelled)
    model = fit_page_model([row.html for row in chosen.collect()])

    @pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return pd.Series([model.main_text(h) for h in html], dtype=object)

    return pages.select(F.col(id_col).alias("page_id"), "url", main_text(html_col).alias("text"))
