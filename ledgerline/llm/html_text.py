"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and its commas and passes
them on to the elements around it, less with each level. An element's
score is discounted by the share of its text inside links. The best
element is kept together with those of its siblings that score well or
hold headings, paragraphs, lists, quotes or code rather than links; so are
further articles beside an article. Everything else on the page is dropped.

Forms and elements named like page furniture are left out before scoring,
unless they wrap the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var img br wbr".split()
)
# Elements that never hold article text.
DROPPED = set(
    "script style noscript template head title nav footer aside button select textarea"
    " iframe object svg canvas audio video menu dialog".split()
)
# Words in class, id or role that mark an element as page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Talk about an article can be longer than the article.
TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
PARAGRAPH_ENDS = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6"
                     " header hr main nav ol p pre section table ul".split())
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"},
         "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
LISTS = {"ul", "ol", "dl", "table"}
WHOLE = {"article", "main"}
PROSE = set("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())
LEVELS = 5


class Element:
    __slots__ = ("tag", "parent", "block", "children", "names", "dropped", "prose", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, names: str = ""):
        self.tag, self.parent, self.dropped, self.names = tag, parent, dropped, names
        self.block: Element = parent.block if parent is not None and tag in INLINE else self
        self.children: list = []
        self.prose = tag in PROSE
        self.points, self.chars, self.linked = 0.0, 0, 0


class _Tree(HTMLParser):
    """Builds the element tree, closing elements whose end tags are missing."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("body", None, False)
        self.open = Counter()  # open elements by tag, so that deep pages are not searched in vain

    def _leave(self, node: Element) -> None:
        """Close ``node`` and all that is open below it."""
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close(self, tags: set[str], stop: set[str]) -> None:
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                self._leave(node)
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in PARAGRAPH_ENDS:
            self._close({"p"}, LISTS | {"td", "th", "button"})
        if tag in ITEMS:
            self._close(ITEMS[tag], LISTS)
        if self.at.tag == "head" and tag not in VOID | {"title", "style", "script", "noscript", "template"}:
            self._leave(self.at)
        values = dict(attrs)
        names = " ".join(values.get(k) or "" for k in ("class", "id", "role"))
        outside = tag == "header" and not any(self.open[t] for t in WHOLE)
        hidden = "hidden" in values or values.get("aria-hidden") == "true"
        node = Element(tag, self.at, self.at.dropped or tag in DROPPED or outside or hidden, names)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if not self.open[tag]:
            return
        node = self.at
        while node.parent is not None:
            if node.tag == tag:
                self._leave(node)
                return
            if tag in INLINE and node.tag not in INLINE:
                return
            node = node.parent

    def handle_data(self, data):
        if not self.at.dropped:
            self.at.children.append(data)


def _walk(root: Element):
    """Yield (element, entering) and (text, element) events in page order without recursion."""
    stack = [(root, iter(root.children))]
    yield root, True
    while stack:
        node, rest = stack[-1]
        for child in rest:
            if isinstance(child, str):
                yield child, node
            elif not child.dropped:
                stack.append((child, iter(child.children)))
                yield child, True
                break
        else:
            stack.pop()
            yield node, False


def blocks(root: Element) -> list[str]:
    """Texts of the blocks below ``root``, white space runs as one space."""
    found, parts = [], []

    def flush():
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append(text)

    for item, state in _walk(root):
        if isinstance(item, str):
            parts.append(item)
        elif item.tag == "br":
            parts.append(" ")
        elif item.tag not in INLINE:
            flush()
    flush()
    return found


def _text_points(text: str) -> float:
    return 1 + text.count(",") + len(text) / 100


def _drop_furniture(root: Element) -> None:
    """Drop forms and furniture, but no wrapper of an article or of most text outside links."""
    points, articles, furniture = {id(root): 0.0}, {id(root): 0}, []
    links = 0
    for item, state in _walk(root):
        if isinstance(item, str):
            if item.strip() and not links:
                points[id(state)] += _text_points(item.strip())
            continue
        links += (item.tag == "a") * (1 if state else -1)
        if state:
            marked = bool(item.names.strip()) and bool(FURNITURE.search(item.names))
            points[id(item)], articles[id(item)] = 0.0, int(item.tag in WHOLE and not marked)
            if item.tag == "form" or marked and item.tag not in WHOLE:
                furniture.append(item)
        elif item.parent is not None:
            points[id(item.parent)] += points[id(item)]
            articles[id(item.parent)] += articles[id(item)]
    for node in furniture:
        most = points[id(node)] * 2 > points[id(root)] and not TALK.search(node.names)
        node.dropped = not (articles[id(node)] or most and not articles[id(root)])


def _score(root: Element) -> list[Element]:
    """Add up text, link text and points of each element; return those with points."""
    scored: dict[int, Element] = {}
    order, links = [], 0
    for item, state in _walk(root):
        if isinstance(item, str):
            text = item.strip()
            if not text:
                continue
            state.chars += len(text)
            state.linked += len(text) if links else 0
            block = state.block
            holder = block.parent if block.tag in ("p", "pre", "blockquote", "li", "td") else block
            points = _text_points(text)
            for level in range(LEVELS):
                if holder is None:
                    break
                holder.points += points / (1, 2, 6, 9, 12)[level]
                scored[id(holder)] = holder
                holder = holder.parent
        elif state:
            links += item.tag == "a"
        else:
            links -= item.tag == "a"
            order.append(item)
    for node in order:
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.prose |= node.prose and node.chars > 0
    return list(scored.values())


def _value(node: Element) -> float:
    return node.points * (1 - node.linked / node.chars) if node.chars else 0.0


def _belongs(sibling: Element | str, best: Element) -> bool:
    """Whether ``sibling`` is part of the text that ``best`` is the best element of."""
    if sibling is best:
        return True
    if isinstance(sibling, str) or sibling.dropped or sibling.linked * 4 > sibling.chars:
        return False
    if best.tag in WHOLE:
        return sibling.tag == "article"
    return sibling.prose or _value(sibling) >= max(3.0, _value(best) / 5)


def main_text(html: str | None) -> str:
    """The article text of one page, its blocks joined by one space; empty if it has none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_furniture(tree.root)
    scored = _score(tree.root)
    if not scored:
        return ""
    best = node = max(scored, key=_value)
    while node is not None:  # an article is kept whole, whichever of its sections scores best
        if node.tag in WHOLE:
            best = node
            break
        node = node.parent
    kept = [best] if best.parent is None else [s for s in best.parent.children if _belongs(s, best)]
    return " ".join(text for part in kept for text in blocks(part))


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per row of ``pages``: id, url, ``text`` and ``n_chars`` (code points).

    Null, empty and text-free pages give an empty text. Each row is
    extracted by itself, so repeated rows give repeated results; other
    columns are ignored.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select(
        F.col(id_col), F.col(url_col), extract(F.coalesce(F.col(html_col), F.lit(""))).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))
