"""Full-name extraction from a stored player profile page.

A profile page may carry the player's full name in an info table::

    <div class="info-table wide">
      <span class="info-table__content label">Full name:</span>
      <span> Artur <b>Lima</b> D&#39;Reis </span>
    </div>

The rule: in the first ``div`` whose class has the token ``info-table``, take the
first ``span`` descendant with class token ``info-table__content`` whose text
contains one of :data:`LABELS` and that has a later sibling ``span``; the name is
that sibling's whole text, character references decoded, with surrounding Unicode
white space removed. This module is a small per-page helper with no Spark in it;
:mod:`touchline.operators.enrichment` runs it on executors over Arrow batches.
"""

from __future__ import annotations

from html.parser import HTMLParser

#: Labels that introduce the wanted name, matched case-sensitively.
LABELS = ("Full name:", "Name in home country:")

#: Elements that never have content, so they are never left open.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class _Node:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: tuple[str, ...], parent: "_Node | None"):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def descendants(self, tag: str):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Node):
                if node.tag == tag:
                    yield node
                stack.extend(reversed(node.children))


class _TreeBuilder(HTMLParser):
    """A forgiving DOM builder: unknown end tags are ignored, an end tag closes up to its opener."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", (), None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        classes: tuple[str, ...] = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        node = _Node(tag, classes, self.current)
        self.current.children.append(node)
        if tag not in VOID_ELEMENTS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        classes: tuple[str, ...] = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        self.current.children.append(_Node(tag, classes, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node is not self.root and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def _first_div_with_class(root: _Node, token: str) -> _Node | None:
    for node in root.descendants("div"):
        if token in node.classes:
            return node
    return None


def _next_sibling_span(node: _Node) -> _Node | None:
    siblings = node.parent.children if node.parent is not None else []
    seen = False
    for sibling in siblings:
        if sibling is node:
            seen = True
        elif seen and isinstance(sibling, _Node) and sibling.tag == "span":
            return sibling
    return None


def full_name_from_html(html: str | None) -> str | None:
    """The labelled full name on a profile page, or None when there is none."""
    if html is None:
        return None
    try:
        builder = _TreeBuilder()
        builder.feed(html)
        builder.close()
    except Exception:
        return None
    table = _first_div_with_class(builder.root, "info-table")
    if table is None:
        return None
    for span in table.descendants("span"):
        if "info-table__content" not in span.classes:
            continue
        label = span.text()
        if any(marker in label for marker in LABELS):
            value = _next_sibling_span(span)
            if value is not None:
                return value.text().strip()
    return None


def full_name_from_page(status: int | None, html: str | None) -> str | None:
    """Full name of a fetched page; pages that did not load with status 200 give None."""
    if status != 200:
        return None
    return full_name_from_html(html)
