"""A small HTML tree for pulling fields out of fetched pages.

Built on the standard library's ``html.parser``: start tags open elements,
void elements never do, an end tag closes the most recent open element of
that name (and everything opened after it), and an end tag with no open
match is ignored, so unclosed and stray tags do not lose content.  Text
inside ``script``, ``style`` and comments is not page text.

Selectors are plain functions: elements by tag and class token in document
order, the first such descendant, and the nearest enclosing element.  Text
means every text node trimmed and joined with no separator.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
})
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def get(self, name: str, default=None):
        return self.attrs.get(name, default)

    @property
    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.stack = [self.root]

    def _element(self, tag, attrs):
        values = {}
        for k, v in attrs:
            values[k] = "" if v is None else v
        el = Element(tag, values, self.stack[-1])
        self.stack[-1].children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._element(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(body: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(body or "")
    builder.close()
    return builder.root


def descendants(el: Element):
    """Elements below ``el`` in document order."""
    stack = list(reversed([c for c in el.children if isinstance(c, Element)]))
    while stack:
        node = stack.pop()
        yield node
        stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))


def has_class(el: Element, token: str) -> bool:
    return token in el.classes


def matches(el: Element, tag: str | None = None, cls: str | None = None) -> bool:
    return (tag is None or el.tag == tag) and (cls is None or has_class(el, cls))


def find_all(el: Element, tag: str | None = None, cls: str | None = None) -> list[Element]:
    return [d for d in descendants(el) if matches(d, tag, cls)]


def find(el: Element, tag: str | None = None, cls: str | None = None) -> Element | None:
    for d in descendants(el):
        if matches(d, tag, cls):
            return d
    return None


def find_class_matching(el: Element, tag: str, pattern: str) -> Element | None:
    """First ``tag`` element with a class token in which ``pattern`` occurs."""
    rx = re.compile(pattern)
    for d in descendants(el):
        if d.tag == tag and any(rx.search(tok) for tok in d.classes):
            return d
    return None


def enclosing(el: Element, tag: str) -> Element | None:
    """The nearest ancestor with this tag."""
    node = el.parent
    while node is not None:
        if node.tag == tag:
            return node
        node = node.parent
    return None


def _texts(el: Element):
    for c in el.children:
        if isinstance(c, str):
            yield c
        elif c.tag not in HIDDEN_TEXT_TAGS:
            yield from _texts(c)


def text(el: Element) -> str:
    """Each text node trimmed, empty ones dropped, joined with no separator."""
    return "".join(t.strip() for t in _texts(el) if t.strip())


def raw_text(el: Element, sep: str = "") -> str:
    """Text nodes as they are, joined by ``sep``."""
    return sep.join(_texts(el))
