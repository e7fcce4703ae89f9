"""Extract text and attributes from stored HTML pages.

Real-world HTML is not valid XML, so Spark's ``xpath`` cannot parse it. The standard library's lenient parser runs
on Arrow batches instead, evaluating all selectors in a single pass per page.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions.columns import column, quote_identifier

# HTML void elements have no content; block elements implicitly close an open paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    "article div footer h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split()
)


@dataclass(frozen=True)
class Selector:
    """Selects elements by ``tag``, optionally filtered by class or ID.

    Extracts each element's text, or its ``attribute`` if specified. With ``first_child_of``, only the first
    matching direct child of each matching parent is selected.
    """

    tag: str
    css_class: str | None = None
    element_id: str | None = None
    attribute: str | None = None
    first_child_of: Selector | None = None

    def matches(self, element: _Element) -> bool:
        return (
            element.tag == self.tag
            and (
                self.css_class is None
                or self.css_class in (element.attributes.get("class") or "").split()
            )
            and (
                self.element_id is None
                or self.element_id == element.attributes.get("id")
            )
        )


def select_html(page: str | Column, selectors: Mapping[str, Selector]) -> Column:
    """Return a struct with one array per named selector, containing its values in document order.

    Text includes descendant text, with entities decoded and whitespace preserved. Markup inside scripts and
    comments is ignored. A missing attribute produces a null entry, and a null page produces empty arrays.
    """

    @F.pandas_udf(
        ", ".join(f"{quote_identifier(name)} array<string>" for name in selectors)
    )
    def select(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_SelectorParser(selectors).read(text or "") for text in pages],
            columns=list(selectors),
        )

    return select(column(page))


@dataclass
class _Element:
    tag: str
    attributes: dict[str, str | None]
    text_start: int = 0
    awaited_by: list[tuple[str, int]] = field(default_factory=list)
    children_taken: set[str] = field(default_factory=set)


class _SelectorParser(HTMLParser):
    def __init__(self, selectors: Mapping[str, Selector]):
        super().__init__()
        self.selectors = selectors
        self.found: dict[str, list[str | None]] = {name: [] for name in selectors}
        self.open = [_Element("", {})]
        self.text: list[str] = []

    def read(self, page: str) -> dict[str, list[str | None]]:
        # Browsers treat "<![" as the start of a comment, but HTMLParser would raise an error.
        self.feed(page.replace("<![", "<! ["))
        self.close()
        self.close_down_to(1)
        return self.found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and self.open[-1].tag == "p":
            self.handle_endtag("p")
        parent = self.open[-1]
        element = _Element(tag, dict(reversed(attrs)), len(self.text))
        for name, selector in self.selectors.items():
            if not selector.matches(element):
                continue
            if selector.first_child_of:
                if (
                    name in parent.children_taken
                    or not selector.first_child_of.matches(parent)
                ):
                    continue
                parent.children_taken.add(name)
            if selector.attribute:
                self.found[name].append(element.attributes.get(selector.attribute))
            else:
                element.awaited_by.append((name, len(self.found[name])))
                self.found[name].append("")
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self.close_down_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag not in ("script", "style"):
            self.text.append(data)

    def close_down_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            for name, index in element.awaited_by:
                self.found[name][index] = "".join(self.text[element.text_start :])
