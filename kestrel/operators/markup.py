"""Elements of stored pages, found by where they stand in the page.

A page is read once from start to end with the elements that are open at each point on a stack, so that
nesting, missing end tags, quoted attributes and comments are told apart as a browser would. Pages are
independent of each other and are parsed in Arrow batches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.text import PAGE_ENTITIES, collapse_ws, decode_entities

# Comments, declarations, and scripts and styles with their contents hold no elements and no text.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|</(?P<end>[a-z][^\s/>]*)[^>]*>"""
    r"""|<(?P<start>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")


def attributes(text: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name, values as written; the first of a repeated name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def walk(html: str, visit: Callable[[str, str, object], tuple[object, object]]) -> list[tuple[object, str]]:
    """``(result, text)`` of each element for which ``visit`` gives a result, in the order of their start tags.

    ``visit(tag, attributes, state)`` sees the lower-case tag, the start tag's attributes as text and its
    parent's state; it returns a result or None, and the element's own state. An element ends at its own end
    tag, or where an enclosing element or the page ends; end tags without an open element mean nothing.
    Text is everything inside the element between tags, entities as written.
    """
    pieces: list[str] = []
    found: list[list] = []
    stack: list[tuple[str, list | None, object]] = []

    def close() -> None:
        entry = stack.pop()[1]
        if entry is not None:
            entry[1] = "".join(pieces[entry[1] :])

    at = 0
    for tag in _TAG.finditer(html):
        pieces.append(html[at : tag.start()])
        at = tag.end()
        if name := tag["start"]:
            result, state = visit(name.lower(), tag["attributes"], stack[-1][2] if stack else None)
            entry = None if result is None else [result, len(pieces)]
            if entry is not None:
                found.append(entry)
            stack.append((name.lower(), entry, state))
        elif name := tag["end"]:
            if any(open_[0] == name.lower() for open_ in stack):
                while stack[-1][0] != name.lower():
                    close()
                close()
    pieces.append(html[at:])
    while stack:
        close()
    return [(result, text) for result, text in found]


def _texts(raw: Column) -> Column:
    return collapse_ws(decode_entities(raw, PAGE_ENTITIES))


def select_elements(html: Column, selectors: Sequence[str]) -> Column:
    """Elements that match paths like ``nav li.open a``, in page order: array<struct<selector, text>>.

    Each step of a path is a tag or ``tag.class``. An element matches if it fits the last step and has
    ancestors, at any distance, that fit the steps before in order. Tags ignore case, classes don't. Texts
    have their entities decoded and white space collapsed; they can be empty. An element that matches
    several selectors comes once for each, and a null page gives null.
    """
    paths = [[(step.partition(".")[0].lower(), step.partition(".")[2]) for step in s.split()] for s in selectors]

    def visit(tag: str, text: str, passed: object) -> tuple[object, object]:
        # ``passed``: how many steps before the last one the ancestors fit, for each path
        passed, classes = passed or (0,) * len(paths), None
        hits, own = [], []
        for i, (path, done) in enumerate(zip(paths, passed)):
            def fits(step: tuple[str, str]) -> bool:
                nonlocal classes
                if step[0] != tag:
                    return False
                if step[1] and classes is None:
                    classes = attributes(text).get("class", "").split()
                return not step[1] or step[1] in classes

            if done == len(path) - 1 and fits(path[-1]):
                hits.append(i)
            own.append(done + (done < len(path) - 1 and fits(path[done])))
        return hits or None, tuple(own)

    @F.pandas_udf(T.ArrayType(T.StructType([T.StructField("selector", T.StringType()), T.StructField("text", T.StringType())])))
    def select(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: None if page is None else [{"selector": selectors[i], "text": text} for hits, text in walk(page, visit) for i in hits])

    return F.transform(select(html), lambda e: F.struct(e["selector"].alias("selector"), _texts(e["text"]).alias("text")))


def _link(tag: str, text: str, _: object) -> tuple[object, object]:
    return (attributes(text).get("href") if tag == "a" else None), None


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("href", T.StringType()), T.StructField("text", T.StringType())])))
def _links(pages: pd.Series) -> pd.Series:
    return pages.map(lambda page: None if page is None else [{"href": href, "text": text} for href, text in walk(page, _link)])


def links(html: Column) -> Column:
    """The ``a`` elements with an ``href``, in page order: array<struct<href, text>>, ``href`` as written."""
    return F.transform(_links(html), lambda e: F.struct(e["href"].alias("href"), _texts(e["text"]).alias("text")))
