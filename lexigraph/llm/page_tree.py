"""Read an HTML page as a tree of blocks.

A node is a block element or a run of text in one.  Inline elements such as ``b`` and
``span`` don't break text.  Nodes are numbered in page order, so a parent comes before
its children.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Their text is never shown as part of a page.
UNSEEN = set("iframe noscript script select style svg template textarea title".split())
CONTROLS = set("button input select textarea".split())
#: An element that starts closes the open element of these names next above it.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

#: Words in the names of page furniture: of elements, classes, ids and roles.
FURNITURE = set(
    "ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs button complementary consent contentinfo cookie cookies "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted recommended "
    "related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
REMARKS = set("comment comments discussion disqus remarks replies reply responses".split())
ARTICLE = set("article content entry main post story".split())
WORDS = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Lists over the nodes of one page: parent, text (None for elements), link
    characters, form controls, whether a heading, and the words of its names."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.text, self.linked, self.controls, self.heading, self.words = [-1], [None], [0], [0], [False], [frozenset()]
        self._path, self._names, self._open = [0], [""], Counter()
        self._run, self._in_link, self._link_chars, self._hidden = [], False, 0, None
        self.feed(html)
        self.close()
        self._end_run()

    def _add(self, text: str | None, linked: int, heading: bool, words: frozenset) -> None:
        self.parent.append(self._path[-1])
        self.text.append(text)
        self.linked.append(linked)
        self.controls.append(0)
        self.heading.append(heading)
        self.words.append(words)

    def _end_run(self) -> None:
        text = " ".join("".join(self._run).split())
        if text:
            self._add(text, min(self._link_chars, len(text)), self.heading[self._path[-1]], frozenset())
        self._run, self._link_chars = [], 0

    def _leave(self, names: set[str]) -> None:
        """Close the innermost open element of these names and all within it."""
        if any(self._open[name] for name in names):
            self._end_run()
            while True:
                name = self._names.pop()
                self._path.pop()
                self._open[name] -= 1
                if name in names:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CONTROLS:
            self.controls[self._path[-1]] += 1
        if self._hidden or tag in UNSEEN:
            self._hidden = self._hidden or tag
        elif tag in BLOCKS:
            self._end_run()
            if self._names[-1] == "p":
                self._leave({"p"})
            if tag in CLOSES and self._names[-1] not in ("ul", "ol", "table"):
                self._leave(CLOSES[tag])
            if tag == "hr":
                return
            names = " ".join([tag, *(value or "" for name, value in attrs if name in ("class", "id", "role"))])
            self._add(None, 0, tag[0] == "h" and tag[1:].isdigit(), frozenset() if tag == "body" else frozenset(WORDS.findall(names.lower())))
            self._path.append(len(self.parent) - 1)
            self._names.append(tag)
            self._open[tag] += 1
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._run.append(" ")

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == self._hidden:
            self._hidden = None

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden:
                self._hidden = None
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            self._leave({tag})
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._run.append(data)
            if self._in_link:
                self._link_chars += len(data)
