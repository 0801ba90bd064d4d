"""Reading page markup into the features the extraction jobs need.

Runs inside Python workers (one ``mapInArrow`` pass parses a page once).
Markup is read as HTML with the standard library's tokenizer plus a few
tree-building rules:

* entities are decoded; comments, ``<script>`` and ``<style>`` text are left out;
* a new ``<p>`` closes an open ``<p>``, and an end tag closes every element
  opened inside the element it ends; an end tag with no open element is ignored;
* void elements (``<br>``, ``<img>``, ...) never hold children;
* a class test matches any one white-space-separated token of ``class``.
"""

from __future__ import annotations

from html.parser import HTMLParser

#: Blocks that go on when a new paragraph ends the one they were opened in.
BLOCK_TAGS = {"div", "ul", "ol", "dl", "table"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr keygen".split()
)
SKIPPED_TEXT_TAGS = frozenset(("script", "style"))


class Element:
    __slots__ = ("tag", "classes", "children")

    def __init__(self, tag: str, classes: tuple[str, ...]):
        self.tag = tag
        self.classes = classes
        self.children: list = []

    def iter(self):
        """Elements of the subtree in document (start tag) order, self first."""
        stack = [self]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def pieces(self):
        """Text nodes of the subtree in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """All descendant text concatenated with no separator."""
        return "".join(self.pieces())

    def stripped_text(self) -> str:
        """Each text node stripped of white space; non-empty ones concatenated."""
        return "".join(p.strip() for p in self.pieces() if p.strip())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", ())
        self.stack = [self.root]
        self.last_was_text = False

    def _open(self, tag: str, attrs) -> Element:
        classes = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        el = Element(tag, classes)
        self.stack[-1].children.append(el)
        self.last_was_text = False
        return el

    def _close_to(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def _close_paragraph(self) -> None:
        """End the open paragraph; a block opened inside it stays open beside it."""
        open_tags = [el.tag for el in self.stack]
        if "p" not in open_tags[1:]:
            return
        at = len(open_tags) - 1 - open_tags[::-1].index("p")
        block = next((i for i in range(at + 1, len(open_tags)) if open_tags[i] in BLOCK_TAGS), None)
        if block is None:
            del self.stack[at:]
            return
        self.stack[at - 1].children.append(self.stack[block - 1].children.pop())
        del self.stack[at:block]

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self._close_paragraph()
        el = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        if tag == "p":
            self._close_paragraph()
        self._open(tag, attrs)

    def handle_endtag(self, tag):
        self._close_to(tag)
        self.last_was_text = False

    def handle_data(self, data):
        current = self.stack[-1]
        if any(el.tag in SKIPPED_TEXT_TAGS for el in self.stack[1:]):
            return
        if self.last_was_text and current.children and isinstance(current.children[-1], str):
            current.children[-1] += data
        else:
            current.children.append(data)
        self.last_was_text = True

    def handle_comment(self, data):
        self.last_was_text = False


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(root: Element, tag: str, cls: str | None = None):
    for el in root.iter():
        if el.tag == tag and (cls is None or cls in el.classes):
            return el
    return None


def _line_text(el: Element) -> str:
    """Whole text with newlines deleted, then stripped."""
    return el.text().replace("\n", "").strip()


FEATURES = {
    "title": "string",
    "wiki_paragraphs": "array<string>",
    "list_texts": "array<string>",
    "article": "string",
    "div_content": "string",
    "paragraphs": "array<string>",
}
#: Characters of markup whose features are held at once.
HELD_CHARS = 4 << 20


def page_features(html: str, names=tuple(FEATURES)) -> dict:
    """The named extraction features of one page.

    ``title``: stripped text of the first ``<title>`` (None without one).
    ``wiki_paragraphs``: for each ``<p>`` inside the first ``div.mw-parser-output``
    its line text (None without such a div).  ``list_texts``: the line text of
    every ``<ul>`` in start-tag order.  ``article``: stripped text of the first
    ``<article>``; ``div_content``: of the first ``div.content`` (None when
    absent).  ``paragraphs``: stripped text of every ``<p>`` of the page.
    """
    root = parse(html)

    def first(*where):
        found = _first(root, *where)
        return found.stripped_text() if found is not None else None

    def wiki_paragraphs():
        container = _first(root, "div", "mw-parser-output")
        return [_line_text(p) for p in container.iter() if p.tag == "p"] if container is not None else None

    rules = {
        "title": lambda: first("title"),
        "wiki_paragraphs": wiki_paragraphs,
        "list_texts": lambda: [_line_text(el) for el in root.iter() if el.tag == "ul"],
        "article": lambda: first("article"),
        "div_content": lambda: first("div", "content"),
        "paragraphs": lambda: [el.stripped_text() for el in root.iter() if el.tag == "p"],
    }
    return {name: rules[name]() for name in names}


def feature_schema(names) -> str:
    return ", ".join(["fetch_id bigint", *(f"{name} {FEATURES[name]}" for name in names)])


def feature_batches(names):
    """A function from batches (fetch_id, html) to batches of features.

    A batch of pages can be large, so features leave as soon as the markup they come
    from reaches HELD_CHARS."""

    def read(batches):
        import pyarrow as pa

        kinds = {"string": pa.string(), "array<string>": pa.list_(pa.string())}
        schema = pa.schema([("fetch_id", pa.int64()), *((name, kinds[FEATURES[name]]) for name in names)])
        for batch in batches:
            rows, held = [], 0
            for fetch_id, html in zip(batch.column(0), batch.column(1), strict=True):
                html = html.as_py()
                rows.append({"fetch_id": fetch_id.as_py(), **page_features(html, names)})
                held += len(html)
                if held >= HELD_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return read
