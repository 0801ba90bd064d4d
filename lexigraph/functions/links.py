"""Reading the links of a page.  Runs inside Python workers."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Scheme, authority, path and query of an address; a fragment is left out.
PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?", re.S)
LINK_SCHEMA = "page string, link string"


class _LinkReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.links: dict[str, None] = {}

    def handle_starttag(self, tag, attrs):
        href = next((value for name, value in attrs if name == "href"), None)
        if tag == "a" and href is not None:
            self.links[href.strip()] = None

    def parse_marked_section(self, i, report=1):
        """``<![...`` outside a comment is markup that a browser skips up to '>'."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1


def without_dots(path: str) -> str:
    """An absolute path with its '.' and '..' segments carried out."""
    segments, kept = path.split("/"), []
    for segment in segments[1:]:
        if segment == "..":
            kept = kept[:-1]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/" + "/".join(kept) if path else path


def resolved(link: str, page: str) -> str | None:
    """The web address that ``link`` means on ``page`` (RFC 3986), without fragment;
    None if it is none with a host."""
    scheme, host, path, query = PARTS.match(link).groups()
    if scheme is None:
        scheme, page_host, page_path, page_query = PARTS.match(page).groups()
        if host is None:
            host = page_host
            if not path:
                path, query = page_path, page_query if query is None else query
            else:
                path = without_dots(path if path[0] == "/" else page_path.rpartition("/")[0] + "/" + path)
        else:
            path = without_dots(path)
    elif host is not None:
        path = without_dots(path)
    if not host or scheme is None or scheme.lower() not in ("http", "https"):
        return None
    return f"{scheme}://{host}{path}" + ("" if query is None else f"?{query}")


def page_links(html: str, page: str) -> list[str]:
    """The different addresses that the page links to."""
    reader = _LinkReader()
    reader.feed(html)
    reader.close()
    return list(dict.fromkeys(address for link in reader.links if (address := resolved(link, page.strip()))))


def link_batches(batches):
    """Rows (page, link) for batches with the columns url and html."""
    import pandas as pd

    for batch in batches:
        rows = [(url, link) for url, html in zip(batch["url"], batch["html"], strict=True) for link in page_links(html, url)]
        yield pd.DataFrame(rows, columns=["page", "link"], dtype=object)
