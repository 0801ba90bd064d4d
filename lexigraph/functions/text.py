"""Column expressions for the string rules of the job, all JVM-side.

Python's string methods and Spark's built-ins differ in small ways (white
space sets, splitting an empty string, ``+`` in percent-decoding).  These
helpers give Spark the Python behaviour the job's rules are written in, so no
row-at-a-time UDF is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true: the set that
# str.strip() and str.split() treat as white space.
UNICODE_WHITESPACE_CODEPOINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
    0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
    0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

WHITESPACE = "".join(chr(c) for c in UNICODE_WHITESPACE_CODEPOINTS)

# The same set as a Java regex character class body.
WHITESPACE_CLASS = "".join(f"\\x{{{c:X}}}" for c in UNICODE_WHITESPACE_CODEPOINTS)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """``str.strip()``: remove Unicode white space at both ends."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def py_split(c, sep_regex: str) -> Column:
    """``str.split(sep)``: like ``split`` but an empty string gives ``['']``."""
    c = col_(c)
    return F.when(c == F.lit(""), F.array(F.lit(""))).otherwise(F.split(c, sep_regex, -1))


def py_words(c) -> Column:
    """``str.split()``: maximal runs of non-white-space characters."""
    return F.regexp_extract_all(col_(c), F.lit(f"[^{WHITESPACE_CLASS}]+"), 0)


def first_words(c, n: int) -> Column:
    """The first ``n`` words of ``py_words``; the text after them is not split."""
    space, word = f"[{WHITESPACE_CLASS}]*+", f"[^{WHITESPACE_CLASS}]++"
    return py_words(F.regexp_extract(col_(c), rf"\A(?:{space}{word}){{0,{n}}}+", 0))


def percent_decode(c) -> Column:
    """``urllib.parse.unquote``: decode ``%XX`` escapes as UTF-8.

    Malformed escapes, a bare ``%`` and ``+`` stay as they are; invalid UTF-8
    bytes become U+FFFD.  Spark's decoder turns ``+`` into a space and rejects
    a bare ``%``, so both are escaped first.
    """
    escaped = F.regexp_replace(col_(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    escaped = F.regexp_replace(escaped, r"\+", "%2B")
    return F.try_url_decode(escaped)


def url_host(c) -> Column:
    """Host of a URL: text after the first ``://`` up to ``/``, ``?``, ``#`` or
    the end, lowercased; null when there is no ``://``."""
    c = col_(c)
    return F.when(F.instr(c, "://") > 0, F.lower(F.regexp_extract(c, r"://([^/?#]*)", 1)))


def last_path_segment(c) -> Column:
    """Text after the last ``/`` (the whole string when there is none)."""
    return F.substring_index(col_(c), "/", -1)
