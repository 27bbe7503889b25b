"""Column expressions for corpus text: terms, document names and query words.

Everything here builds JVM-side Catalyst expressions, so the work stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters are letters, decimal digits and the underscore.
_W = r"[\p{L}\p{Nd}_]"
# Any other character.
_X = r"[^\p{L}\p{Nd}_]"
# Any other character that is not whitespace.
_P = r"[^\p{L}\p{Nd}_\s]"

# One search term. A line is cut into maximal runs of word characters and of
# other characters. Word runs are terms. Another run is a term once the
# whitespace next to a word run is trimmed from it, so a run alone on its line
# stays whole, a run that starts the line keeps its leading whitespace and a
# run that ends the line keeps its trailing whitespace. The alternatives are:
# a word run; a line with no word character; the start of a line up to the last
# non-blank of its first run; a non-blank up to the end of the line; a run
# between two words from its first to its last non-blank character.
TERM_PATTERN = rf"{_W}+|^{_X}+$|^{_X}*{_P}|{_P}{_X}*$|{_P}(?:{_X}*{_P})?"

# Line ends inside a stored body: CRLF, CR or LF.
LINE_BREAK = r"\r\n|\r|\n"


def terms(line: Column | str) -> Column:
    """Search terms of one line, in order: lowercase, then cut by ``TERM_PATTERN``.

    Spark's ``lower`` applies the Unicode default case mapping, final sigma included.
    """
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(TERM_PATTERN), 0)


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.regexp_extract(_col(path), r"[^/]*$", 0)


def is_hidden(name: Column | str) -> Column:
    """True for names that a file scan skips: those starting with ``_`` or ``.``."""
    name = _col(name)
    return name.startswith("_") | name.startswith(".")


def split_lines(text: Column | str) -> Column:
    """Lines of a text at CRLF, CR or LF; a final line end adds no empty line."""
    text = _col(text)
    trimmed = F.regexp_replace(text, r"(\r\n|\r|\n)\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_BREAK, -1)
    )


def typed_words(query: Column | str) -> Column:
    """Words of a typed query in order: split at single spaces, lowercase, empty ones dropped."""
    parts = F.transform(F.split(_col(query), " ", -1), lambda w: F.lower(w))
    return F.filter(parts, lambda w: w != "")


def query_words(query: Column | str) -> Column:
    """The words of a typed query, repeated ones once."""
    return F.array_distinct(typed_words(query))


def python_query_words(query: str | None) -> list[str]:
    """The same words as ``query_words`` for a query given as a parameter.

    Python's ``str.lower`` applies the same Unicode default case mapping as the
    JVM, final sigma included, so a literal word list can be pushed into scans.
    """
    if not query:
        return []
    seen: dict[str, None] = {}
    for word in query.split(" "):
        if word:
            seen.setdefault(word.lower(), None)
    return list(seen)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
