"""Column expressions that read the markup of a wiki dump, one page per line.

Markup is matched by pattern within a line, as the indexing and ranking jobs
always have: the last title wins, every text body counts, entities stay encoded
and links outside a body are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the dump's markup (shortest matches, scanned left to right); a dot is any
# character, since Unicode line separators occur inside elements.
TITLE_PATTERN = r"(?s)<title>(.*?)</title>"
PAGE_ID_PATTERN = r"(?s)<title>.*?</title> *<id>(.*?)</id>"
BODY_PATTERN = r"(?s)<text.*?>(.*?)</text>"
LINK_PATTERN = r"(?s)\[\[(.*?)\]\]"
# Words of the page index: runs of ASCII letters, case kept.
ALPHA_WORD_PATTERN = r"[A-Za-z]+"
# A page id is a decimal integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def title(line: Column | str) -> Column:
    """Text of the line's last ``<title>`` element; null when there is none or it is empty."""
    last = F.try_element_at(F.regexp_extract_all(_col(line), F.lit(TITLE_PATTERN), 1), F.lit(-1))
    return F.nullif(last, F.lit(""))


def page_id(line: Column | str) -> Column:
    """Id of the last title that is followed by spaces only and then an ``<id>`` element.

    Null when there is no such id, when it is not an integer or when it does not fit 64 bits.
    """
    raw = F.try_element_at(F.regexp_extract_all(_col(line), F.lit(PAGE_ID_PATTERN), 1), F.lit(-1))
    unsigned = F.regexp_replace(raw, r"^\+", "")
    return F.when(raw.rlike(INTEGER_PATTERN), unsigned.try_cast("bigint")).otherwise(
        F.lit(None).cast("bigint")
    )


def bodies(line: Column | str) -> Column:
    """Inner text of every ``<text ...>...</text>`` element, left to right, attributes dropped."""
    return F.regexp_extract_all(_col(line), F.lit(BODY_PATTERN), 1)


def links(line: Column | str) -> Column:
    """Every ``[[...]]`` target inside the line's bodies, in order and verbatim."""
    return F.flatten(
        F.transform(bodies(line), lambda b: F.regexp_extract_all(b, F.lit(LINK_PATTERN), 1))
    )


def alpha_words(line: Column | str) -> Column:
    """Runs of ASCII letters inside the line's bodies, in order, case kept."""
    return F.flatten(
        F.transform(bodies(line), lambda b: F.regexp_extract_all(b, F.lit(ALPHA_WORD_PATTERN), 0))
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
