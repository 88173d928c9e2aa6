"""String expressions: browser-style trimming, category matching, HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space a browser's trim() removes: ASCII space and controls, every
# Unicode space separator (NBSP included), line and paragraph separators, BOM.
_WS = r"[\s\p{Z}\x{FEFF}]"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"


def strip_ws(col: Column) -> Column:
    """Remove white space (tab, NBSP, other Unicode spaces, BOM) from both ends."""
    return F.regexp_replace(col, _EDGE_WS, "")


def norm_category(col: Column) -> Column:
    """Category as compared by the filters: stripped, lower-cased, null as ''."""
    return F.lower(strip_ws(F.coalesce(col, F.lit(""))))


def category_matches(col: Column, category: str | None) -> Column:
    """True where ``col`` matches the category choice; 'all' keeps every row.

    The choice is normalised by the same expression as the values, so the
    predicate folds to a literal comparison at plan time.
    """
    choice = norm_category(F.lit(category))
    return (choice == F.lit("all")) | (norm_category(col) == choice)


def html_escape(col: Column) -> Column:
    """Escape & < > " ' as entities, the ampersand first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def blank_to_null(col: Column) -> Column:
    """Null for '' so that a falsy-fallback chain can use coalesce."""
    return F.nullif(col, F.lit(""))


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, the way a browser counts characters."""
    return (F.octet_length(F.encode(col, "UTF-16BE")) / 2).cast("int")


def ascii_digit_count(col: Column) -> Column:
    """Number of ASCII digits in the string (0 for null)."""
    return F.length(F.regexp_replace(F.coalesce(col, F.lit("")), "[^0-9]", ""))
