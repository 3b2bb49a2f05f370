"""Guest complaint counts: raw text to a category map, and the map to JSON text.

Complaint text arrives as JSON, as the same object written with single quotes
(the form a Python dict prints in), or broken in many ways. It is readable only
when it is one object whose values are all integers; anything else reads as no
complaints at all. Parsing stays inside Spark's JSON reader, so it runs in the
JVM next to the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The categories the close reports on.
CATEGORIES = ("limpeza", "manutencao", "checkin")

COMPLAINT_MAP = "map<string,int>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


_KEY = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')"""
_PAIR = _KEY + r"\s*+:\s*+[^\s,{}\[\]]++"
#: One object of names and plain values, from its first brace to its last.
ONE_OBJECT = r"(?s)\A\{\s*+(?:" + _PAIR + r"\s*+(?:,\s*+" + _PAIR + r"\s*+)*+)?+\}\z"


def parse_complaints(text: Column | str) -> Column:
    """Map of category to count, or NULL when the text is not a readable object.

    Spark's JSON reader accepts single-quoted names and rejects lists, ``None``,
    quoted or fractional counts and broken text. Two more checks make it strict:
    one object must span the whole text but for white space around it, and a JSON
    ``null`` count makes the whole text unreadable.
    """
    t = F.btrim(_c(text), F.lit(" \t\r\n"))
    parsed = F.from_json(t, COMPLAINT_MAP)
    return F.when(t.rlike(ONE_OBJECT) & ~F.exists(F.map_values(parsed), lambda v: v.isNull()), parsed)


def complaints_or_empty(text: Column | str) -> Column:
    """As ``parse_complaints`` but an empty map instead of NULL."""
    return F.coalesce(parse_complaints(text), F.create_map().cast(COMPLAINT_MAP))


def pack_complaints(categories=CATEGORIES) -> Column:
    """The counts in the columns named as ``categories``, packed into one map.

    A count of 0 stays, a NULL count leaves its category out; without any count the map is empty.
    """
    pairs = [part for c in categories for part in (F.lit(c), F.col(c).cast("int"))]
    return F.map_filter(F.create_map(*pairs), lambda _, count: count.isNotNull())


def complaints_json(complaints: Column | str) -> Column:
    """JSON object text of a complaint map; NULL stays NULL."""
    return F.to_json(_c(complaints))


def category_count(complaints: Column | str, category: str) -> Column:
    """Count of one category in a complaint map; NULL when absent."""
    return F.try_element_at(_c(complaints), F.lit(category))


def other_categories(complaints: Column | str, categories=CATEGORIES) -> Column:
    """Number of categories in the map beyond ``categories``."""
    listed = F.array(*[F.lit(c) for c in categories])
    return F.size(F.array_except(F.map_keys(_c(complaints)), listed))


def other_total(complaints: Column | str, categories=CATEGORIES) -> Column:
    """Sum of the counts of the categories beyond ``categories``."""
    listed = F.array(*[F.lit(c) for c in categories])
    kept = F.map_filter(_c(complaints), lambda k, v: ~F.array_contains(listed, k))
    return F.aggregate(F.map_values(kept), F.lit(0).cast("bigint"),
                       lambda acc, v: acc + v.cast("bigint"))
