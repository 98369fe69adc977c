"""Column expressions that split the free-text criteria of add-on requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drug lists are typed joined by ", " or one per line.
TERM_SEPARATORS = r", |\r\n|\n|\r"
LIST_SEPARATOR = ", "


def split_terms(c: Column | str) -> Column:
    """Drug terms: split at ``", "`` and at line breaks, each trimmed, empties dropped."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(c, TERM_SEPARATORS), lambda x: F.trim(x))
    return F.filter(parts, lambda x: x != "")


def split_occupations(c: Column | str) -> Column:
    """Occupations: split at ``", "`` and trimmed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.transform(F.split(c, LIST_SEPARATOR), lambda x: F.trim(x))


def is_blank(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (F.trim(c) == "")


def closeness(a: Column, b: Column) -> Column:
    """How alike two texts are, from 0 to 100: the share of the longer one that no edit touches, rounded down."""
    longer = F.greatest(F.length(a), F.length(b))
    return F.floor(F.lit(100) * (longer - F.levenshtein(a, b)) / longer).cast("int")
