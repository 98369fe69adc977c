"""Column expressions that clean match keys.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
Two families exist:

* *extract* cleaning (``strip_float_suffix``, ``split_full_name``) changes values only as
  far as the exported key files do: a final ``.0`` left by spreadsheet float conversion is
  removed and a full name is cut into first and last name.
* *comparison* cleaning (``match_id``, ``match_name``, ``match_zip``) normalises both sides of
  a match alike.  Its results are only compared, never written out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A final ".0" left where a spreadsheet stored a number as a float.
FLOAT_SUFFIX = ".0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; NULL stays NULL."""
    c = _col(c)
    return F.when(c != "", c)


def strip_float_suffix(c: Column | str) -> Column:
    """Remove one final ``.0``: ``2134.0`` becomes ``2134`` while ``10.05`` stays.

    Plain string functions rather than a regular expression: this runs on every key of every
    list and member row.
    """
    c = _col(c)
    return F.when(c.endswith(FLOAT_SUFFIX), c.substr(F.lit(1), F.length(c) - len(FLOAT_SUFFIX))).otherwise(c)


def match_id(c: Column | str) -> Column:
    """NPI or ME for comparison: trimmed, final ``.0`` and then leading zeros dropped."""
    return blank_to_null(F.ltrim(strip_float_suffix(F.trim(_col(c))), F.lit("0")))


def match_name(c: Column | str) -> Column:
    """A name for comparison: Unicode letters only, upper-cased.

    The pattern takes each run of other characters at once, not one character per match.
    """
    return blank_to_null(F.upper(F.regexp_replace(_col(c), r"[^\p{L}]+", "")))


def match_zip(c: Column | str) -> Column:
    """A ZIP for comparison: its leading digits zero-padded to 5 (to 9 when longer), first five."""
    digits = F.regexp_extract(F.trim(_col(c)), "^[0-9]+", 0)
    padded = F.when(F.length(digits) > 5, F.lpad(digits, 9, "0")).otherwise(F.lpad(digits, 5, "0"))
    return F.when(F.length(digits) > 0, F.substring(padded, 1, 5))


def first_word(c: Column | str) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(_col(c), " ", 1)


def last_word(c: Column | str) -> Column:
    """Text after the last space (the whole text when there is none)."""
    return F.substring_index(_col(c), " ", -1)


def list_first_last(first: str = "first_name", last: str = "last_name",
                    full: str = "full_name") -> tuple[Column, Column]:
    """A list row's first and last name for matching.

    The name columns are used unless both are NULL; then the trimmed full name is split at its
    first and last space.
    """
    from_full = F.col(first).isNull() & F.col(last).isNull()
    trimmed = F.trim(F.col(full))
    fname = F.when(from_full, first_word(trimmed)).otherwise(F.col(first))
    lname = F.when(from_full, last_word(trimmed)).otherwise(F.col(last))
    return fname, lname


def split_full_name(c: Column | str) -> tuple[Column, Column]:
    """Export rule for a full-name column: first name before the first space, last after the last.

    One word fills both; a trailing space leaves an empty last name.
    """
    return first_word(c), last_word(c)


def split_name_positional(c: Column | str) -> tuple[Column, Column]:
    """Alternative rule by word position: words are the parts between single spaces.

    First name is word 1.  Last name is word 2 when longer than two characters, else word 3
    when longer than two, else NULL.  ``Ann B Lee`` and ``Ann Lee Jr`` give ``Lee``; ``Li Wu``
    gives NULL.
    """
    words = F.split(_col(c), " ", -1)
    w2 = F.try_element_at(words, F.lit(2))
    w3 = F.try_element_at(words, F.lit(3))
    lname = F.when(F.length(w2) > 2, w2).when(F.length(w3) > 2, w3)
    return F.try_element_at(words, F.lit(1)), lname
