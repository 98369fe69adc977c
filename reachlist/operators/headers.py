"""Header recognition over a header table ``(file_id, position, header)``.

Raw list headers are free text.  They are made safe (:func:`sanitize_headers`), their key
columns recognised by ordered rules (:func:`canonical_headers`, :func:`agency_headers`,
:func:`suppression_headers`) and repeats numbered (:func:`number_repeats`).

The header table has one row per column of every landed file, so a whole landing area is
processed in one job.  Rules are ``when`` chains of built-in expressions; numbering is a
JVM-side ``aggregate`` over one file's header array (bounded by that file's column count).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that header sanitizing turns into "_" (space included).
LIST_HEADER_CHARS = " -/%$#@<>+*?&)("
# The suppression-list variant keeps parentheses.
SUPPRESSION_HEADER_CHARS = "-/%$# @<>+*?&"


def sanitize(c: Column, chars: str = LIST_HEADER_CHARS) -> Column:
    """Replace each listed character by ``_``; case and runs are kept."""
    return F.translate(c, chars, "_" * len(chars))


@dataclass(frozen=True)
class Rule:
    """A header becomes ``target`` when its normalised form equals one of ``equals`` or matches
    ``pattern`` (an unanchored regex search)."""
    target: str
    equals: Sequence[str] = ()
    pattern: str | None = None

    def test(self, n: Column) -> Column:
        cond = F.lit(False)
        if self.equals:
            cond = n.isin(list(self.equals))
        if self.pattern:
            cond = cond | n.rlike(self.pattern)
        return cond


# Key-column rules of client lists, first match wins.
LIST_RULES = (
    Rule("npi", ("npi",), r"^npi.+|.+_npi_.+|.+ npi"),
    Rule("me", ("me", "me_", "meded", "menum"), r"^me_.+|.+_me_.+|^me .+|.+ me"),
    Rule("fname", ("fname", "firstname"), r"^first.+name|.+first|.+fname|.+frst.+"),
    Rule("lname", ("lastname",), r"^lname|^last.+name|.+last"),
    Rule("full_name", ("fullname", "prescriber_name"), r"^full.+name|.+full.+name"),
    Rule("whatever", ("zip4", "zip_4", "zip___4")),
    Rule("_group", ("group",)),
    Rule("zip", ("zip",), r"^zip.+|^postal.+|.+[_ ]zip|.+[_ ]postal"),
)

# Key-column rules of suppression lists, which name their columns more freely.  Sanitized names hold no
# spaces.  A column of full names counts as such before "…name" makes it one of last names, so it is split.
SUPPRESSION_RULES = (
    Rule("npi", (), r"^npi|._npi_."),
    Rule("me", ("me", "meded"), r"^me_.|._me_."),
    Rule("fname", ("fname",), r".fname|^first.+name|.first|.frst."),
    Rule("full_name", ("fullname", "prescriber_name"), r"full.+name"),
    Rule("lname", (), r"lname|^l.+name|.last"),
    Rule("whatever", ("zip_4", "zip4")),
    Rule("_group", ("group",)),
    Rule("zip", (), r"^(zip|postal)|._(zip|postal)"),
)

# Agency-layout aliases applied on top of the key renaming.
AGENCY_RULES = (
    Rule("state_code", ("state",)),
    Rule("address1", ("address_1", "addr1", "addressline1")),
    Rule("clientid", ("client_id", "client_id_1")),
    Rule("compasid", ("compas_id", "compas id")),
    Rule("middle_name", ("middlename",)),
    Rule("specialty", ("speciality",), r"^specialty.+|.+specialty.+"),
    Rule("me", ("menumber",)),
)


def normalised(name: Column) -> Column:
    """Lower case with ``/`` and ``-`` read as ``_``: the form the rules test."""
    return F.translate(F.lower(name), "/-", "__")


def apply_rules(name: Column, rules: Sequence[Rule], digit_prefix: bool = True) -> Column:
    """The renamed header: the first fitting rule's target, ``_`` + name for a leading digit,
    else the name unchanged."""
    n = normalised(name)
    out = None
    for r in rules:
        out = F.when(r.test(n), F.lit(r.target)) if out is None else out.when(r.test(n), F.lit(r.target))
    if digit_prefix:
        out = out.when(name.rlike("^[0-9]"), F.concat(F.lit("_"), name))
    return out.otherwise(name)


_NUMBERING = """
aggregate(
  array_sort(collect_list(struct(position, name))),
  named_struct('counter', 1, 'taken', cast(array() AS array<string>),
               'out', cast(array() AS array<struct<position:int, name:string>>)),
  (acc, h) -> CASE
    WHEN array_contains(acc.taken, lower(h.name)) THEN named_struct(
      'counter', {free},
      'taken', array_append(acc.taken, lower(concat(h.name, '_', {free}))),
      'out', array_append(acc.out, named_struct('position', h.position,
                                                'name', concat(h.name, '_', {free}))))
    ELSE named_struct(
      'counter', acc.counter,
      'taken', array_append(acc.taken, lower(h.name)),
      'out', array_append(acc.out, named_struct('position', h.position, 'name', h.name)))
  END,
  acc -> acc.out)
"""
# The first counter value, from the current one up, whose suffixed name is not yet taken: nearly always
# the current one or the next, which are tried before all others.
_FREE = ("CASE WHEN NOT array_contains(acc.taken, lower(concat(h.name, '_', acc.counter))) THEN acc.counter "
         "WHEN NOT array_contains(acc.taken, lower(concat(h.name, '_', acc.counter + 1))) THEN acc.counter + 1 "
         "ELSE element_at(filter(sequence(acc.counter, acc.counter + size(acc.taken)), "
         "c -> NOT array_contains(acc.taken, lower(concat(h.name, '_', c)))), 1) END")
NUMBERING_SQL = _NUMBERING.format(free=_FREE)


def number_repeats(named: DataFrame, name_col: str = "name") -> DataFrame:
    """Make names unique per file, case ignored.

    Positions are walked in order with one counter that starts at 1 and is never reset.  A name
    already given to an earlier position gets ``_`` plus the counter; while that is taken too
    the counter rises first.  ``a,a,a,b,b`` becomes ``a,a_1,a_2,b,b_2`` and ``a_1,a_2,a,a``
    becomes ``a_1,a_2,a,a_3``.
    """
    per_file = (named.select("file_id", F.col("position").cast("int").alias("position"),
                             F.col(name_col).alias("name"))
                .groupBy("file_id").agg(F.expr(NUMBERING_SQL).alias("cols")))
    return (per_file.select("file_id", F.explode("cols").alias("c"))
            .select("file_id", "c.position", F.col("c.name").alias("name")))


def sanitize_headers(headers: DataFrame) -> DataFrame:
    """``file_id, position, name`` with spaces and special characters turned into ``_``."""
    return headers.select("file_id", "position", sanitize(F.col("header")).alias("name"))


def dedupe_headers(headers: DataFrame) -> DataFrame:
    """Sanitized names numbered so each is unique within its file."""
    return number_repeats(sanitize_headers(headers))


def canonical_headers(headers: DataFrame, rules: Sequence[Rule] = LIST_RULES) -> DataFrame:
    """Key columns renamed to ``npi, me, fname, lname, full_name, zip``, then numbered, so the
    leftmost column of a role keeps the plain name."""
    renamed = sanitize_headers(headers).select(
        "file_id", "position", apply_rules(F.col("name"), rules).alias("name"))
    return number_repeats(renamed)


def agency_headers(headers: DataFrame) -> DataFrame:
    """Canonical names with the agency-layout aliases on top, numbered again."""
    canon = canonical_headers(headers)
    renamed = canon.select("file_id", "position",
                           apply_rules(F.col("name"), AGENCY_RULES, digit_prefix=False).alias("name"))
    return number_repeats(renamed)


def suppression_headers(headers: DataFrame) -> DataFrame:
    """Suppression-list recognition: its own sanitizing and wider rule set, then numbering."""
    renamed = headers.select(
        "file_id", "position",
        apply_rules(sanitize(F.col("header"), SUPPRESSION_HEADER_CHARS), SUPPRESSION_RULES)
        .alias("name"))
    return number_repeats(renamed)
