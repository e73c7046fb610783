"""Column expressions for listing text: trimming, contact cut, title case."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from landlens.functions.nested import bind
from landlens.functions.patterns import IU, U, WHITE_SPACE, starts_like

# Markers that open the seller's contact block in a description, matched
# anywhere (also inside words) and ignoring case.
CONTACT_MARKERS = [
    "lh",
    "liên hệ",
    "zalo",
    "sđt",
    "phone",
    "call",
    "chuyên bđs",
    "số điện thoại",
    "ký gửi",
    "kí gửi",
]

# Most letters open no marker, so one look at the first letter comes before the markers.
_CONTACT_CUT = IU + starts_like(CONTACT_MARKERS) + "(?:" + "|".join(CONTACT_MARKERS) + r")[\s\S]*"
_NEWLINE_RUNS = r"\n{2,}"


def trim_ws(col: Column) -> Column:
    """Remove Unicode white space, including newlines and tabs, at both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def strip_contact(col: Column) -> Column:
    """Cut text at the first contact marker, trim it, collapse newline runs.

    NULL gives the empty string.  Applying it twice changes nothing.
    """
    cut = F.regexp_replace(F.coalesce(col, F.lit("")), _CONTACT_CUT, "")
    return F.regexp_replace(trim_ws(cut), _NEWLINE_RUNS, "\n\n")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    This is ``str.title()``: "1a (bb-cc)" becomes "1A (Bb-Cc)", which
    Spark's ``initcap`` (space-separated words only) does not do.
    """
    lowered = F.lower(col)
    # Split into runs of letters and runs of anything else, keeping both.
    pieces = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    capped = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
    )
    return F.array_join(capped, "")


def concat_text(*cols: Column, sep: str = "") -> Column:
    """Concatenate texts with NULL read as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit("")) for c in cols])


# White space and quotes within a clause, but for single blanks, which stay as they are.
_SPACE = r"[[\s:\"']&&[^\n]]"
# Letters are told apart from white space by their range, which is cheaper than asking for a property of each.
_SPACE_BUT_BLANK = r"[\t\x0B\f\r\x85\xA0:\"'\u1680[\u2000-\u3000&&\s]]"
_SPACE_TO_MEND = U + rf"(?:{_SPACE_BUT_BLANK}| (?={_SPACE})){_SPACE}*+"
# What parts clauses, with the blanks after it, which then need no mending.
_PARTING = r"(?:[,;!?()|•–+*=_\-\r\n]++(?<!\d,(?=\d))|\.(?!\d)) *+"


def one_of(terms: list[str]) -> str:
    """A pattern for one of the terms that reads what several of them start with only once."""
    if set("".join(terms)) & set(r"\.^$|?*+()[]{}"):
        return f"(?:{'|'.join(terms)})"
    by_start: dict[str, list[str]] = {}
    for term in dict.fromkeys(terms):
        by_start.setdefault(term[:1], []).append(term[1:])
    parts = [start + (one_of(rest) if len(rest) > 1 else rest[0]) for start, rest in by_start.items()]
    return parts[0] if len(parts) == 1 else f"(?:{'|'.join(parts)})"


def clauses(text: Column, about: list[str] | None = None) -> Column:
    """The distinct clauses of a text in lower case, one a line, each with single blanks between and around its words.

    Punctuation, dashes and line ends part clauses; a comma or point within a
    number does not, and such a comma becomes a point.  With ``about``, a text
    that can't hold any of these terms has no clauses: looking for one word of
    each is far cheaper than cutting the text up.
    """

    def cut(lowered: Column) -> Column:
        # Only the commas within numbers are left once the text is parted.
        parted = F.regexp_replace(lowered, _PARTING, " \n ")
        parted = F.replace(parted, F.lit(","), F.lit("."))
        spaced = F.concat(F.lit(" "), F.regexp_replace(parted, _SPACE_TO_MEND, " "), F.lit(" "))
        return F.array_join(F.array_distinct(F.split(spaced, "\n")), "\n")

    if about is None:
        return cut(F.lower(text))
    words = sorted({max(reversed(term.split(" ")), key=len) for term in about})

    def cut_if_told(lowered: Column) -> Column:
        told = reduce(or_, [lowered.contains(word) for word in words])
        return F.when(told, cut(lowered)).otherwise(F.lit(""))

    return bind(F.lower(text), cut_if_told)


def any_term(said: Column, terms: list[str]) -> Column:
    """Whether one or more clauses of ``clauses`` hold one of the terms as whole words."""
    return said.rlike(f" {one_of(terms)} ")


def _some_clause(said: Column, pattern: str, unless: list[str] | None) -> Column:
    """Whether some clause matches a pattern that stays within a line, and holds none of ``unless``.

    All clauses are searched at once; only those of a text that matches are judged one by one.
    """
    found = said.rlike(pattern)
    if unless:
        found = found & F.exists(F.split(said, "\n"), lambda clause: clause.rlike(pattern) & ~any_term(clause, unless))
    return F.coalesce(found, F.lit(False))


def states(said: Column, terms: list[str], unless: list[str] | None = None) -> Column:
    """Whether some clause holds one of the terms, and none of ``unless``."""
    return _some_clause(said, f" {one_of(terms)} ", unless)


def stated(terms: list[str], after: list[str], within: int) -> str:
    """A pattern for one of the terms, as group 1, that no word of ``after`` governs.

    A word governs a term of its clause if at most ``within`` words stand between them.
    """
    between = [r" [^ \n]{1,12}" * words for words in range(within + 1)]
    governed = "|".join(f" (?:{'|'.join(after)}){words} " for words in between)
    return f" (?={one_of(terms)} )(?<!{governed})({one_of(terms)}) "


def states_itself(said: Column, terms: list[str], after: list[str], within: int = 1, unless: list[str] | None = None) -> Column:
    """Whether some clause holds one of the terms that no word of ``after`` governs, and none of ``unless``."""
    return _some_clause(said, stated(terms, after, within), unless)
