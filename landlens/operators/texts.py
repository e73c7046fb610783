"""The text variants the attribute rules read, computed once per listing.

Each rule reads the title and description in one of a few fixed forms
(lower-cased, joined with " " or ". ", with or without the contact block).
A job that evaluates many rules first adds the forms it needs as columns
(``with_texts``); every rule then reads the stored column instead of
rebuilding the form, so each listing's text is lower-cased and cut once,
and the expression tree stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.text import concat_text, strip_contact, trim_ws

_PREFIX = "_text_"


def _lower(df: DataFrame) -> Column:
    return trim_ws(F.lower(concat_text(df["title"], df["description"], sep=" ")))


# name -> builder; each reads the current title and description of ``df``.
VARIANTS: dict[str, Callable[[DataFrame], Column]] = {
    # lower(title + " " + description)
    "lower": _lower,
    # the same with the contact block cut off
    "cut_lower": lambda df: strip_contact(_lower(df)),
    # lower(title + ". " + description), contact block cut off
    "cut_lower_dot": lambda df: strip_contact(
        trim_ws(F.lower(concat_text(df["title"], df["description"], sep=". ")))
    ),
    # title + ". " + description, as written
    "dot": lambda df: concat_text(df["title"], df["description"], sep=". "),
    # title as written, then the lower-cased cut description, no separator
    "title_cut": lambda df: F.concat(
        F.coalesce(df["title"], F.lit("")),
        trim_ws(F.lower(strip_contact(df["description"]))),
    ),
    # the lower-cased description with the contact block cut off
    "desc_cut_lower": lambda df: strip_contact(
        trim_ws(F.lower(F.coalesce(df["description"], F.lit(""))))
    ),
}


def text(df: DataFrame, name: str) -> Column:
    """Text variant ``name`` of each row: the stored column if present."""
    col = _PREFIX + name
    return df[col] if col in df.columns else VARIANTS[name](df)


def with_texts(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``df`` with text variants stored as columns (all of them by default).

    Variants already present are rebuilt from the current text columns.
    """
    names = list(VARIANTS) if names is None else names
    return df.withColumns({_PREFIX + n: VARIANTS[n](df) for n in names})


def drop_texts(df: DataFrame) -> DataFrame:
    """``df`` without stored text variants."""
    return df.drop(*[c for c in df.columns if c.startswith(_PREFIX)])
