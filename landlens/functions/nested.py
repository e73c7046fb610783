"""Lookups in the nested listing columns.

``other_info`` is stored as an ordered list of (key, value) entries, which
may repeat a key.  Read as a dictionary it behaves like an insertion-ordered
dict: a key keeps the position of its first entry and the value of its last.
``main_info`` is an ordered list of (title, value, ext) summary items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spec_entries(other_info: Column) -> Column:
    """other_info as dict entries: non-null keys once, first position, last value."""
    def last_value(key: Column) -> Column:
        same = F.filter(other_info, lambda e: e["key"] == key)
        return F.try_element_at(same, F.lit(-1))["value"]

    firsts = F.filter(
        other_info,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(other_info, F.lit(1), i), lambda p: p["key"] == e["key"]),
    )
    return F.transform(
        firsts,
        lambda e: F.struct(e["key"].alias("key"), last_value(e["key"]).alias("value")),
    )


def spec_value(other_info: Column, key: str) -> Column:
    """The value of a specification key (its last entry); NULL when absent."""
    same = F.filter(other_info, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(same, F.lit(-1))["value"]


def has_spec(other_info: Column, key: str) -> Column:
    """True when the key is present; NULL other_info counts as absent."""
    return F.coalesce(F.exists(other_info, lambda e: e["key"] == F.lit(key)), F.lit(False))


def spec_map(other_info: Column) -> Column:
    """other_info as a map with the last value of each non-null key."""
    return F.map_from_entries(spec_entries(other_info))


def first_item_value(main_info: Column, title: str) -> Column:
    """Value of the first summary item whose title equals ``title``."""
    same = F.filter(main_info, lambda e: e["title"] == F.lit(title))
    return F.get(same, 0)["value"]


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Spark has no let-binding; a rule that reads the same costly expression
    many times (for instance once per keyword) would evaluate it each time,
    and a filter pushed below a projection inlines the expression again.
    Passing it through a one-element ``transform`` evaluates it once and
    hands the result to ``body`` as a lambda variable.
    """
    return F.get(F.transform(F.array(value), body), 0)
