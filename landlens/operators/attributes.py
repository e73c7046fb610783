"""Attributes of a listing derived from its summary items, specs and prose.

Every function here builds a column expression over the raw listing
columns, so a job evaluates them inside one projection, in whole-stage
generated code, with no shuffle and no Python.  ``other_info`` is read as
the stored ordered entry list (see ``landlens.functions.nested``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.nested import bind, first_item_value, has_spec, spec_entries, spec_value
from landlens.functions.numbers import first_int, local_number, prose_number, round2
from landlens.functions.patterns import B, U, W, words
from landlens.functions.text import strip_contact, trim_ws
from landlens.operators import texts

# --- text variants -------------------------------------------------------


def description_clean(df: DataFrame) -> Column:
    """The description with the contact block cut off ("" for NULL)."""
    return strip_contact(df["description"])


def lower_text(df: DataFrame) -> Column:
    """lower(title + " " + description), trimmed, NULL parts read as ""."""
    return texts.text(df, "lower")


def cut_lower_text(df: DataFrame) -> Column:
    """The lower-cased title and description with the contact block cut off.

    A contact marker in the title hides the whole description.
    """
    return texts.text(df, "cut_lower")


def title_then_cut_description(df: DataFrame) -> Column:
    """The title as written followed, without separator, by the lower-cased
    cut description."""
    return texts.text(df, "title_cut")


# --- summary items and specifications ---------------------------------------


def area_m2(df: DataFrame) -> Column:
    """Land area: first "Diện tích" summary item with a number, else the spec."""
    numbers = F.transform(
        F.filter(df["main_info"], lambda e: e["title"] == F.lit("Diện tích")),
        lambda e: local_number(e["value"]),
    )
    from_items = F.get(F.filter(numbers, lambda n: n.isNotNull()), 0)
    return F.coalesce(from_items, local_number(spec_value(df["other_info"], "Diện tích")))


def price_quote(df: DataFrame) -> Column:
    """The price text: summary item 0 or 1 titled with "giá", else the first
    specification whose key has "giá"."""
    items = F.slice(F.coalesce(df["main_info"], F.array()), 1, 2)
    priced = F.filter(items, lambda e: F.lower(trim_ws(e["title"])).contains("giá"))
    from_items = F.get(priced, 0)["value"]
    specs = F.filter(spec_entries(df["other_info"]), lambda e: F.lower(e["key"]).contains("giá"))
    from_specs = F.get(specs, 0)["value"]
    return F.coalesce(F.nullif(from_items, F.lit("")), from_specs)


# Price units and their multipliers; per-m² units are also multiplied by area.
PRICE_UNITS = {"tỷ": 1e9, "triệu": 1e6, "nghìn": 1e3}
PRICE_UNITS_PER_M2 = {"triệu/m²": 1e6, "nghìn/m²": 1e3}
# Quotes that mean "price on request".
NO_PRICE_TERMS = ["thỏa thuận", "liên hệ"]


def price_from_quote(quote: Column, area: Column) -> Column:
    """Total price in VND from a quote such as "5,2 tỷ" or "120 triệu/m²"."""
    n = local_number(quote)
    unit = F.regexp_extract(quote, U + r"[0-9][0-9.,]*\s*([^0-9\s]+)", 1)
    value = F.lit(None).cast("double")
    ladder = None
    for name, factor in PRICE_UNITS.items():
        cond = unit == F.lit(name)
        ladder = F.when(cond, n * factor) if ladder is None else ladder.when(cond, n * factor)
    for name, factor in PRICE_UNITS_PER_M2.items():
        ladder = ladder.when(unit == F.lit(name), n * area * factor)
    value = ladder.otherwise(value)
    lowered = F.lower(quote)
    blocked = F.lit(False)
    for term in NO_PRICE_TERMS:
        blocked = blocked | lowered.contains(term)
    return F.when(quote.isNotNull() & (quote != "") & ~blocked & (value != 0), round2(value))


def price(df: DataFrame) -> Column:
    return bind(price_quote(df), lambda quote: price_from_quote(quote, area_m2(df)))


def posted_date(df: DataFrame) -> Column:
    return first_item_value(df["main_info"], "Ngày đăng")


# --- storeys ---------------------------------------------------------------

# Wording for an old or derelict house, and for a basic one-storey house.
_OLD_HOUSE = U + rf"nhà (?:{W}+\s*){{0,3}}(?:cũ|nát)"
BASIC_HOUSE_TERMS = ["nhà cấp 4", "nhà c4", "cấp 4", "nc4"]


def floors(df: DataFrame) -> Column:
    """Storeys from spec "Số tầng", else 1 for an old or basic house."""
    spec = spec_value(df["other_info"], "Số tầng")
    text = title_then_cut_description(df)
    basic = F.lit(False)
    for term in BASIC_HOUSE_TERMS:
        basic = basic | text.contains(term)
    from_text = F.when(text.rlike(_OLD_HOUSE) | basic, F.lit(1))
    return F.when(spec.rlike("[0-9]"), first_int(spec)).otherwise(from_text)


# --- facades -------------------------------------------------------------

# Ordered phrases for the number of street-facing sides; the first found wins.
FACADE_PHRASES = [
    ("3 mặt tiền", 3),
    ("ba mặt tiền", 3),
    ("lô góc 2 mặt tiền", 2),
    ("2 mặt tiền", 2),
    ("hai mặt tiền", 2),
    ("lô góc", 2),
    ("căn góc", 2),
    ("1 mặt tiền", 1),
    ("một mặt tiền", 1),
]


def facade_count(df: DataFrame) -> Column:
    spec = spec_value(df["other_info"], "Số mặt tiền")
    text = lower_text(df)
    ladder = None
    for phrase, count in FACADE_PHRASES:
        # Its longest word must occur literally; checking that first is cheap, and so is looking for the first word before its boundary.
        first, _, rest = phrase.partition(" ")
        whole = U + rf"{first}(?<!{W}{first})\s+{words(rest)}(?!{W})"
        cond = text.contains(max(phrase.split(" "), key=len)) & text.rlike(whole)
        ladder = F.when(cond, F.lit(count)) if ladder is None else ladder.when(cond, F.lit(count))
    from_text = ladder.otherwise(F.lit(1))
    return F.when(spec.rlike("[0-9]"), first_int(spec)).otherwise(from_text)


# --- width and length --------------------------------------------------------

_NUM = r"[0-9]+[.,]?[0-9]*"
# Proximity words: a width right after them is a distance, not a frontage.
_NOT_AFTER = ["cách", "gần", "rất gần", "tới", "đến"]
_NOT_AFTER_RE = "".join(
    "(?<!" + r"\s".join(w.split(" ")) + r"\s)" for w in _NOT_AFTER
)
_WIDTH_PHRASE = (
    U + _NOT_AFTER_RE + rf"(?:mt|mặt tiền|rộng)\s*({_NUM})\s*(?:mét|m)(?!{W})"
)
_SIDES_OPT_UNIT = rf"\s*(?:m|mét)?{B}"
_SIDES = U + rf"\(?\s*({_NUM})\s*[x×]\s*({_NUM})\s*\)?" + _SIDES_OPT_UNIT
_AREA_SIDES = U + rf"(?:diện\s*tích|dt)\s*:?\s*({_NUM})\s*[x×]\s*({_NUM})" + _SIDES_OPT_UNIT


def _group(text: Column, pattern: str, idx: int) -> Column:
    found = F.regexp_extract(text, pattern, idx)
    return F.when(found != "", prose_number(found))


def width_from_text(text: Column) -> Column:
    """Frontage from "mt / mặt tiền / rộng N m", else the smaller side of "A x B"."""
    phrase = _group(text, _WIDTH_PHRASE, 1)
    sides = F.least(_group(text, _SIDES, 1), _group(text, _SIDES, 2))
    return F.coalesce(phrase, sides)


def width_m(df: DataFrame) -> Column:
    """Frontage width: spec "Mặt tiền" (final even when null or unparseable), else text."""
    spec = spec_value(df["other_info"], "Mặt tiền")
    return F.when(has_spec(df["other_info"], "Mặt tiền"), local_number(spec)).otherwise(
        width_from_text(cut_lower_text(df))
    )


def length_m(df: DataFrame, width: Column | None = None) -> Column:
    """Depth from "diện tích / dt A x B": the side that is not the width."""
    text = cut_lower_text(df)
    a = _group(text, _AREA_SIDES, 1)
    b = _group(text, _AREA_SIDES, 2)
    w = width_m(df) if width is None else width
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(w.isNotNull() & (F.abs(w - a) < 0.1), b)
        .when(w.isNotNull() & (F.abs(w - b) < 0.1), a)
        .otherwise(F.greatest(a, b))
    )


# --- land use -----------------------------------------------------------------

HOUSE_LAND_USE_MIXED = "Đất hỗn hợp"
HOUSE_LAND_USE_RESIDENTIAL = "Đất ở"


def house_land_use(df: DataFrame) -> Column:
    text = cut_lower_text(df)
    return F.when(
        text.contains("đất trồng") & text.contains("nhà"), F.lit(HOUSE_LAND_USE_MIXED)
    ).otherwise(F.lit(HOUSE_LAND_USE_RESIDENTIAL))


# --- valuation inputs ----------------------------------------------------------

NEGOTIATION_FACTOR = 0.98


def estimated_price(price_col: Column) -> Column:
    """Asking price less a 2% negotiation margin; NULL for a zero or missing price."""
    return F.when(price_col.isNotNull() & (price_col != 0), round2(price_col * NEGOTIATION_FACTOR))


__all__ = [
    "area_m2",
    "price",
    "posted_date",
    "floors",
    "facade_count",
    "width_m",
    "length_m",
    "house_land_use",
    "estimated_price",
    "description_clean",
]
