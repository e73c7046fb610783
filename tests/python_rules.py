"""Plain-Python statements of the listing rules, used as a test oracle.

They follow the rules row by row with Python's own regex engine, so the
Spark column expressions (Java regex, higher-order functions) can be
checked against an independent evaluation.
"""

from __future__ import annotations

import math
import re

CONTACT = re.compile(
    r"(lh|liên hệ|zalo|sđt|phone|call|chuyên bđs|số điện thoại|ký gửi|kí gửi)", re.IGNORECASE
)


def strip_contact(text):
    if not isinstance(text, str):
        return ""
    m = CONTACT.search(text.lower())
    cut = text[: m.start()] if m else text
    return re.sub(r"\n{2,}", "\n\n", cut.strip())


def round_half_up(x, nd=2):
    if x is None:
        return None
    from decimal import ROUND_HALF_UP, Decimal

    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-nd), rounding=ROUND_HALF_UP))


def local_number(text):
    if not isinstance(text, str):
        return None
    m = re.search(r"([0-9.,]+)", text)
    if not m:
        return None
    s = m.group(1).replace(".", "").replace(",", ".")
    try:
        return round_half_up(float(s))
    except ValueError:
        return None


def specs(other_info):
    d = {}
    for e in other_info or []:
        if e["key"] is not None:
            d[e["key"]] = e["value"]
    return d


def area(row):
    for it in row["main_info"] or []:
        if it["title"] == "Diện tích":
            n = local_number(it["value"])
            if n is not None:
                return n
    return local_number(specs(row["other_info"]).get("Diện tích"))


def province_raw(row):
    parts = row["address_parts"]
    if parts is not None and len(parts) > 1:
        return parts[1]
    if row["short_address"] is not None:
        return row["short_address"].split(",")[-1].strip()
    return None


def district_raw(row):
    parts = row["address_parts"]
    if parts is not None and len(parts) > 2:
        return parts[2]
    if row["short_address"] is not None:
        p = [x.strip() for x in row["short_address"].split(",")]
        if len(p) >= 2:
            return p[-2]
    return None


MULTI_HOUSE = re.compile(r"bán\s*(?:\S+\s+){0,3}?([2-9]|\d{2,})\s+\S*\s*nhà", re.IGNORECASE)
MULTI_LOT = re.compile(r"bán\s+\w+\s+(lô|mảnh)", re.IGNORECASE)


def keeps_single_house(row):
    t, d = row["title"], row["description"]
    hit = any(isinstance(x, str) and MULTI_HOUSE.search(x) for x in (t, d))
    hit = hit or (isinstance(t, str) and "bán dãy nhà" in t.lower())
    return not hit


def keeps_single_lot(row):
    return not any(isinstance(x, str) and MULTI_LOT.search(x) for x in (row["title"], row["description"]))


def lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def similarity(a, b):
    total = len(a) + len(b)
    return 100.0 if total == 0 else 200.0 * lcs(a, b) / total


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b
