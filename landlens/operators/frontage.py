"""Street, address detail, street-or-alley frontage and distance to the main road.

A property fronts either a street ("Mặt phố") or an alley ("Mặt ngõ"), and its
value depends on which.  Listings rarely say so in a field.  The rules here
cut the prose into clauses and look for plain terms in each, so a term and the
words that qualify it are judged together, a text pasted many times says the
same as once, and the work grows with the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.nested import bind, spec_value
from landlens.functions.patterns import IU, starts_like
from landlens.functions.text import any_term, clauses, states, states_itself, title_case, trim_ws
from landlens.operators import texts

FRONT_STREET = "Mặt phố"
FRONT_ALLEY = "Mặt ngõ"
# A listing that claims both.
FRONT_UNCLEAR = "Drop"

STREET_WORDS = ["đường", "phố", "quốc lộ", "tỉnh lộ", "đại lộ", "xa lộ"]
UNIT_WORDS = ["phường", "xã", "thị trấn", "quận", "huyện", "thị xã", "thành phố", "tỉnh"]

_STREET = rf"{IU}{starts_like(STREET_WORDS)}(?<!thành )(?<![\p{{L}}\p{{N}}])(?:{'|'.join(STREET_WORDS)})\s"
_FROM_STREET = _STREET + r"[^(\-–]+"
_NEXT_UNIT = rf"{IU}\s(?:{'|'.join(UNIT_WORDS)})\s.*"
# In a title, prose follows the name; the name's words have capitals or digits.
_NAMED_STREET = _STREET + r"(?-i:[\p{Lu}\p{N}][\p{L}\p{N}/]*+\s*+){1,6}"


def street(df: DataFrame) -> Column:
    """The street with its keyword: from the address, else the last breadcrumb, else the title.

    A name ends at a comma, dash, bracket or administrative word.
    """

    def named(part: Column) -> Column:
        return trim_ws(F.regexp_replace(F.regexp_extract(part, _FROM_STREET, 0), _NEXT_UNIT, ""))

    place = F.regexp_extract(F.try_element_at(df["address_parts"], F.lit(-1)), IU + r"\stại\s(.+)", 1)
    parts = F.concat(*[F.coalesce(F.split(source, ","), F.array().cast("array<string>")) for source in (df["short_address"], place)])
    found = F.filter(F.transform(parts, named), lambda name: name != "")
    in_title = F.nullif(trim_ws(F.regexp_extract(df["title"], _NAMED_STREET, 0)), F.lit(""))
    return title_case(F.coalesce(F.get(found, 0), in_title))


# --- street-or-alley frontage ---------------------------------------------------------

ON_STREET = ["mặt phố", "mặt đường", "mặt tiền đường", "mặt tiền phố", "mt đường", "mt phố", "mtđ", "mtd"]
IN_ALLEY = ["ngõ", "ngách", "hẻm", "hem", "hxh", "hxt", "sẹc", "xẹc", "kiệt ô tô", "kiệt oto", "trong kiệt"]
# The gateway of a town, nooks and crannies, and comparisons with an alley.
NO_ALLEY = ["cửa ngõ", "ngóc ngách", "như ngõ", "như hẻm", "hơn ngõ", "hơn hẻm"]
# After one of these a street or alley is a place near the property: "gần mặt phố", "cách 50m ra mặt đường".
NEARBY = ["gần", "cạnh", "sát", "giáp", "cách", "ra", "tới", "đến", "sau", "đối diện", "kết nối"]
# A clause with one of these speaks of plans.
PLANNED = ["quy hoạch", "tương lai", "sắp mở", "dự kiến"]
# "mặt phố cách 50m"
_AWAY = r"cách (?:chỉ |khoảng |tầm )?\d[\d.]* ?k?m"

# "12/3" is house 3 in alley 12; "đường 3/2" is a street named after a date.
_ALLEY_NUMBER = IU + r"(?<!đường )(?<!phố )(?<![\p{N}/])\d+\p{L}?/\d"


def frontage(df: DataFrame) -> Column:
    """"Mặt phố", "Mặt ngõ", "Drop" if the prose claims both, or NULL.

    An alley in the first part of the address decides.  Otherwise a clause
    counts if it names a frontage that no word of nearness governs: "mặt phố Huế
    gần chợ" is on a street, "gần mặt phố Huế" is not.  NULL without an address.
    """
    first = F.get(F.split(df["short_address"], ","), 0)
    by_address = first.rlike(_ALLEY_NUMBER) | states(clauses(first, about=IN_ALLEY), IN_ALLEY, unless=NO_ALLEY)

    def by_prose(said: Column) -> Column:
        on_street = states_itself(said, ON_STREET, NEARBY, unless=[*PLANNED, _AWAY])
        in_alley = states_itself(said, IN_ALLEY, NEARBY, unless=NO_ALLEY + PLANNED)
        return F.when(on_street, F.when(in_alley, F.lit(FRONT_UNCLEAR)).otherwise(F.lit(FRONT_STREET))).when(in_alley, F.lit(FRONT_ALLEY))

    return F.when(by_address, F.lit(FRONT_ALLEY)).when(
        df["short_address"].isNotNull(), bind(clauses(texts.text(df, "dot"), about=ON_STREET + IN_ALLEY), by_prose)
    )


# --- address detail ----------------------------------------------------------------

DETAIL_WORDS = ["số", "ngõ", "ngách", "hẻm", "kiệt", "tổ", "ấp", "khu phố", "khu đô thị", "kđt", "khu dân cư", "khu công nghiệp", "dự án"]


def address_detail(df: DataFrame, frontage_label: Column) -> Column:
    """The address parts with a house number, alley, group or project, else the frontage label.

    Parts that open with a street or administrative word are no detail.
    """
    parts = F.transform(F.split(df["short_address"], ","), trim_ws)
    opens = rf"{IU}^(?:{'|'.join(STREET_WORDS + UNIT_WORDS)})\s"
    detail = rf"{IU}^\d|(?<![\p{{L}}\p{{N}}])(?:{'|'.join(DETAIL_WORDS)})(?![\p{{L}}\p{{N}}])"
    found = F.filter(parts, lambda part: part.rlike(detail) & ~part.rlike(opens))
    return F.when(F.size(found) > 0, F.array_join(found, ", ")).otherwise(frontage_label)


# --- distance to the main road --------------------------------------------------------

# Least "Đường vào" spec value read as a distance to the main road (metres).
MIN_SPEC_ROAD_DISTANCE = 50.0

MAIN_ROADS = ["đường", "phố", "mặt đường", "mặt phố", "mặt tiền", "trục chính", "vành đai", "quốc lộ", "đại lộ", "ô tô", "oto"]
# Metres that a clause about the main road implies without a figure.
ROUGH_DISTANCES = [("nhà ra", 30.0), ("căn ra", 30.0), ("bước", 10.0), ("phút", 50.0), ("gần", 10.0), ("giáp", 10.0), ("sát", 10.0)]
SHALLOW_ALLEY = "ngõ nông"
SHALLOW_ALLEY_DISTANCE = 20.0

_LENGTH = r"(\d{1,6}(?:\.\d{1,3})?) ?(km|m) "
_ROAD = f"(?:{'|'.join(MAIN_ROADS)}) "
# "cách đường lớn 100m", unless the figure is the road's width; "50m ra đường".
_ROAD_THEN_LENGTH = rf" (?:cách|ra) {_ROAD}(?:(?!rộng)\D){{0,40}}?(?<!\d){_LENGTH}"
_LENGTH_THEN_ROAD = rf"(?<![\d.]){_LENGTH}(?:là |đi )?ra {_ROAD}"


def _metres(number: Column, unit: Column) -> Column:
    return F.nullif(number, F.lit("")).try_cast("double") * F.when(unit == "km", 1000.0).otherwise(1.0)


def road_distance(df: DataFrame, text: Column, frontage_label: Column) -> Column:
    """Metres from the property to the main road.

    Spec "Đường vào" of at least 50 m; else 0 on a street front; else the first
    clause that gives the distance to a road; else a rough figure for a few
    houses, steps or minutes, or for a road nearby; else NULL.  ``text`` is the
    lower-cased title and description.
    """
    spec = F.concat(F.translate(F.lower(spec_value(df["other_info"], "Đường vào")), ", ", "."), F.lit(" "))
    number = F.regexp_extract(spec, r"^([\d.]+)(k?m?) $", 1)
    from_spec = _metres(number, F.regexp_extract(spec, r"^([\d.]+)(k?m?) $", 2))

    def stated(clause: Column) -> Column:
        found = [
            F.when(F.regexp_extract(clause, p, 1) != "", _metres(F.regexp_extract(clause, p, 1), F.regexp_extract(clause, p, 2)))
            for p in (_LENGTH_THEN_ROAD, _ROAD_THEN_LENGTH)
        ]
        return F.coalesce(*found)

    def from_prose(said: Column) -> Column:
        about_roads = F.filter(F.split(said, "\n"), lambda clause: any_term(clause, MAIN_ROADS))
        shallow = F.when(states(said, [SHALLOW_ALLEY]), F.lit(SHALLOW_ALLEY_DISTANCE))

        def of_roads(roads: Column) -> Column:
            lengths = F.when(roads.rlike(_LENGTH), F.array_compact(F.transform(F.split(roads, "\n"), stated)))
            rough = [F.when(states(roads, [term]), F.lit(metres)) for term, metres in ROUGH_DISTANCES]
            return F.coalesce(F.get(lengths, 0), *rough, shallow)

        return bind(F.array_join(about_roads, "\n"), of_roads)

    return (
        F.when(from_spec >= MIN_SPEC_ROAD_DISTANCE, from_spec)
        .when(df["short_address"].isNull(), F.lit(None).cast("double"))
        .when(frontage_label == FRONT_STREET, F.lit(0.0))
        .otherwise(bind(clauses(text, about=[*MAIN_ROADS, SHALLOW_ALLEY]), from_prose))
    )
