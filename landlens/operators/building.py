"""Building and land attributes used to value a property.

Plot shape, remaining building quality, construction cost per m², land use,
built footprint, total floor area, access-lane width and the land category
of bare-land offers.  Each is a column expression over a listings table:
rule lists are ordered data compiled into ``when`` chains and regexes on
the driver, so a job evaluates them in one projection on the executors,
with no shuffle and no Python.

The functions take the text variant they read as an argument; the
``*_text`` helpers in ``landlens.operators.attributes`` and below build the
variants from the title and description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landlens.functions.nested import bind, spec_value
from landlens.functions.numbers import round2
from landlens.functions.text import any_term, clauses, stated, states, states_itself
from landlens.operators import texts

# --- text variants ----------------------------------------------------------------------


def cut_lower_dot_text(df: DataFrame) -> Column:
    """lower(title + ". " + description) with the contact block cut off."""
    return texts.text(df, "cut_lower_dot")


def cut_description_lower(df: DataFrame) -> Column:
    """The lower-cased description with the contact block cut off."""
    return texts.text(df, "desc_cut_lower")


# --- plot shape ------------------------------------------------------------------------

# Plot shapes in priority order, each with the whole-word keywords that name it.
SHAPE_KEYWORDS = [
    ("Nở hậu", ["nở hậu", "hậu nở", "đuôi nở", "phía sau nở"]),
    ("Thóp hậu", ["thóp hậu", "tóp hậu", "hậu tóp", "đuôi tóp"]),
    ("Chữ nhật vát góc", ["vát góc", "cắt góc", "bo góc", "xéo góc"]),
    ("Chữ L", ["chữ l", "hình l"]),
    ("Chữ L hẹp ngang", ["chữ l hẹp", "hình l hẹp"]),
    ("Chữ L rộng ngang", ["chữ l rộng", "hình l rộng"]),
    ("Chữ T", ["chữ t", "hình t", "thông ngang"]),
    ("Chữ U", ["chữ u", "hình u", "móng ngựa"]),
    ("Tam giác", ["tam giác"]),
    ("Hình quạt", ["hình quạt", "nan quạt", "xòe quạt"]),
    ("Đa giác từ 5 cạnh, méo mó", ["méo mó", "méo", "móp méo"]),
    ("Phức tạp, nhiều góc nhọn/tù", ["nhiều góc nhọn", "hình dáng phức tạp"]),
    ("Chữ nhật", ["vuông vức", "vuông vắn", "vuông đẹp", "vuông như", "hình chữ nhật",
                  "đều chằn chặn", "không lỗi phong thủy"]),
]
_EVERY_SHAPE_KEYWORD = [word for _, keywords in SHAPE_KEYWORDS for word in keywords]
DEFAULT_HOUSE_SHAPE = "Chữ nhật"
# Words that deny what follows them.
NEGATIONS = ["không", "ko", "chưa", "chẳng", "khó", "chả"]


def plot_shape(text: Column, default: str | None = DEFAULT_HOUSE_SHAPE) -> Column:
    """The first shape, in priority order, that a clause names without denying it."""
    return bind(clauses(text, about=_EVERY_SHAPE_KEYWORD), lambda said: shape_said(said, default))


def shape_said(said: Column, default: str | None = DEFAULT_HOUSE_SHAPE) -> Column:
    """``plot_shape`` of a text that is already cut into clauses."""
    shapes = [F.when(states_itself(said, keywords, NEGATIONS, within=2), F.lit(shape)) for shape, keywords in SHAPE_KEYWORDS]
    # Most texts name no shape, which one search tells.
    return F.coalesce(F.when(any_term(said, _EVERY_SHAPE_KEYWORD), F.coalesce(*shapes)), F.lit(default).cast("string"))


# --- remaining quality ------------------------------------------------------------------

# Remaining quality of the building, by tier in priority order, with the
# phrases that indicate it.
QUALITY_LEVELS = [
    (0.0, ["tặng nhà", "bán đất tặng nhà", "chỉ tính tiền đất", "đất nền", "nhà tạm",
           "chủ yếu lấy đất", "có nhà nhưng không đáng giá", "không tính giá trị nhà",
           "nhà cấp 4 cũ", "nhà xuống cấp", "giá trị đất là chính", "bán đất", "sắp sập",
           "đập đi xây lại"]),
    (1.0, ["mới xây", "xây mới", "mới xd", "mới hoàn thiện", "mới 100%", "nhà mới",
           "vừa xây xong", "mới bàn giao", "mới nhận nhà", "nhà rất mới", "chưa ở lần nào",
           "nhà mới tinh", "nhà mới toanh", "nhà xây mới", "vừa hoàn thiện",
           "còn thơm mùi sơn", "mới hoàn công", "đảm bảo kết cấu mới"]),
    (0.5, ["nhà cũ", "cần sửa chữa", "tiện xây mới", "xây lâu năm", "xuống cấp",
           "cũ nhưng ở tạm được", "cũ kỹ", "nhiều năm chưa sửa", "cần cải tạo", "nền móng yếu",
           "cần xây lại", "không có giá trị sử dụng"]),
    (0.85, ["nhà đẹp", "còn mới", "giữ gìn", "full nội thất", "thiết kế hiện đại",
            "nhà sạch sẽ", "ở ngay", "ở luôn", "nhà gọn gàng", "nội thất cao cấp",
            "không cần sửa", "đẹp như hình", "vào ở liền", "nội thất đầy đủ", "tiện nghi",
            "không lỗi phong thủy", "không lổi phong thủy", "không lỗi phong thuỷ",
            "không lổi phong thuỷ", "còn bảo hành", "nhà chất lượng tốt", "xây kiên cố",
            "xây chắc chắn"]),
]
DEFAULT_QUALITY = 0.75


def remaining_quality(text: Column) -> Column:
    """Remaining quality 0-1 of the building: the first tier with a phrase that a clause states without denying it."""
    return bind(clauses(text), quality_said)


def quality_said(said: Column) -> Column:
    """``remaining_quality`` of a text that is already cut into clauses."""
    tiers = [F.when(states_itself(said, phrases, NEGATIONS), F.lit(value)) for value, phrases in QUALITY_LEVELS]
    return F.coalesce(*tiers, F.lit(DEFAULT_QUALITY))


# --- construction cost ------------------------------------------------------------------

# Construction cost in VND per m² by building type.
COST_BASIC_HOUSE = 4_000_000
COST_ONE_STOREY = 6_275_876
COST_VILLA_WITH_BASEMENT = 12_848_184
COST_VILLA = 10_510_920
COST_WITH_BASEMENT = 9_504_604
COST_MULTI_STOREY = 8_221_171

BASIC_HOUSES = ["cấp 4", "c4", "nc4", "nhà nát"]
UPPER_FLOORS = ["tầng", "lầu", "tấm", "mê", "lửng", "gác"]
VILLAS = ["biệt thự", "villa"]
# An underpass, a permit or a plan to rebuild is no basement of the house.
NO_BASEMENT = ["hầm chui", "được xây", "giấy phép", "giấy phép xây dựng", "gpxd", "cải tạo"]


def has_basement(said: Column) -> Column:
    """Whether a clause speaks of a basement that exists."""
    return states(said, ["hầm", "tầng hầm"], unless=NO_BASEMENT)


def construction_cost(df: DataFrame, floors: Column) -> Column:
    """Construction cost per m² from the building type, storeys and basement.

    Reads the title and the (already cut) description as written in
    ``df``.  Unknown storeys count as two or more.
    """
    title = clauses(df["title"], about=VILLAS)
    villa = states(title, VILLAS)

    def cost(said: Column) -> Column:
        basic = states(said, BASIC_HOUSES) | states(said, ["nhà trệt"], unless=UPPER_FLOORS)
        return (
            F.when(basic, F.lit(COST_BASIC_HOUSE))
            .when(F.coalesce(floors == 1, F.lit(False)), F.lit(COST_ONE_STOREY))
            .when(villa & has_basement(title), F.lit(COST_VILLA_WITH_BASEMENT))
            .when(villa, F.lit(COST_VILLA))
            .when(F.coalesce(floors < 2, F.lit(False)), F.lit(COST_ONE_STOREY))
            .when(has_basement(said), F.lit(COST_WITH_BASEMENT))
            .otherwise(F.lit(COST_MULTI_STOREY))
            .cast("bigint")
        )

    return bind(clauses(texts.text(df, "dot"), about=[*BASIC_HOUSES, "nhà trệt", "hầm"]), cost)


# --- built footprint and floor area -------------------------------------------------------

# Land that can't be built on, unless all of the plot is residential.
CROPLAND, GARDEN = ["đất trồng"], ["đất vườn"]
FULL_RESIDENTIAL = ["full thổ cư", "full thổ", "thổ cư 100%", "100% thổ cư", "thổ cư hoàn toàn", "hoàn toàn thổ cư",
                    "toàn bộ thổ cư", "toàn bộ là thổ cư", "thổ cư toàn bộ", "thổ cư hết", "hết thổ cư"]


def footprint(text: Column, area: Column) -> Column:
    """The built footprint: the land area, but NULL for crop and garden land that is not all residential."""

    def built(said: Column) -> Column:
        open_land = states(said, CROPLAND) & states(said, GARDEN)
        return F.when(~open_land | states_itself(said, FULL_RESIDENTIAL, NEGATIONS), area)

    return bind(clauses(text, about=GARDEN), built)


# A decimal comma, kept apart from the points of a figure.
_COMMA = "·"
_AREA = rf"(\d{{1,9}}(?:\.\d{{1,3}}){{0,3}}(?:{_COMMA}\d{{1,3}})?) ?m[²2]"
FLOOR_SPACE = ["sàn", "diện tích sử dụng", "dtsd", "dt sử dụng"]
_FLOOR_SPACE = f"(?:{'|'.join(FLOOR_SPACE)})"
# "diện tích sàn 180m2", else "180m2 sàn".
_STATED_FLOOR_AREAS = [rf" {_FLOOR_SPACE} \D{{0,40}}{_AREA}", rf"(?<![\d.{_COMMA}]){_AREA} \D{{0,40}}{_FLOOR_SPACE} "]


def _square_metres(found: Column) -> Column:
    """A figure in which a point parts thousands if a comma or three digits follow it; NULL for no figure."""
    found = F.nullif(found, F.lit(""))
    thousands = found.contains(_COMMA) | found.rlike(r"^[1-9]\d{0,2}(\.\d{3})+$")
    whole = F.when(thousands, F.replace(found, F.lit("."), F.lit(""))).otherwise(found)
    return F.replace(whole, F.lit(_COMMA), F.lit(".")).try_cast("double")


def floor_area(text: Column, footprint_m2: Column, floors: Column) -> Column:
    """Total floor area: the first figure stated for it, else footprint × storeys."""
    stated = lambda clause: F.coalesce(*[_square_metres(F.regexp_extract(clause, p, 1)) for p in _STATED_FLOOR_AREAS])
    with_commas = F.regexp_replace(text, r"(?<=\d),(?=\d)", _COMMA)
    figures = F.array_compact(F.transform(F.split(clauses(with_commas, about=FLOOR_SPACE), "\n"), stated))
    return F.coalesce(F.get(figures, 0), round2(footprint_m2 * floors))


# --- access lane width ----------------------------------------------------------------

# Access-lane phrases and the lane width in metres they imply, in match priority.
LANE_WIDTHS = [
    ("ngõ xe máy", 1.5), ("hẻm xe máy", 1.5), ("ngách xe máy", 1.5),
    ("ngõ ba gác", 3.0), ("hẻm ba gác", 3.0), ("ngõ bagac", 3.0),
    ("xe máy tránh", 2.5), ("ba gác tránh", 4.5), ("3 gác tránh", 4.5), ("bagac tránh", 4.5),
    ("hẻm ô tô", 5.0), ("hẻm ôtô", 5.0), ("hẻm ô to", 5.0), ("hẻm ôto", 5.0), ("hẻm o tô", 5.0),
    ("hẻm otô", 5.0), ("hẻm oto", 5.0), ("hxh", 5.0), ("hẻm xe hơi", 5.0),
    ("hẻm xe tải", 7.5), ("hxt", 7.5), ("ngõ xe tải", 7.5), ("xe tải tránh nhau", 10.0),
    ("ô tô vào nhà", 5.0), ("ôtô vào nhà", 5.0), ("ô tô đỗ cửa", 4.0), ("ôtô đỗ cửa", 4.0),
    ("ô tô tránh", 6.0), ("ôtô tránh", 6.0), ("ngõ ô tô", 5.0), ("ngõ ôtô", 5.0),
]
# Largest spec value read as a lane width (metres).
MAX_SPEC_LANE_WIDTH = 15.0
# After one of these a lane is a place nearby, not the access: "cách hẻm xe hơi 50m".
NEAR_LANE = ["gần", "cạnh", "sát", "giáp", "cách", "ra", "tới", "đến", "sau", "đối diện"]


def lane_width(df: DataFrame, text: Column) -> Column:
    """Access-lane width: spec "Đường vào" up to 15 m, else that of the first lane the text gives as the access."""
    figure = F.regexp_extract(F.translate(spec_value(df["other_info"], "Đường vào"), ",", "."), r"^\s*(\d+(?:\.\d+)?)\s*m?\s*$", 1)
    from_spec = F.nullif(figure, F.lit("")).try_cast("double")

    pattern = stated([lane for lane, _ in LANE_WIDTHS], NEAR_LANE, within=1)
    lane = F.regexp_extract(clauses(text, about=[lane for lane, _ in LANE_WIDTHS]), pattern, 1)
    widths = F.create_map(*[F.lit(x) for lane in LANE_WIDTHS for x in lane])
    return F.coalesce(F.when(from_spec <= MAX_SPEC_LANE_WIDTH, from_spec), F.try_element_at(widths, lane))


# --- land use -----------------------------------------------------------------------

HOUSE_LAND_USE_MIXED = "Đất hỗn hợp"
HOUSE_LAND_USE_RESIDENTIAL = "Đất ở"

# Land-use classes with the terms and official land codes that state them.
LAND_PURPOSES = {
    "Đất trồng cây hàng năm": ["đất lúa", "trồng lúa", "cây hàng năm", "cây hằng năm", "lua", "luc", "luk", "lun", "hnk", "bhk", "nhk"],
    "Đất trồng cây lâu năm": ["cây lâu năm", "cln", "lnc", "lnq", "lnk"],
    "Đất vườn": ["đất vườn"],
    "Đất rừng": ["đất rừng", "rsx", "rph", "rdd", "rsn", "rst", "rsk", "rsm", "rpn", "rpt", "rpk", "rpm", "rdn", "rdt", "rdk", "rdm"],
    "Đất nông nghiệp khác": ["đất nông nghiệp khác", "nkh"],
    "Đất ở": ["đất ở", "thổ cư", "full thổ", "ont", "odt"],
    "Đất khu công nghiệp": ["đất khu công nghiệp", "đất kcn", "skk", "skn", "skt"],
    "Đất thương mại, dịch vụ": ["đất thương mại", "đất dịch vụ", "đất kinh doanh", "đất tmdv", "tmd"],
}
# After one of these a land use is that of a neighbouring plot, or a plan.
NOT_OF_THE_PLOT = ["gần", "ra", "giáp", "sát", "ngay", "đối diện", "phù hợp", "chuyển đổi"]
LAND_USE_SEVERAL = "Mục đích sử dụng khác"
LAND_USE_RESIDENTIAL = "Đất ở"
LAND_USE_URBAN_RESIDENTIAL = "Đất ở đô thị"
URBAN_RESIDENTIAL = ["đất ở đô thị", "odt"]
# An address naming a "Phường" (urban ward) makes residential land urban.
URBAN_WARD_WORD = "Phường"


def house_land_use(text: Column) -> Column:
    """Mixed when the text mentions both cropland and a house, else residential."""
    return F.when(
        text.contains("đất trồng") & text.contains("nhà"), F.lit(HOUSE_LAND_USE_MIXED)
    ).otherwise(F.lit(HOUSE_LAND_USE_RESIDENTIAL))


def land_use(text: Column, short_address: Column) -> Column:
    """One land-use label from the classes the text states.

    Several classes give "Mục đích sử dụng khác"; none gives residential land.
    Residential land is urban when the text says so or the address names a
    Phường.
    """
    urban_address = F.coalesce(short_address.contains(URBAN_WARD_WORD), F.lit(False))

    def label(said: Column) -> Column:
        stated = [F.when(states_itself(said, terms, NOT_OF_THE_PLOT), F.lit(name)) for name, terms in LAND_PURPOSES.items()]
        urban = urban_address | states_itself(said, URBAN_RESIDENTIAL, NOT_OF_THE_PLOT)

        def of_classes(found: Column) -> Column:
            only = F.coalesce(F.get(found, 0), F.lit(LAND_USE_RESIDENTIAL))
            return (
                F.when(F.size(found) > 1, F.lit(LAND_USE_SEVERAL))
                .when((only == LAND_USE_RESIDENTIAL) & urban, F.lit(LAND_USE_URBAN_RESIDENTIAL))
                .otherwise(only)
            )

        return bind(F.array_compact(F.array(*stated)), of_classes)

    return bind(clauses(text), label)


# --- land category ------------------------------------------------------------------

# Buildings that come with a plot, after one of the verbs.
WITH_PLOT = ["có", "có sẵn", "sẵn", "tặng", "tặng kèm", "kèm"]
LARGE_BUILDINGS = ["xưởng", "nhà xưởng", "villa", "biệt thự", "căn hộ", "khách sạn", "trọ", "nhà trọ", "dãy trọ", "phòng trọ", "văn phòng"]
SMALL_BUILDINGS = ["nhà", "căn nhà", "nc4"]
# What surrounds the plot has these buildings: "xung quanh có khách sạn".
SURROUNDINGS = ["xung quanh", "quanh", "quanh đây", "khu", "khu vực", "gần đó", "gần đây", "bên cạnh", "kế bên", "đối diện", "hàng xóm", "phía trước", "phía sau", "đầu ngõ", "đầu đường"]
# Public buildings whose names start like that of a house.
NO_HOUSE = ["nhà văn hóa", "nhà văn hoá", "nhà thờ", "nhà trẻ", "nhà hàng", "nhà thuốc", "nhà ga", "nhà máy", "nhà sách", "nhà đầu tư"]


def land_category(text: Column) -> Column:
    """0 for bare land, 1 with a basic house, 2 built up; NULL without any text.

    Only buildings on the plot count, not those of its surroundings.
    """
    with_plot = lambda buildings: [f"(?:{'|'.join(WITH_PLOT)}) (?:{'|'.join(buildings)})"]

    def category(said: Column) -> Column:
        large = states_itself(said, with_plot(LARGE_BUILDINGS), SURROUNDINGS, within=0)
        small = states_itself(said, with_plot(SMALL_BUILDINGS), SURROUNDINGS, within=0, unless=NO_HOUSE)
        return F.when(large, 2).when(small, 1).otherwise(0)

    return F.when(text.rlike(r"\S"), bind(clauses(text, about=LARGE_BUILDINGS + SMALL_BUILDINGS), category)).cast("int")


BUILT_UP_CATEGORY = 2


def land_defaults(category: Column, quality: Column, floor_area_m2: Column) -> dict[str, Column]:
    """Building columns of a land offer from its category.

    Bare land (0) has no storeys; anything else counts one.  Only a plot
    with a basic house (1) keeps a building value: its quality and floor
    area, at the basic-house cost.
    """
    basic = F.coalesce(category == 1, F.lit(False))
    return {
        "floors": F.when(F.coalesce(category == 0, F.lit(False)), F.lit(0)).otherwise(F.lit(1)),
        "remaining_quality": F.when(basic, quality).otherwise(F.lit(0.0)),
        "build_cost_m2": F.when(basic, F.lit(COST_BASIC_HOUSE)).otherwise(F.lit(0)).cast("bigint"),
        "floor_area_m2": F.when(basic, floor_area_m2).otherwise(F.lit(0.0)),
    }


__all__ = [
    "plot_shape",
    "remaining_quality",
    "construction_cost",
    "footprint",
    "floor_area",
    "lane_width",
    "house_land_use",
    "land_use",
    "land_category",
    "land_defaults",
]
