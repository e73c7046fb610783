"""House and land valuation: attribute rules and the whole flow.

Every listing here is made up for the test; expected values are traced by
hand from the rules the jobs implement.
"""

from __future__ import annotations

import datetime
import unicodedata

import pytest
from pyspark.sql import functions as F

from landlens.operators import attributes as attr, building, frontage, valuation
from landlens.plans import valuation as flow
from landlens.schemas import STORED_LISTING

TS = datetime.datetime(2025, 3, 15)


def item(title, value):
    return {"title": title, "value": value, "ext": None}


def spec(key, value):
    return {"key": key, "value": value}


def listing(key, description="sổ đỏ", title="Tin", address="Củ Chi, Hồ Chí Minh",
            main_info=None, other_info=None, parts=None):
    return dict(
        url=f"u{key}", title=title, id=str(key), latitude=10.0, longitude=106.0,
        short_address=address, address_parts=parts or [], main_info=main_info or [],
        description=description, other_info=other_info or [], image_urls=[],
        scraped_at=TS, batch_no=1,
    )


def frame(spark, rows):
    return spark.createDataFrame(rows, STORED_LISTING)


GAZETTEER = {
    "provinces": [("Thành phố Hồ Chí Minh", "79", "ok", 1), ("Tỉnh Bà Rịa - Vũng Tàu", "77", "ok", 2)],
    "districts": [
        ("Quận 3", "79001", "79", "ok", 1), ("Huyện Củ Chi", "79002", "79", "ok", 2),
        ("Quận Tân Bình", "79003", "79", "ok", 3), ("Quận Tân Phú", "79004", "79", "ok", 4),
        ("Thành phố Thủ Đức", "79005", "79", "ok", 5), ("Huyện Long Điền", "77001", "77", "ok", 6),
    ],
    "wards": [
        ("Phường 1", "7900101", "79001", "ok", 1), ("Xã Tân Thông Hội", "7900201", "79002", "ok", 2),
        # Stored decomposed (NFD), as some gazetteer dumps hold it.
        ("Phường Linh Trung".replace("ư", "ư"), "7900501", "79005", "ok", 3),
    ],
}


@pytest.fixture(scope="module")
def gazetteer(spark):
    return (
        spark.createDataFrame(GAZETTEER["provinces"], "name string, code string, status string, ord bigint"),
        spark.createDataFrame(
            GAZETTEER["districts"],
            "name string, code string, province_code string, status string, ord bigint",
        ),
        spark.createDataFrame(
            GAZETTEER["wards"], "name string, code string, district_code string, status string, ord bigint"
        ),
    )


@pytest.fixture(scope="module")
def golden(spark):
    house = listing(
        1, title="Bán nhà mặt phố Lê Lợi", description="Sổ đỏ chính chủ. Liên hệ 0900000000",
        address="Đường Lê Lợi, Phường 1, Quận 3, Hồ Chí Minh", parts=["Bán", "Hồ Chí Minh", "Quận 3"],
        main_info=[item("Mức giá", "10 tỷ"), item("Diện tích", "50 m²"), item("Ngày đăng", "15/03/2025")],
        other_info=[spec("Số tầng", "3 tầng"), spec("Mặt tiền", "5 m"), spec("Đường vào", "8 m")],
    )
    land = listing(
        2, title="Bán đất thổ cư",
        description="Lô đất vuông vức, 5x20, cách đường lớn 100m. Zalo 0900000000",
        address="Hẻm 12, Đường Số 5, Xã Tân Thông Hội, Củ Chi, Hồ Chí Minh",
        parts=["Bán", "Hồ Chí Minh", "Củ Chi"],
        main_info=[item("Mức giá", "20 triệu/m²"), item("Diện tích", "100 m²"),
                   item("Ngày đăng", "16/03/2025")],
        other_info=[spec("Đường vào", "3 m")],
    )
    # An exact repeat and a listing without text: both are removed.
    textless = listing(3, description=None)
    return frame(spark, [house, land, dict(house), textless])


def test_house_valuation_golden_row(spark, gazetteer, golden):
    comps = spark.createDataFrame([], "province string, area_m2 double, width_m double, length_m double, ord bigint")
    rows = {r["url"]: r.asDict() for r in flow.valuations(golden, *gazetteer, comps, mode="house").collect()}
    assert set(rows) == {"u1"}  # u2 lacks a floor area, so its land price is unknown
    h = rows["u1"]
    assert h["land_unit_price"] == pytest.approx(177_502_365.25)
    assert (h["province"], h["district"], h["ward"]) == ("Thành phố Hồ Chí Minh", "Quận 3", "Phường 1")
    assert (h["street"], h["address_detail"]) == ("Đường Lê Lợi", "Mặt phố")
    assert (h["price"], h["estimated_price"]) == (10e9, 9.8e9)
    assert (h["area_m2"], h["width_m"], h["length_m"]) == (50.0, 5.0, 10.0)
    assert (h["floors"], h["floor_area_m2"], h["build_cost_m2"]) == (3, 150.0, 8_221_171)
    assert (h["remaining_quality"], h["shape"], h["land_use"]) == (0.75, "Chữ nhật", "Đất ở")
    assert (h["lane_width_m"], h["road_distance_m"], h["business_advantage"]) == (8.0, 0.0, "Tốt")
    assert (h["status"], h["unit_type"], h["contact"], h["year_built"]) == ("Đang rao bán", "đ/m2", None, None)
    assert h["description"] == "Sổ đỏ chính chủ."
    assert h["posted_date"] == "15/03/2025"


def test_land_valuation_golden_row(spark, gazetteer, golden):
    comps = spark.createDataFrame([], "province string, area_m2 double, width_m double, length_m double, ord bigint")
    out = flow.valuations(golden, *gazetteer, comps, mode="land", complete_only=False)
    rows = {r["url"]: r.asDict() for r in out.collect()}
    land = rows["u2"]
    assert land["land_unit_price"] == pytest.approx(19_600_000)
    assert (land["district"], land["ward"]) == ("Huyện Củ Chi", "Xã Tân Thông Hội")
    assert (land["street"], land["address_detail"]) == ("Đường Số 5", "Hẻm 12")
    assert (land["price"], land["estimated_price"]) == (2e9, 1.96e9)
    assert (land["area_m2"], land["width_m"], land["length_m"]) == (100.0, 5.0, 20.0)
    assert (land["lane_width_m"], land["road_distance_m"]) == (3.0, 100.0)
    assert (land["floors"], land["floor_area_m2"], land["build_cost_m2"]) == (0, 0.0, 0)
    assert (land["remaining_quality"], land["shape"], land["land_use"]) == (0.0, "Chữ nhật", "Đất ở")
    assert land["business_advantage"] == "Trung bình"
    # Without a shape keyword a land row has no shape and is not complete.
    assert rows["u1"]["shape"] is None
    complete = flow.valuations(golden, *gazetteer, comps, mode="land").select("url").collect()
    assert [r["url"] for r in complete] == ["u2"]


def test_export_headers_round_trip(spark, gazetteer, golden, tmp_path):
    comps = spark.createDataFrame([], "province string, area_m2 double, width_m double, length_m double, ord bigint")
    out = flow.export_headers(flow.valuations(golden, *gazetteer, comps, mode="house"))
    path = str(tmp_path / "valuations")
    out.write.parquet(path)
    back = spark.read.parquet(path)
    assert back.columns == [header for _, header, _ in flow.VALUATION_COLUMNS]
    assert back.count() == 1


CASES = [
    # (key, listing fields, column, expected)
    (1, dict(description="đất nở hậu"), "house_shape", "Nở hậu"),
    (2, dict(description="đất chữ l hẹp"), "house_shape", "Chữ L"),
    (3, dict(description="đất không bị thóp hậu"), "house_shape", "Chữ nhật"),
    (3, dict(description="đất không bị thóp hậu"), "land_shape", None),
    (4, dict(description="tặng nhà"), "quality", 0.0),
    (5, dict(description="nhà cũ"), "quality", 0.5),
    (6, dict(description="nhà cũ tiện xây mới"), "quality", 1.0),
    (7, dict(description="full nội thất"), "quality", 0.85),
    (8, dict(description="sổ đỏ"), "quality", 0.75),
    (9, dict(description="nhà cấp 4"), "cost", 4_000_000),
    (10, dict(title="Bán biệt thự", other_info=[spec("Số tầng", "3")]), "cost", 10_510_920),
    (11, dict(title="Bán biệt thự 1 hầm 3 lầu", other_info=[spec("Số tầng", "3")]), "cost", 12_848_184),
    (12, dict(description="kết cấu 1 hầm 3 tầng", other_info=[spec("Số tầng", "3")]), "cost", 9_504_604),
    (13, dict(description="bán biệt thự", other_info=[spec("Số tầng", "3")]), "cost", 8_221_171),
    (14, dict(description="đất cây lâu năm"), "land_use", "Đất trồng cây lâu năm"),
    (15, dict(description="đất lúa và thổ cư"), "land_use", "Mục đích sử dụng khác"),
    (16, dict(description="sổ đỏ", address="Phường 1, Quận 3"), "land_use", "Đất ở đô thị"),
    (17, dict(description="80m2 thổ cư", main_info=[item("Diện tích", "100 m²")]), "footprint", 100.0),
    (18, dict(description="đất trồng, đất vườn", main_info=[item("Diện tích", "100 m²")]), "footprint", None),
    (19, dict(description="diện tích sàn 180m2"), "floor_area", 180.0),
    (20, dict(description="diện tích sàn 1.200m2"), "floor_area", 1200.0),
    (21, dict(description="đất có nhà cấp 4"), "category", 1),
    (22, dict(description="đất có xưởng"), "category", 2),
    (23, dict(description="đất có villa"), "category", 2),
    (24, dict(description="đất có nhà vườn"), "category", 1),
    (25, dict(description="đất có nhàng"), "category", 0),
    (26, dict(description="sổ đỏ"), "category", 0),
    (27, dict(other_info=[spec("Đường vào", "4,5 m")]), "lane", 4.5),
    (28, dict(other_info=[spec("Đường vào", "20 m")]), "lane", None),
    (29, dict(description="hẻm xe hơi"), "lane", 5.0),
    (30, dict(description="cách hẻm xe hơi"), "lane", None),
    (31, dict(other_info=[spec("Đường vào", "1,2 km")]), "road", 1200.0),
    (32, dict(description="cách đường lớn 100m"), "road", 100.0),
    (33, dict(description="ngõ nông"), "road", 20.0),
    (34, dict(description="50m ra đường Cầu Giấy"), "road", 50.0),
    (35, dict(address="12/3 Lê Lợi"), "frontage", "Mặt ngõ"),
    (36, dict(description="nhà hxh"), "frontage", "Mặt ngõ"),
    (37, dict(description="sổ đỏ"), "frontage", None),
    (38, dict(description="Nhà mặt phố Hai Bà Trưng, kinh doanh tốt"), "frontage", "Mặt phố"),
    (39, dict(description="nhà gần mặt phố Hai Bà Trưng"), "frontage", None),
    (40, dict(address="Phường Linh Trung, Thành phố Thủ Đức"), "street", None),
    (41, dict(address="Đường Lê Lợi, Phường 1"), "street", "Đường Lê Lợi"),
    (42, dict(address="Số 12, Đường Lê Lợi, Phường 1, Quận 3"), "detail", "Số 12"),
    (43, dict(address="12 Nguyễn Trãi, Phường 1, Quận 3, Hồ Chí Minh"), "detail", "12 Nguyễn Trãi"),
    (44, dict(description="nhà ngõ rộng", address=None), "frontage", None),
    (45, dict(description="Nhà mặt phố Huế. " * 6), "frontage", "Mặt phố"),
    (46, dict(description="mặt phố Lê Lợi, có hẻm xe hơi"), "frontage", "Drop"),
    (47, dict(description="đường lớn cách " + "-" * 10_000), "road", None),
    (48, dict(description="ngay cửa ngõ phía tây"), "frontage", None),
    (49, dict(address=r"Đường \E Lê [, Quận 3", description=r"mặt phố \E Lê ["), "street", r"Đường \E Lê ["),
    (50, dict(description="đất 50m2, tổng sàn: 180,5 m²"), "floor_area", 180.5),
    (51, dict(description="cách hầm chui 200m", other_info=[spec("Số tầng", "3")]), "cost", 8_221_171),
    (52, dict(title="Bán nhà phố Hàng Bông giá tốt"), "street", "Phố Hàng Bông"),
    (53, dict(address="Đường 3/2, Quận 3", description="sổ đỏ"), "frontage", None),
    (54, dict(description="cách đường rộng 12m"), "road", None),
    (55, dict(description="cách chợ 300m, ra đường chính 80m"), "road", 80.0),
    (56, dict(description="nhà trệt, sổ đỏ"), "cost", 4_000_000),
    (57, dict(description="nhà trệt 2 lầu", other_info=[spec("Số tầng", "3")]), "cost", 8_221_171),
    (58, dict(description="gần đất rừng"), "land_use", "Đất ở"),
    (59, dict(description="có sẵn nhà xưởng 500m2"), "category", 2),
    (100, dict(description="đất đẹp, xung quanh có khách sạn"), "category", 0),
    (101, dict(description="gần khu có văn phòng"), "category", 0),
    (102, dict(description="khu vực có nhà văn hóa"), "category", 0),
    (103, dict(description="đối diện có nhà trọ"), "category", 0),
    (104, dict(description="hàng xóm có xưởng"), "category", 0),
    (105, dict(description="đất phù hợp xây khách sạn"), "category", 0),
    (106, dict(description="gần đây có biệt thự"), "category", 0),
    (107, dict(description="đất có nhà gần chợ"), "category", 1),
    (108, dict(description="có sẵn căn nhà, xung quanh có khách sạn"), "category", 1),
    (109, dict(description="khu đất có nhà cấp 4"), "category", 1),
    (110, dict(description="đất có sẵn dãy trọ gần trường"), "category", 2),
    (111, dict(description="tặng kèm nhà xưởng"), "category", 2),
    (112, dict(description="Nhà mặt phố Lê Lợi gần chợ"), "frontage", "Mặt phố"),
    (113, dict(description="mặt tiền đường Hai Bà Trưng, cách chợ 50m"), "frontage", "Mặt phố"),
    (114, dict(description="bán nhà mặt đường sát trường học"), "frontage", "Mặt phố"),
    (115, dict(description="nhà mặt phố Huế cạnh công viên"), "frontage", "Mặt phố"),
    (116, dict(description="mặt phố chỉ 5 phút tới hồ"), "frontage", "Mặt phố"),
    (117, dict(description="nhà gần mặt phố Huế"), "frontage", None),
    (118, dict(description="cách 50m ra mặt đường"), "frontage", None),
    (119, dict(description="sát ngay mặt phố"), "frontage", None),
    (120, dict(description="mặt phố cách 50m"), "frontage", None),
    (121, dict(description="quy hoạch thành mặt phố"), "frontage", None),
    (122, dict(description="vài bước tới mặt tiền đường"), "frontage", None),
    (123, dict(description="nhà trong ngõ gần phố"), "frontage", "Mặt ngõ"),
    (124, dict(description="hẻm xe hơi sát chợ"), "frontage", "Mặt ngõ"),
    (125, dict(description="nhà trong hẻm ra mặt phố 20m"), "frontage", "Mặt ngõ"),
    (126, dict(description="Nhà mặt phố Lê Lợi gần chợ"), "road", 0.0),
    (127, dict(description="đất lúa gần đường"), "land_use", "Đất trồng cây hàng năm"),
    (128, dict(description="đất trồng lúa giáp sông"), "land_use", "Đất trồng cây hàng năm"),
    (129, dict(description="bán đất lúa ngay quốc lộ"), "land_use", "Đất trồng cây hàng năm"),
    (130, dict(description="đất vườn sát hồ"), "land_use", "Đất vườn"),
    (131, dict(description="đất vườn gần đất ở"), "land_use", "Đất vườn"),
    (132, dict(description="gần đất lúa"), "land_use", "Đất ở"),
    (133, dict(description="giáp đất vườn"), "land_use", "Đất ở"),
    (134, dict(description="phù hợp chuyển đổi đất vườn"), "land_use", "Đất ở"),
    (135, dict(description="đất rừng đối diện suối"), "land_use", "Đất rừng"),
    (136, dict(description="đất rừng ra đường lớn"), "land_use", "Đất rừng"),
    (137, dict(description="diện tích sàn 65,125m2"), "floor_area", 65.125),
    (138, dict(description="diện tích sàn 65,5 m2"), "floor_area", 65.5),
    (139, dict(description="dtsd 65.5m2"), "floor_area", 65.5),
    (140, dict(description="diện tích sử dụng 1.234,5m2"), "floor_area", 1234.5),
    (141, dict(description="diện tích sàn 1.200m2"), "floor_area", 1200.0),
    (142, dict(description="1200m2 sàn"), "floor_area", 1200.0),
    (143, dict(description="1.200 m² sàn xây dựng"), "floor_area", 1200.0),
    (144, dict(description="tổng sàn 180m2"), "floor_area", 180.0),
    (145, dict(description="180,0m2 sàn"), "floor_area", 180.0),
    (146, dict(description="dt sử dụng: 180 m2"), "floor_area", 180.0),
    (147, dict(description="đất vuông, nở hậu"), "house_shape", "Nở hậu"),
    (148, dict(description="không quy hoạch, nở hậu"), "house_shape", "Nở hậu"),
    (149, dict(description="không nở hậu"), "house_shape", "Chữ nhật"),
    (150, dict(description="đất không bị tóp hậu"), "house_shape", "Chữ nhật"),
    (151, dict(description="chẳng méo"), "house_shape", "Chữ nhật"),
    (152, dict(description="nhà mới xây 4 tầng"), "quality", 1.0),
    (153, dict(description="vừa hoàn thiện, không phải nhà cũ"), "quality", 1.0),
    (154, dict(description="không cần cải tạo"), "quality", 0.75),
    (155, dict(description="không phải nhà cũ"), "quality", 0.75),
    (156, dict(description="nhà tạm, bán đất"), "quality", 0.0),
    (157, dict(description="nhà đẹp, ở ngay"), "quality", 0.85),
    (158, dict(description="đất trồng và đất vườn", main_info=[item("Diện tích", "100 m²")]), "footprint", None),
    (159, dict(description="đất vườn rộng", main_info=[item("Diện tích", "100 m²")]), "footprint", 100.0),
    (160, dict(description="đất trồng, đất vườn, full thổ cư", main_info=[item("Diện tích", "100 m²")]), "footprint", 100.0),
    (161, dict(description="đất trồng, đất vườn, toàn bộ thổ cư", main_info=[item("Diện tích", "100 m²")]), "footprint", 100.0),
    (162, dict(description="đất trồng, đất vườn, không full thổ cư", main_info=[item("Diện tích", "100 m²")]), "footprint", None),
    (163, dict(description="hẻm xe hơi gần chợ"), "lane", 5.0),
    (164, dict(description="ngõ ô tô, cách ngõ xe tải 50m"), "lane", 5.0),
    (165, dict(description="gần hẻm xe tải"), "lane", None),
    (166, dict(description="cách 50m ra ngõ ô tô"), "lane", None),
    (167, dict(description="ra hẻm ô tô"), "lane", None),
    (168, dict(description="hẻm xe tải vào tận nơi"), "lane", 7.5),
    (169, dict(description="nhà ngõ ba gác, sát chợ"), "lane", 3.0),
    (60, dict(address="Đường Nguyễn Thị Minh Khai Phường 6, Quận 3"), "street", "Đường Nguyễn Thị Minh Khai"),
]


@pytest.fixture(scope="module")
def attribute_rows(spark):
    df = frame(spark, [listing(k, **fields) for k, fields, _, _ in CASES])
    front = frontage.frontage(df)
    text = attr.title_then_cut_description(df)
    desc = building.cut_description_lower(df)
    out = df.select(
        "url",
        building.plot_shape(attr.cut_lower_text(df)).alias("house_shape"),
        building.plot_shape(text, default=None).alias("land_shape"),
        building.remaining_quality(attr.cut_lower_text(df)).alias("quality"),
        building.construction_cost(df, attr.floors(df)).alias("cost"),
        building.land_use(building.cut_lower_dot_text(df), df["short_address"]).alias("land_use"),
        building.footprint(desc, attr.area_m2(df)).alias("footprint"),
        building.floor_area(desc, building.footprint(desc, attr.area_m2(df)), attr.floors(df)).alias("floor_area"),
        building.land_category(building.cut_lower_dot_text(df)).alias("category"),
        building.lane_width(df, building.cut_lower_dot_text(df)).alias("lane"),
        frontage.road_distance(df, attr.cut_lower_text(df), front).alias("road"),
        front.alias("frontage"),
        frontage.street(df).alias("street"),
        frontage.address_detail(df, front).alias("detail"),
    )
    return {r["url"]: r.asDict() for r in out.collect()}


@pytest.mark.parametrize("key,fields,column,expected", CASES)
def test_attribute_case(attribute_rows, key, fields, column, expected):
    got = attribute_rows[f"u{key}"][column]
    if isinstance(expected, float):
        assert got == pytest.approx(expected)
    else:
        assert got == expected


def test_location_tier_and_advantage(spark):
    rows = [(0.0, None, "Quận 3"), (10.0, 3.5, "Quận 3"), (10.0, 2.0, "Huyện Củ Chi"),
            (10.0, 1.99, "Quận 3"), (10.0, None, "Quận 3"), (0.0, None, "Huyện Củ Chi"),
            (None, 3.0, "Quận 3"), (0.0, 1.0, None)]
    df = spark.createDataFrame(rows, "dist double, lane double, district string")
    tier = valuation.location_tier(F.col("dist"), F.col("lane"))
    got = df.select(tier.alias("t"), valuation.business_advantage(tier, F.col("district")).alias("a")).collect()
    assert [(r["t"], r["a"]) for r in got] == [
        ("VT1", "Tốt"), ("VT2", "Tốt"), ("VT3", "Trung bình"), ("VT4", "Kém"), (None, "Kém"),
        ("VT1", "Khá"), (None, "Kém"), ("VT1", "Kém"),
    ]


def test_land_unit_price_guards(spark):
    rows = [(1000.0, 10.0, 10, 1.0, 100.0), (1000.0, 10.0, 10, 1.0, 10.0), (1000.0, 0.0, 1, 1.0, 1.0),
            (1000.0, 10.0, 1, None, 1.0), (1000.0, 10.0, 1, 1.0, -1.0)]
    df = spark.createDataFrame(rows, "est double, area double, cost bigint, q double, floor double")
    got = df.select(
        valuation.land_unit_price(F.col("est"), F.col("area"), F.col("cost"), F.col("q"), F.col("floor")).alias("p")
    ).collect()
    # The building is worth the whole price in the first row.
    assert [r["p"] for r in got] == [None, 90.0, None, None, None]


def test_attributes_do_not_depend_on_partitioning(spark, sf001):
    listings = spark.read.parquet(f"{sf001}/listings_raw.parquet")
    one = flow.listing_attributes(listings.coalesce(1), "land")
    many = flow.listing_attributes(listings.repartition(7, "url"), "land")
    cols = [c for c in one.columns if c != "image_urls"]
    assert one.count() == many.count()
    assert one.select(cols).exceptAll(many.select(cols)).count() == 0


@pytest.mark.parametrize("mode", ["house", "land"])
def test_valuation_plan_has_no_pairs_or_row_python(spark, sf001, mode):
    from landlens.plans import valuation_jobs

    job = valuation_jobs.clean_houses if mode == "house" else valuation_jobs.clean_land
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, operator


@pytest.mark.parametrize("mode", ["house", "land"])
def test_rule_projection_runs_without_python(spark, sf001, mode):
    listings = spark.read.parquet(f"{sf001}/listings_raw.parquet")
    plan = flow.listing_attributes(listings, mode)._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython", "MapInPandas"):
        assert operator not in plan, operator


@pytest.mark.parametrize("mode, kept", [("house", {"u1", "u2"}), ("land", {"u2"})])
def test_offers_that_stay_incomplete_are_left_out_before_the_lookups(spark, gazetteer, golden, monkeypatch, mode, kept):
    stored = []
    monkeypatch.setattr(flow, "materialized", lambda df: stored.append(df) or df)
    no_price = frame(spark, [listing(4, main_info=[item("Diện tích", "50 m²"), item("Ngày đăng", "15/03/2025")])])
    comps = spark.createDataFrame([], "province string, area_m2 double, width_m double, length_m double, ord bigint")
    for complete_only in (True, False):
        flow.valuations(golden.unionByName(no_price), *gazetteer, comps, mode=mode, complete_only=complete_only)
    urls = [{row.url for row in df.select("url").collect()} for df in stored]
    assert urls == [kept, {"u1", "u2", "u4"}]


def test_clauses_have_single_blanks_whatever_parts_them(spark):
    from landlens.functions.text import clauses

    made_up = "Nhà  đẹp ,  . gần:\u2003chợ;\u00a0\u3000giá 1,5 tỷ...  \"Hẻm\"\u1680xe hơi –  sổ\tđỏ"
    said = spark.createDataFrame([(made_up,)], "t string").select(clauses(F.col("t"))).first()[0]
    assert said.split("\n") == [" nhà đẹp ", " ", " gần chợ ", " giá 1.5 tỷ ", " hẻm xe hơi ", " sổ đỏ "]


def test_a_text_is_cut_into_clauses_only_if_it_may_hold_a_term(spark):
    from landlens.functions.text import clauses

    made_up = ["Đất VƯỜN, gần chợ. Giá 1,5 tỷ", "Đất nền, gần chợ", "", None]
    df = spark.createDataFrame([(text,) for text in made_up], "t string")
    rows = df.select(clauses(F.col("t"), about=["đất vườn"]).alias("c"), clauses(F.col("t")).alias("all")).collect()
    assert [row.c for row in rows] == [" đất vườn \n gần chợ \n giá 1.5 tỷ ", "", "", ""]
    assert rows[0].all == rows[0].c and rows[1]["all"] == " đất nền \n gần chợ "
