"""Jobs over the market as a whole: appraisal by comparison, price history, trends and the price model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landlens.operators import address, attributes as attr, districts, history, price_model, reposts, search, streets, texts, trends
from landlens.operators.comparison import appraise
from landlens.operators.current import current_listings, has_coordinates
from landlens.operators.joins import materialized
from landlens.session import fresh_dir
from landlens.sources.tables import load

#: Listings seen from this day on test the price model; earlier ones train it.
TEST_FROM = "2026-03-01"

#: What visitors of a listing site look for.
SEARCHES = ["nhà mặt phố", "đất vườn có nhà cấp 4", "biệt thự 1 hầm", "hẻm xe hơi gần chợ", "ngõ ba gác"]

#: Load batches that the price history takes in one merge, in days.
MERGE_DAYS = 180


def _listings_by_area(spark: SparkSession, tables_dir: str, **facts) -> DataFrame:
    """Each listing's latest state, with its official province and district."""
    listings = texts.with_texts(load(spark, tables_dir, "listings_raw"))
    raw = {"province_raw": address.province_raw(listings), "district_raw": address.district_raw(listings)}
    current = materialized(current_listings(listings, **raw, **{n: make(listings) for n, make in facts.items()}), "current")
    provinces, districts = load(spark, tables_dir, "provinces"), load(spark, tables_dir, "districts")
    return address.standardize_district(address.standardize_province(current, provinces), provinces, districts)


def appraise_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appraise every listing by the five nearest listings of similar size."""
    return appraise(current_listings(load(spark, tables_dir, "listings_raw")))


def listing_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the stored load batches into a new price history, half a year of batches at a time, and read it."""
    listings = load(spark, tables_dir, "listings_raw")
    path = fresh_dir(spark, "price-history")
    group = F.floor(F.col("batch_no") / MERGE_DAYS)
    for row in listings.select(group.alias("nth")).distinct().orderBy("nth").collect():  # one row per half-year
        history.add_to_history(spark, path, listings.filter(group == row.nth))
    return history.price_history(spark, path)


def market_price_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median price per m² of the country, its provinces and districts."""
    return trends.price_trends(_listings_by_area(spark, tables_dir, posted_date=attr.posted_date))


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the price model on earlier listings, store it, and predict the prices of later ones."""
    listings = _listings_by_area(
        spark, tables_dir, width_m=attr.width_m, floors=attr.floors, facade_count=attr.facade_count, land_use=attr.house_land_use
    )
    listings = materialized(listings.filter("price > 0 and area_m2 > 0"), "priced")
    later = F.col("scraped_at") >= F.lit(TEST_FROM).cast("timestamp_ntz")
    path = fresh_dir(spark, "price-model")
    price_model.train(listings.filter(~later)).write().save(path)
    return price_model.predict(PipelineModel.load(path), listings.filter(later)).select("id", "price", "predicted_price")


def group_reposts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join listings of one property to groups."""
    return reposts.group_reposts(materialized(current_listings(load(spark, tables_dir, "listings_raw")), "current"))


def misplaced_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the districts' coordinates in two batches, earlier and later listings, and judge all by them."""
    listings = _listings_by_area(spark, tables_dir).filter(has_coordinates(F.col("latitude"), F.col("longitude")))
    listings = listings.filter("province is not null and district is not null")
    listings = materialized(listings.select("id", "province", "district", "latitude", "longitude", "scraped_at"), "located")
    path = fresh_dir(spark, "district-summaries")
    later = F.col("scraped_at") >= F.lit(TEST_FROM).cast("timestamp_ntz")
    for batch in (listings.filter(~later), listings.filter(later)):
        districts.add_to_summaries(spark, path, batch)
    return districts.find_misplaced(spark, path, listings).select(
        "id", "province", "district", "latitude", "longitude", "lat_q1", "lat_q3", "lon_q1", "lon_q3", "misplaced"
    )


def standardize_street(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's street in the spelling that is common in its district."""
    listings = load(spark, tables_dir, "listings_raw")
    raw = listings.select(
        "url", "id", "short_address", address.province_raw(listings).alias("province_raw"), address.district_raw(listings).alias("district_raw")
    )
    provinces = load(spark, tables_dir, "provinces")
    placed = address.standardize_district(address.standardize_province(raw, provinces), provinces, load(spark, tables_dir, "districts"))
    return streets.standardize_street(placed).select("url", "id", "street_raw", "street")


def search_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the earlier listings, extend the index by the later ones, and rank listings for common searches."""
    listings = load(spark, tables_dir, "listings_raw")
    path = fresh_dir(spark, "search-index")
    later = F.col("scraped_at") >= F.lit(TEST_FROM).cast("timestamp_ntz")
    for batch in (listings.filter(~later), listings.filter(later)):
        search.add_to_index(spark, path, batch)
    return search.search(spark, path, SEARCHES)
