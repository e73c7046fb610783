"""A regression that predicts a listing's total asking price from its other facts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers known of a listing, used by their logarithm; unknown ones have a word of their own.
AMOUNTS = ["area_m2", "width_m", "floors", "facade_count"]

#: Names known of a listing.
NAMES = ["province", "district", "land_use"]

#: Slots into which names are hashed, so that no list of them is gathered.
SLOTS = 2048

#: Predictions lie between these prices in VND, whatever a listing states.
LEAST_PRICE, LARGEST_PRICE = 1e6, 1e15


def _with_features(listings: DataFrame) -> DataFrame:
    amounts = {f"log_{n}": F.coalesce(F.when(F.col(n) > 0, F.log(n)), F.lit(0.0)) for n in AMOUNTS}
    unknown = {f"no_{n}": F.coalesce((F.col(n) <= 0), F.lit(True)).cast("string") for n in AMOUNTS}
    names = {f"name_{n}": F.coalesce(F.col(n).cast("string"), F.lit("")) for n in NAMES}
    return listings.withColumns(amounts | unknown | names)


def train(listings: DataFrame) -> PipelineModel:
    """Fit the logarithm of the price by a linear model with a loss that outliers hardly move.

    ``listings`` has ``price``, above 0, and the columns of AMOUNTS and NAMES, which may be NULL.
    """
    inputs = [f"log_{n}" for n in AMOUNTS] + [f"no_{n}" for n in AMOUNTS] + [f"name_{n}" for n in NAMES]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=SLOTS)
    regression = LinearRegression(labelCol="log_price", predictionCol="log_predicted", loss="huber", regParam=0.01, maxIter=50)
    rows = _with_features(listings).withColumn("log_price", F.log("price"))
    return Pipeline(stages=[hasher, regression]).fit(rows.select("log_price", *inputs))


def predict(model: PipelineModel, listings: DataFrame) -> DataFrame:
    """Add ``predicted_price`` in VND, never NULL and above 0, to listings with the columns that ``train`` uses."""
    scored = model.transform(_with_features(listings))
    price = F.greatest(F.least(F.exp("log_predicted"), F.lit(LARGEST_PRICE)), F.lit(LEAST_PRICE))
    return scored.select(*listings.columns, price.alias("predicted_price"))
