"""The administrative gazetteer: provinces, districts and wards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_gazetteer(provinces: DataFrame, districts: DataFrame, wards: DataFrame) -> DataFrame:
    """One administrative dimension of all three levels.

    Codes stay text (with their leading zeros) and names keep their Unicode
    form and white space.  ``parent_code`` links a district to its province
    and a ward to its district; orphans are kept.
    """
    def level(df: DataFrame, name: str, parent: str | None) -> DataFrame:
        parent_col = F.col(parent) if parent else F.lit(None).cast("string")
        return df.select(
            F.lit(name).alias("level"),
            F.col("name").cast("string"),
            F.col("code").cast("string"),
            parent_col.cast("string").alias("parent_code"),
            F.col("status").cast("string"),
            F.col("ord").cast("bigint"),
        )

    return (
        level(provinces, "province", None)
        .unionByName(level(districts, "district", "province_code"))
        .unionByName(level(wards, "ward", "district_code"))
    )
