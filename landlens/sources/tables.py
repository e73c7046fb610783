"""Loading the stored tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Parquet is
splittable and columnar, so the scans below read only the columns a job
selects and push its filters into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream(spark: SparkSession, tables_dir: str, name: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with the stored table's schema.

    New Parquet files appearing in the table's folder arrive as new rows.
    A table stored as a single file is streamed from its folder, filtered
    to that file name.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder or ".")


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
