"""Tables that are replaced part by part, each state whole or not there at all.

A table is a folder of named parts and numbered manifests.  A manifest lists the
folder of every part; readers take the latest one.  A writer first stores new
folders for the parts that change and then creates the next manifest, which
fails if another writer was faster.  A run that stops midway leaves folders that
no manifest lists, so readers see the state before it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: A manifest ends with this line; one without it was never finished.
_END = "end"


class ChangedMeanwhile(RuntimeError):
    """Another writer has committed since the table was read."""


def _open(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


class Snapshots:
    """One such table, as seen when the object was made."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path.rstrip("/")
        self._number, self.parts = 0, {}
        files, folder = _open(spark, f"{self.path}/manifests")
        names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        for name in sorted((n for n in names if n.isdigit()), reverse=True):
            self._number = max(self._number, int(name))
            stream = files.open(_open(spark, f"{self.path}/manifests/{name}")[1])
            lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").splitlines()
            stream.close()
            if lines[-1:] == [_END]:
                self.parts: dict[str, str] = json.loads(lines[0])
                break

    def read(self, schema: T.StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The rows of the table, or of the parts named."""
        folders = [f for name, f in self.parts.items() if parts is None or name in parts]
        if not folders:
            return self._spark.createDataFrame([], schema)
        return self._spark.read.schema(schema).parquet(*(f"{self.path}/{folder}" for folder in sorted(set(folders))))

    def new_folder(self) -> str:
        """The name of an unused folder inside the table, for parts to come."""
        return f"data/{uuid.uuid4().hex}"

    def commit(self, changed: dict[str, str]) -> Snapshots:
        """Put the folders of ``changed`` parts in place of the old ones, all at once."""
        parts = self.parts | changed
        files, manifest = _open(self._spark, f"{self.path}/manifests/{self._number + 1:012d}")
        if files.exists(manifest):
            raise ChangedMeanwhile(self.path)
        # Without permission to overwrite, only one of several writers can create the file.
        stream = files.create(manifest, False)
        stream.write(bytearray(f"{json.dumps(parts, sort_keys=True)}\n{_END}\n".encode()))
        stream.close()
        return Snapshots(self._spark, self.path)
