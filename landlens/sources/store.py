"""An append-only listings store with exactly-once, resumable batches.

A batch is written in numbered chunks.  A chunk belongs to the store once a
manifest lists it, so it appears whole or not at all.  A rerun of the same batch
(the same ``batch_key``) skips chunks already committed, so a run stopped at any
point, even mid-write, can be started again any number of times and the store
ends with every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landlens.sources.snapshots import ChangedMeanwhile, Snapshots


def _name(batch_key: str, chunk: int) -> str:
    return f"{batch_key}-chunk{chunk:09d}"


def is_committed(spark: SparkSession, store: str, batch_key: str, chunk: int) -> bool:
    return _name(batch_key, chunk) in Snapshots(spark, store).parts


def commit_chunk(rows: DataFrame, store: str, batch_key: str, chunk: int) -> bool:
    """Write one chunk exactly once; returns False if it was already there."""
    table, name = Snapshots(rows.sparkSession, store), _name(batch_key, chunk)
    if name in table.parts:
        return False
    folder = table.new_folder()
    rows.write.parquet(f"{table.path}/{folder}")
    while True:
        try:
            table.commit({name: folder})
            return True
        except ChangedMeanwhile:
            table = Snapshots(rows.sparkSession, store)
            if name in table.parts:
                return False  # another attempt committed the chunk first


def read_store(spark: SparkSession, store: str, schema, batch_key: str | None = None,
               except_batch: str | None = None) -> DataFrame:
    """All committed rows of the store (or of one batch, or of all but one)."""
    table = Snapshots(spark, store)
    batch_of = {name: name.rpartition("-chunk")[0] for name in table.parts}
    return table.read(
        schema,
        [name for name, batch in batch_of.items() if batch != except_batch and batch_key in (None, batch)],
    )
