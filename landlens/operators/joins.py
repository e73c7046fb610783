"""Join helpers: broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension we ship to every executor.  A row of the lookup tables
# here is well under 1 kB, so this bounds a broadcast to a few tens of MB.
MAX_BROADCAST_ROWS = 50_000


def fits_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``small`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return small.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if its row count is proven small.

    Otherwise the plain frame is returned and the join shuffles both sides
    on the key (AQE then splits skewed partitions).
    """
    return F.broadcast(small) if fits_broadcast(small, max_rows) else small


def materialized(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` computed once and stored as Parquet in the shared folder.

    Used for a derived table that is read more than once (size-checked and
    joined, or looked up by several later steps), so the work behind it
    runs once and its lineage is cut: a lost executor re-reads the stored
    copy instead of recomputing the scan.  Writing a table computes the
    plan a single time (an unpersisted reliable checkpoint would compute it
    twice), and the stored columns are pruned and filtered at read time.
    """
    from landlens.session import fresh_dir

    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
