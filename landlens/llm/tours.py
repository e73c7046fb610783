"""Prefix sums along linked lists that lie spread over a table.

Each task first follows the links inside its own range of the list's ids, which
leaves one link for every run of neighbours.  What is left is ranked in one task
if it is short; otherwise elements that don't follow each other are taken out,
about a quarter each time, the rest is ranked the same way, and they return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landlens.llm.files import stored
from landlens.operators.joins import checked_broadcast
from landlens.session import ship_package

#: Elements that one task ranks at a time.
TASK_ELEMENTS = 500_000

#: The link of a list's last element.
END = -1


def sums_before(links: DataFrame, values: list[str], task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """For each element of a list the sums of ``values`` over all elements before it.

    ``links`` has ``id``, ``next`` (the id that follows, or END) and the long columns
    ``values``, which may be null for 0; ids are unique and not negative.  Gives
    ``id`` and the sums under the names of ``values``.  An empty table gives no rows.
    """
    ship_package(links.sparkSession)
    links = stored(links.select("id", "next", *(F.coalesce(v, F.lit(0)).cast("long").alias(v) for v in values)), "list")
    return _ranked(links, values, task_elements, 0)


def _ranked(links: DataFrame, values: list[str], task_elements: int, nth: int) -> DataFrame:
    tasks = -(-links.count() // task_elements)
    if tasks <= 1:
        return _runs(links.coalesce(1), values).select("id", *values)
    runs = stored(_runs(links.repartitionByRange(tasks, "id"), values), "runs")
    totals = [(F.col(v) + F.col(f"own_{v}")).alias(v) for v in values]
    heads = stored(runs.filter("last").select(F.col("head").alias("id"), "next", *totals), "run-links")
    if heads.count() > task_elements:
        before = _without_some(heads, values, task_elements, nth)
    else:
        before = _ranked(heads, values, task_elements, nth)
    before = stored(before.select(F.col("id").alias("head"), *(F.col(v).alias(f"head_{v}") for v in values)), "run-sums")
    return runs.join(checked_broadcast(before), "head").select("id", *((F.col(v) + F.col(f"head_{v}")).alias(v) for v in values))


def _without_some(links: DataFrame, values: list[str], task_elements: int, nth: int) -> DataFrame:
    """Rank a list without the elements that draw tails after one that draws heads, then add these."""
    tails = F.pmod(F.xxhash64("id", F.lit(nth)), F.lit(2)) == 1
    follower = links.filter(tails).select(
        F.col("id").alias("next"), F.col("next").alias("after"), *(F.col(v).alias(f"own_{v}") for v in values)
    )
    joined = stored(links.filter(~tails).join(follower, "next", "left"), "spliced")
    gone = joined.filter("after is not null")
    totals = [(F.col(v) + F.coalesce(f"own_{v}", F.lit(0))).alias(v) for v in values]
    kept = joined.select("id", F.coalesce("after", "next").alias("next"), *totals).unionByName(
        links.filter(tails).join(gone.select(F.col("next").alias("id")), "id", "left_anti")
    )
    before = stored(_ranked(stored(kept, "list"), values, task_elements, nth + 1), "list-sums")
    back = gone.select("id", "next", *(F.col(v).alias(f"step_{v}") for v in values)).join(before, "id")
    return before.unionByName(back.select(F.col("next").alias("id"), *((F.col(v) + F.col(f"step_{v}")).alias(v) for v in values)))


def _runs(links: DataFrame, values: list[str]) -> DataFrame:
    """Follow the links within each partition.

    Gives for each element the ``head`` of its run, the sums since then, its own
    values, and whether it is the ``last`` of the run, whose ``next`` lies elsewhere.
    """
    sums, own = ", ".join(f"{v} long" for v in values), ", ".join(f"own_{v} long" for v in values)
    schema = f"id long, next long, head long, last boolean, {sums}, {own}"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        ids, after, *weights = (table.column(n).to_numpy() for n in ("id", "next", *values))
        order = np.argsort(ids)
        ids, after, weight = ids[order], after[order], np.stack(weights, axis=1)[order]
        place = np.minimum(np.searchsorted(ids, after), len(ids) - 1)
        here = ids[place] == after
        up = np.arange(len(ids))
        up[place[here]] = np.flatnonzero(here)
        before = np.where((up != np.arange(len(ids)))[:, None], weight[up], 0)
        # Each step doubles the stretch that a sum spans; heads point at themselves and add nothing.
        while (up[up] != up).any():
            before += before[up]
            up = up[up]
        yield from pa.table(
            [ids, after, ids[up], ~here, *before.T, *weight.T],
            names=["id", "next", "head", "last", *values, *(f"own_{v}" for v in values)],
        ).to_batches(max_chunksize=100_000)

    return links.select("id", "next", *values).mapInArrow(follow, schema)
