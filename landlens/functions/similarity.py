"""String similarity as a JVM-side column expression.

The similarity of two strings is ``200 × LCS(a, b) / (len(a) + len(b))``,
where LCS is the length of their longest common subsequence (the
insertion/deletion ratio, 100 for two equal strings).  It is sensitive to
case and accents.  The dynamic programme runs in Spark's higher-order
functions: one row of the DP table per character of ``a``.  It is meant for
short names (tens of characters), applied to distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two strings."""
    la, lb = F.length(a), F.length(b)

    def next_row(prev: Column, i: Column) -> Column:
        ch = F.substring(a, i, 1)

        def step(cur: Column, j: Column) -> Column:
            match = F.element_at(prev, j) + 1
            skip = F.greatest(F.element_at(prev, j + 1), F.element_at(cur, j))
            return F.concat(cur, F.array(F.when(ch == F.substring(b, j, 1), match).otherwise(skip)))

        return F.aggregate(F.sequence(F.lit(1), lb), F.array(F.lit(0)), step)

    table = F.aggregate(
        F.sequence(F.lit(1), la),
        F.array_repeat(F.lit(0), lb + 1),
        next_row,
        lambda row: F.element_at(row, lb + 1),
    )
    return F.when((la == 0) | (lb == 0), F.lit(0)).otherwise(table)


def similarity(a: Column, b: Column) -> Column:
    """200 × LCS / (len(a) + len(b)); 100 for two empty strings."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(100.0)).otherwise(lcs_length(a, b) * 200.0 / total)
