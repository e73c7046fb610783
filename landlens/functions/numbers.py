"""Number parsing and rounding as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal numeral: digits with at most one point.
_DECIMAL = r"^(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"


def round2(col: Column) -> Column:
    """Round half up to 2 decimals."""
    return F.round(col, 2)


def parse_decimal(text: Column) -> Column:
    """A numeral of digits and at most one '.', as a double; NULL otherwise."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def local_number(col: Column) -> Column:
    """The local-format number in a text.

    Takes the first run of digits, dots and commas, removes the dots
    (thousands separators), reads the comma as the decimal mark and rounds
    to 2 places.  "1.234,5 m²" gives 1234.5 and "4.5 m²" gives 45.  NULL
    when there is no run or it is not a number ("1,2,3").
    """
    run = F.regexp_extract(col, r"([0-9.,]+)", 1)
    numeral = F.translate(F.regexp_replace(run, r"\.", ""), ",", ".")
    return round2(parse_decimal(numeral))


def prose_number(col: Column) -> Column:
    """A number as written in prose, where either '.' or ',' is the decimal mark."""
    return parse_decimal(F.translate(col, ",", "."))


def first_int(col: Column) -> Column:
    """The first run of digits as an int; NULL when there is none."""
    digits = F.regexp_extract(col, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
