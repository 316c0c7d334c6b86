"""Parsing of hand-typed monitoring-sheet cells.

A cell is text: a number, ``NR`` for "no rain", blank, a number with a
quality flag appended, or junk. Parsing stays a JVM-side expression so it
runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell statuses, in the order a data-quality report lists them.
OK, NO_RAIN, FLAGGED, INVALID, MISSING = "ok", "no_rain", "flagged", "invalid", "missing"

# An optionally signed plain decimal number.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Quality flags that operators append to a reading.
FLAG_PATTERN = r"[#*xA]"
# Whole-cell sentinel meaning "no rain", read as 0.
NO_RAIN_TEXT = "NR"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (Spark's trim
    removes only the space character)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def cell_status(raw: Column) -> Column:
    """Status of one cell: ok, no_rain, flagged, invalid or missing."""
    t = trim_space(raw)
    return (F.when(t.isNull() | (t == ""), F.lit(MISSING))
            .when(t == NO_RAIN_TEXT, F.lit(NO_RAIN))
            .when(t.rlike(NUMBER_PATTERN), F.lit(OK))
            .when(t.rlike(FLAG_PATTERN), F.lit(FLAGGED))
            .otherwise(F.lit(INVALID)))


def cell_value(raw: Column) -> Column:
    """Numeric value of a cell; only ok and no_rain cells carry one.

    The number pattern is checked before the cast, because a bare cast also
    accepts text such as ``NaN`` or ``12d``.
    """
    t = trim_space(raw)
    return (F.when(t == NO_RAIN_TEXT, F.lit(0.0))
            .when(t.rlike(NUMBER_PATTERN), t.cast("double")))


def parse_cell(raw: Column) -> Column:
    """Struct of (value, status) for one cell."""
    return F.struct(cell_value(raw).alias("value"), cell_status(raw).alias("status"))
