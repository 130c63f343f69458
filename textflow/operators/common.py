"""Helpers shared by operators: sized broadcasts and whitespace trimming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on a big side;
    beyond the bound the join falls back to a shuffle join, which AQE may still turn
    into a broadcast once it has measured the side.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def strip(col: Column) -> Column:
    """Remove surrounding white space of any kind, not only spaces."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def flag_text(col: Column) -> Column:
    """A stored flag as text: white space removed, lower-cased."""
    return F.lower(strip(col))
