"""Numeric text to integers. Cells hold ``120``, ``120.0`` or ``119.5``; values truncate toward zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_int_truncated(c: Column | str, to: str = "int") -> Column:
    """Parse decimal text and truncate toward zero; NULL if NULL, not a number or out of range.

    Goes through ``decimal(38,18)`` because under ANSI mode ``'120.0'`` cannot be cast straight to int.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast("decimal(38,18)").try_cast(to)
