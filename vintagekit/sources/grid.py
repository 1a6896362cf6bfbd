"""Release grids: decoded sheets as ``(release_id, row_idx, cells array<string>)``, addressed by
position like the spreadsheet itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagekit.functions.text import nullify_markers


def distinct_rows(grid: DataFrame, key: str = "release_id") -> DataFrame:
    """Rows decoded twice (same sheet, same position, same cells) count once."""
    return grid.dropDuplicates([key, "row_idx"])


def cell(i: int, cells: str = "cells") -> Column:
    """Cell ``i`` of a row (0-based); NULL past the end of a short row."""
    return F.get(F.col(cells), i)


def null_markers(markers: Column, cells: str = "cells") -> Column:
    """Cells equal to a default null string or one of ``markers`` become NULL."""
    return F.transform(F.col(cells), lambda x: nullify_markers(x, markers))


def select_releases(manifest: DataFrame, which: str = "all") -> DataFrame:
    """Manifest entries to load: every entry, or only the last one by position (``seq``)."""
    if which == "all":
        return manifest
    if which == "last":
        return manifest.orderBy(F.col("seq").desc()).limit(1)
    raise ValueError("which must be 'all' or 'last'")


def promote_header(rows: DataFrame, key: str, header_row: int = 0,
                   names: list[str] | None = None) -> DataFrame:
    """Turn a grid whose row ``header_row`` names the columns into a table of string columns.

    Only the header row is fetched to the driver (one row of names, not data); every later row
    becomes one table row keeping ``key`` and ``row_idx``. Pass ``names`` to skip the fetch.
    """
    if names is None:
        head = rows.filter(F.col("row_idx") == header_row).select("cells").first()
        if head is None:
            raise ValueError("the sheet has no header row")
        names = [str(n) if n is not None else f"column_{i}" for i, n in enumerate(head["cells"])]
    body = rows.filter(F.col("row_idx") > header_row)
    return body.select(key, "row_idx", *[cell(i).alias(n) for i, n in enumerate(names)])
