"""A tiny release, register and store, invented for the tests (names and numbers are made up).

``write_tables`` writes them as Parquet files under a folder, with the declared schemas, so jobs
read them exactly as they read real tables.
"""

from __future__ import annotations

import copy
import os

from vintagekit.sources.tables import SCHEMAS

TITLE = "Staff in post by office and branch"
HEADING = "Offices of record"
HOUSING_OLD = "Department for Homes and Places"
HOUSING = "HOUSING"

GRID = [
    [TITLE + " 1", None, None, None, None, None],
    [None] * 6,
    [None, None, "2026 Q1", None, "2025 Q4", None],
    [None, None, "Headcount", "Full Time Equivalent", "Headcount", "Full Time Equivalent"],
    [None] * 6,
    [HEADING, None, None, None, None, None],
    ["Alpha Office 2", None, "100", "90", "98", "88"],
    [None] * 6,
    ["Other departments", None, None, None, None, None],
    ["Beta Department (without branches) 3", None, "200", "180", "210", "190"],
    [HOUSING_OLD, None, "300", "280", "290", "270"],
    ["New Agency", None, "40", "..", "..", ".."],
    ["Closed Agency", None, "..", "..", "30", "25"],
    ["Unlisted Body", None, "10", "10", "10", "10"],
    ["Total employment", None, "650", "560", "638", "583"],
    ["2 Footnote text", None, None, None, None, None],
]


def manifest_row(**changes):
    row = dict(release_id="r1", seq=0, year=2026, quarter=1, source_file="r1.xlsx", sheet_name="Table 9",
               expected_title=TITLE, first_heading=HEADING, na_values=[".."],
               replacements=[{"old": HOUSING_OLD, "new": HOUSING}], qualifiers=["(without branches)"])
    row.update(changes)
    return row


ORGANISATION = [
    ("a", "Alpha Office", "Agency", None, None, None, None),
    ("b", "Beta Department", "Department", None, None, None, None),
    ("h1", HOUSING, "Department", 2018, 1, 2021, 3),
    ("h2", HOUSING, "Department", 2024, 3, None, None),
    ("n", "New Agency", "Agency", 2026, 1, None, None),
    ("t", "Total employment", "Reporting total", None, None, None, None),
]
MEMBERSHIP = [
    ("a", "Alpha Office", "b", "Beta Department", "BD", None, None, 2025, 4),
    ("a", "Alpha Office", "h2", HOUSING, "HD", 2026, 1, None, None),
    ("b", "Beta Department", "b", "Beta Department", "BD", None, None, None, None),
    ("h2", HOUSING, "h2", HOUSING, "HD", 2024, 3, None, None),
    ("n", "New Agency", "b", "Beta Department", "BD", 2026, 2, None, None),
]
CORE = [("b", 1), ("h2", 1)]
LATEST = [
    ("a", "Non-civil service", None, None, None),
    ("b", "Indeterminate", "Indeterminate", "Beta Department", "BD"),
    ("h2", HOUSING, "HD", HOUSING, "HD"),
    ("n", "New Agency", "NEW", "New Agency", "NEW"),
    ("t", "Total employment", None, "Total employment", None),
]
STORE = [("x0", 2025, 4, "a", "Alpha Office", 97, 87, "Original")]
HISTORY_HEADER = ["Release number", "Year", "Quarter", "Organisation", "Departmental group",
                  "Organisation type", "Managed", "Census", "Ministerial department?",
                  "Ministerial department/executive agency/selected non-ministerial department",
                  "Headcount", "FTE", "Original", "Latest organisation", "Latest departmental group"]


def history_row(year, quarter, org, hc, fte, orig):
    return ["1", year, quarter, org, None, None, None, None, None, None, hc, fte, orig, None, None]


HISTORY = [
    HISTORY_HEADER,
    history_row("2021", "3", HOUSING + " - 2018 iteration", "250", "240", "Original"),
    history_row("2022", "1", HOUSING, "255", "-", "Original"),
    history_row("2024", "3", HOUSING + " - 2024 iteration", "280", "260", "Original"),
    history_row("2024", "3", "Alpha Office", "N/A", "..", "Restated"),
    history_row("2024", "3", None, "1", "1", "Original"),
]


def write_tables(spark, folder, grid=None, manifest=None, store=None, history=None):
    """Write the example tables (optionally changed) under ``folder``; returns ``folder``."""
    grid = GRID if grid is None else grid
    manifest = [manifest_row()] if manifest is None else manifest
    tables = {
        "release_grid": [("r1", i, cells) for i, cells in enumerate(grid) if cells is not None],
        "release_manifest": [tuple(m[f.name] for f in SCHEMAS["release_manifest"].fields) for m in manifest],
        "organisation": ORGANISATION, "group_membership": MEMBERSHIP, "core_department": CORE,
        "organisation_latest": LATEST, "staff_figures": STORE if store is None else store,
        "history_cells": [("collated-00", i, r) for i, r in enumerate(HISTORY if history is None else history)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def grid_with(changes=(), drop=()):
    g = copy.deepcopy(GRID)
    for (r, c), v in changes:
        g[r][c] = v
    return [None if i in drop else row for i, row in enumerate(g)]
