"""Fixed vocabulary of the staff-figure data: layout of a release sheet, null markers and labels.

These values define the data format, so jobs take them as defaults and let callers override them.
"""

# Strings a spreadsheet reader treats as missing by default, before any release-specific marker.
DEFAULT_NULL_STRINGS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Vintage labels stored in the `original` column.
ORIGINAL = "Original"
RESTATED = "Restated"

# The reporting-total row shared by every publisher.
TOTAL_NAME = "Total employment"

# Report labels fixed by organisation name (name -> departmental group label).
GROUP_LABEL_OVERRIDES = (
    ("Total employment", "Total employment"),
    ("Security and Intelligence Services", "Security services"),
    ("Central Government Security", "Security services"),
)

# Latest-state sentinels.
INDETERMINATE = "Indeterminate"
NON_CIVIL_SERVICE = "Non-civil service"

# Open period bounds of effective-dated ranges (largest 32-bit integer for an open end).
OPEN_START = 0
OPEN_END = 2147483647

# Longest organisation name the store accepts.
MAX_NAME_LENGTH = 200

# Release sheet layout: 0-based positions.
TITLE_ROW = 0
PERIOD_ROW = 2
HEADER_ROW = 3
FIRST_DATA_ROW = 5
NAME_CELL = 0
NEW_HEADCOUNT_CELL = 2
NEW_FTE_CELL = 3
PREV_HEADCOUNT_CELL = 4
PREV_FTE_CELL = 5
# Expected header texts of cells 2 to 5 of the header row.
EXPECTED_HEADERS = ("Headcount", "Full Time Equivalent", "Headcount", "Full Time Equivalent")

# Collated history sheet: null markers and the nine spreadsheet-calculated columns dropped on backfill.
HISTORY_NULL_MARKERS = ("-", "..", "N/A")
HISTORY_DERIVED_COLUMNS = (
    "Release number",
    "Departmental group",
    "Organisation type",
    "Managed",
    "Census",
    "Ministerial department?",
    "Ministerial department/executive agency/selected non-ministerial department",
    "Latest organisation",
    "Latest departmental group",
)
# The collated sheet's names for bodies that reuse a name: name, first and last year, suffix.
SHEET_SUFFIX_RULES = (
    ("Department for Culture, Media and Sport", None, 2017, " - 2017 iteration"),
    ("Department for Culture, Media and Sport", 2023, None, " - 2023 iteration"),
    ("Ministry of Housing, Communities & Local Government", 2018, 2021, " - 2018 iteration"),
    ("Ministry of Housing, Communities & Local Government", 2024, None, " - 2024 iteration"),
)
# The same bodies' names where the sheet gives an organisation's present-day successor.
SHEET_LATEST_NAMES = {
    "Department for Culture, Media and Sport": "Department for Culture, Media and Sport - 2023 iteration",
    "Ministry of Housing, Communities & Local Government": "Ministry of Housing, Communities & Local Government - 2024 iteration",
}
# Column renames applied after snake-casing the history header.
HISTORY_RENAMES = (("organisation", "organisation_name"),)
