"""Name cleaning. Whitespace is Unicode-aware (``(?U)``), unlike ``trim``, which keeps tabs and NBSP.

Literal replacements use ``F.replace`` (never a regex), so rule text is matched exactly,
case-sensitively and at every occurrence; rules run in list order and cascade.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagekit.config import DEFAULT_NULL_STRINGS

FOOTNOTE_PATTERN = r"(?U)\s*\d+$"
ITERATION_SUFFIX_PATTERN = r"(?U)\s*-\s*\d{4}\s*iteration\s*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends."""
    return F.regexp_replace(_col(c).cast("string"), r"(?U)^\s+|\s+$", "")


def strip_footnote(c: Column | str, pattern: str = FOOTNOTE_PATTERN) -> Column:
    """Remove one trailing run of digits and the whitespace before it, then strip.

    ``'X 3,4'`` becomes ``'X 3,'``: only the last digit run is a footnote mark.
    """
    return strip_text(F.regexp_replace(_col(c), pattern, ""))


def remove_qualifiers(c: Column | str, qualifiers: Column) -> Column:
    """Delete each literal qualifier text in order, stripping after each deletion."""
    return F.aggregate(qualifiers, _col(c), lambda acc, q: strip_text(F.replace(acc, q, F.lit(""))))


def apply_replacements(c: Column | str, replacements: Column) -> Column:
    """Apply ordered literal ``struct<old, new>`` replacements, stripping after each one."""
    return F.aggregate(
        replacements, _col(c), lambda acc, r: strip_text(F.replace(acc, r["old"], r["new"]))
    )


def strip_iteration_suffix(c: Column | str) -> Column:
    """Remove every `` - 2017 iteration``-style tag from a collated organisation name."""
    return F.regexp_replace(_col(c), ITERATION_SUFFIX_PATTERN, "")


def nullify_markers(c: Column | str, markers: Column | Iterable[str] | None = None,
                    defaults: Iterable[str] = DEFAULT_NULL_STRINGS) -> Column:
    """NULL when the value equals a default null string or one of ``markers`` (exact match)."""
    col = _col(c)
    hit = col.isin(list(defaults))
    if markers is not None:
        arr = markers if isinstance(markers, Column) else F.array(*[F.lit(m) for m in markers])
        hit = hit | F.coalesce(F.array_contains(arr, col), F.lit(False))
    return F.when(~F.coalesce(hit, F.lit(False)), col)


def name_normal_form(c: Column | str) -> Column:
    """Spelling-insensitive form of a name for suggesting matches.

    Unicode whitespace runs become one space, the ends are trimmed, ``&`` becomes ``and``, a
    trailing digit run is removed and the result trimmed again, then lower-cased.
    """
    s = strip_text(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    s = F.replace(s, F.lit("&"), F.lit("and"))
    s = strip_text(F.regexp_replace(s, r"(?U)\d+$", ""))
    return F.lower(s)
