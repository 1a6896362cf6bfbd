"""Quarter arithmetic. A period is ``year * 4 + quarter``, so 2020 Q4 is 8084 and Q4 divides by 4."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vintagekit.config import OPEN_END, OPEN_START

_MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_index(year: Column | str, quarter: Column | str) -> Column:
    """``year * 4 + quarter`` as int; NULL when either part is NULL."""
    return _col(year).cast("int") * 4 + _col(quarter).cast("int")


def validity_bounds(start_year, start_quarter, end_year, end_quarter) -> tuple[Column, Column]:
    """Inclusive (start, end) periods of a range; a NULL year or quarter opens that bound."""
    start = F.coalesce(period_index(start_year, start_quarter), F.lit(OPEN_START))
    end = F.coalesce(period_index(end_year, end_quarter), F.lit(OPEN_END))
    return start, end


def period_year(period: Column | str) -> Column:
    """Year of a period: ``(p - 1) div 4``."""
    return F.floor((_col(period) - 1) / 4).cast("int")


def period_quarter(period: Column | str) -> Column:
    """Quarter of a period: ``p - 4 * year``."""
    p = _col(period)
    return (p - period_year(p) * 4).cast("int")


def _month_quarter(month: Column) -> Column:
    return ((month - 1) / 3).cast("int") + 1


def parse_period(label: Column | str) -> Column:
    """Parse a release period label into ``struct<year int, quarter int>``.

    Accepts, ignoring case and surrounding whitespace: ``2026 Q1``, ``Q1 2026``, a month name or its
    three-letter abbreviation followed by the year (``March 2026``, ``Mar 2026``) and an ISO date
    ``2026-03-31``, with one space between the parts. Months map to the quarter containing them. Anything else gives NULL fields.
    """
    s = F.lower(F.regexp_replace(_col(label), r"(?U)^\s+|\s+$", ""))
    yq = r"^(\d{4}) q([1-4])$"
    qy = r"^q([1-4]) (\d{4})$"
    my = r"^([a-z]+) (\d{4})$"
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    token = F.regexp_extract(s, my, 1)
    full = F.array(*[F.lit(m) for m in _MONTHS])
    abbr = F.array(*[F.lit(m[:3]) for m in _MONTHS])
    month_pos = F.greatest(F.array_position(full, token), F.array_position(abbr, token)).cast("int")
    iso_date = F.try_to_date(s, "yyyy-MM-dd")
    year = (
        F.when(s.rlike(yq), F.regexp_extract(s, yq, 1))
        .when(s.rlike(qy), F.regexp_extract(s, qy, 2))
        .when(s.rlike(my) & (month_pos > 0), F.regexp_extract(s, my, 2))
        .when(s.rlike(iso) & iso_date.isNotNull(), F.regexp_extract(s, iso, 1))
    ).cast("int")
    quarter = (
        F.when(s.rlike(yq), F.regexp_extract(s, yq, 2).cast("int"))
        .when(s.rlike(qy), F.regexp_extract(s, qy, 1).cast("int"))
        .when(s.rlike(my) & (month_pos > 0), _month_quarter(month_pos))
        .when(s.rlike(iso) & iso_date.isNotNull(), _month_quarter(F.month(iso_date)))
    ).cast("int")
    return F.struct(year.alias("year"), quarter.alias("quarter"))
