"""Report labels: fixed overrides by name, flags, sentinel fallbacks and name mappings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def override_by_key(key: Column | str, overrides: Iterable[tuple[str, str]], default: Column) -> Column:
    """Fixed label per exact key value; other keys (and NULL) take ``default``."""
    k = _col(key)
    expr = None
    for value, label in overrides:
        expr = (F.when(k == value, F.lit(label)) if expr is None
                else expr.when(k == value, F.lit(label)))
    return default if expr is None else expr.otherwise(default)


def flag_yes_no(c: Column | str) -> Column:
    """``'Y'`` when the flag is 1; anything else, NULL included, gives ``'N'``."""
    return F.when(_col(c) == 1, F.lit("Y")).otherwise(F.lit("N"))


def replace_sentinel(value: Column | str, sentinel: str, fallback: Column | str,
                     test: Column | str | None = None) -> Column:
    """``fallback`` where ``test`` (default ``value``) equals ``sentinel``; a NULL test keeps ``value``."""
    t = _col(value if test is None else test)
    return F.when(t == sentinel, _col(fallback)).otherwise(_col(value))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value lookup; values not in ``mapping`` pass through."""
    col = _col(c)
    if not mapping:
        return col
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col), col)


def add_iteration_suffix(name: Column | str, year: Column | str,
                         rules: Iterable[tuple[str, int | None, int | None, str]]) -> Column:
    """Tag a reused name by year range: rules are ``(name, first_year, last_year, suffix)``.

    A ``None`` year leaves that side open. The first matching rule wins; years in no rule's range
    keep the plain name.
    """
    n, y = _col(name), _col(year)
    expr = None
    for rule_name, first, last, suffix in rules:
        cond = n == rule_name
        if first is not None:
            cond = cond & (y >= first)
        if last is not None:
            cond = cond & (y <= last)
        tagged = F.concat(n, F.lit(suffix))
        expr = F.when(cond, tagged) if expr is None else expr.when(cond, tagged)
    return n if expr is None else expr.otherwise(n)
