"""Column expressions: each takes and returns ``pyspark.sql.Column`` and stays inside codegen."""

from vintagekit.functions.labels import (
    add_iteration_suffix,
    flag_yes_no,
    map_values,
    override_by_key,
    replace_sentinel,
)
from vintagekit.functions.numbers import to_int_truncated
from vintagekit.functions.periods import (
    parse_period,
    period_index,
    period_quarter,
    period_year,
    validity_bounds,
)
from vintagekit.functions.text import (
    apply_replacements,
    name_normal_form,
    nullify_markers,
    remove_qualifiers,
    strip_footnote,
    strip_iteration_suffix,
    strip_text,
)

__all__ = [
    "add_iteration_suffix", "apply_replacements", "flag_yes_no", "map_values", "name_normal_form",
    "nullify_markers", "override_by_key", "parse_period", "period_index", "period_quarter",
    "period_year", "remove_qualifiers", "replace_sentinel", "strip_footnote",
    "strip_iteration_suffix", "strip_text", "to_int_truncated", "validity_bounds",
]
