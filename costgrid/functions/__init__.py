"""Column expressions shared by the jobs; all built-in Spark functions."""

from costgrid.functions.labels import is_junk_label, plan_category, revised_category
from costgrid.functions.money import (
    convert_factor,
    currency_code,
    desk_divisor,
    exact_double,
    implied_rate,
    per_desk,
    per_usf,
)

__all__ = [
    "convert_factor",
    "currency_code",
    "desk_divisor",
    "exact_double",
    "implied_rate",
    "is_junk_label",
    "per_desk",
    "per_usf",
    "plan_category",
    "revised_category",
]
