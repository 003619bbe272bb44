"""Domain-free DataFrame operators: newest row per key, ranking, as-of lookup, copies."""

from costgrid.operators.asof import asof_lookup
from costgrid.operators.copies import repeated_rows
from costgrid.operators.latest import latest_per_key, newest_first_key
from costgrid.operators.ranking import rank_newest_first

__all__ = [
    "asof_lookup",
    "latest_per_key",
    "newest_first_key",
    "rank_newest_first",
    "repeated_rows",
]
