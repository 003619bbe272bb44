"""Cost category label cleaning.

Raw labels arrive as typed (``hard_costs``, ``Hard  Costs``, ``ff__e``,
``#DIV/0!``...). The plan feed and the revised feed clean them slightly
differently, and both differences are kept because the reports depend on
them: the revised feed additionally squeezes one pair of spaces into one.
Labels are never trimmed, and empty text stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default label for a missing category.
MISSING_CATEGORY = "OTHER"

# A revised label made only of digits and dots is junk (a number typed into the category).
JUNK_LABEL_PATTERN = r"\A[0-9.]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cleaned(raw: Column) -> Column:
    # '_' to space, full Unicode upper case (so 'ß' becomes 'SS'), 'COSTS' to 'COST'.
    spaced = F.replace(raw, F.lit("_"), F.lit(" "))
    return F.replace(F.upper(spaced), F.lit("COSTS"), F.lit("COST"))


def plan_category(raw) -> Column:
    """Plan-feed label: cleaned text, NULL becomes OTHER."""
    return F.coalesce(_cleaned(_col(raw)), F.lit(MISSING_CATEGORY))


def revised_category(raw) -> Column:
    """Revised-feed label: plan cleaning, then each pair of spaces (one pass) becomes one."""
    squeezed = F.replace(_cleaned(_col(raw)), F.lit("  "), F.lit(" "))
    return F.coalesce(squeezed, F.lit(MISSING_CATEGORY))


def is_junk_label(label) -> Column:
    """True for a non-empty label made only of digits and dots."""
    return _col(label).rlike(JUNK_LABEL_PATTERN)
