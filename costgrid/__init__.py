"""costgrid: building-project cost reporting on Spark.

The library compares what building projects planned, budgeted and spent,
expressed per usable square foot (USF) and per desk. It reads nine raw
source extracts (project register, floors, plan budgets, job cost ledger,
budget headers, iterations, revisions, revision lines, exchange rates),
aligns the three cost feeds and produces line-item, category and project
reports, floor allocations, reconciliations, data-quality checks and
streaming totals. Every job is a Spark DataFrame plan built from built-in
expressions, so the same code runs on a laptop and on a cluster.
"""

from costgrid.schemas import MEASURES, ROLE_SCHEMAS
from costgrid.sources.loader import SchemaMismatchError, Sources, load_source

__all__ = ["MEASURES", "ROLE_SCHEMAS", "SchemaMismatchError", "Sources", "load_source"]
