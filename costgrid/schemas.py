"""Declared schemas of the nine source roles and the report measure names."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Declared column names and types of each source role, in column order.
ROLE_DDL = {
    "projects": "id BIGINT, uuid STRING, name STRING, status STRING",
    "floors": (
        "floor_id BIGINT, project_uuid STRING, floor_name STRING, "
        "floor_usf DECIMAL(18,2), floor_desks INT"
    ),
    "plan_budgets": (
        "id BIGINT, project_code BIGINT, submitted_date DATE, signed_off_date DATE, "
        "category STRING, description STRING, initial_cost DECIMAL(18,2), currency STRING"
    ),
    "job_costs": (
        "project_id BIGINT, category STRING, purchase_item STRING, "
        "paid_amount DECIMAL(18,2), projected_spend DECIMAL(18,2), "
        "invoiced_amount DECIMAL(18,2), expense_report DECIMAL(18,2), "
        "current_budget DECIMAL(18,2)"
    ),
    "budgets": "uuid STRING, project_uuid STRING, name STRING, created_date TIMESTAMP_NTZ",
    "iterations": (
        "uuid STRING, budget_uuid STRING, name STRING, sequence INT, created_date TIMESTAMP_NTZ"
    ),
    "revisions": (
        "uuid STRING, budget_uuid STRING, budget_iteration_uuid STRING, "
        "created_date TIMESTAMP_NTZ, is_deleted BOOLEAN, synced_at TIMESTAMP_NTZ"
    ),
    "revision_details": (
        "uuid STRING, revision_uuid STRING, category STRING, cost_description STRING, "
        "initial_cost DECIMAL(18,2), final_cost DECIMAL(18,2), currency STRING, "
        "is_deleted BOOLEAN, synced_at TIMESTAMP_NTZ"
    ),
    "fx_rates": "date DATE, from_currency STRING, to_currency STRING, rate DOUBLE",
}

ROLES = tuple(ROLE_DDL)

# Read only by the payment jobs; the reports do without them.
OPTIONAL_DDL: dict[str, str] = {
    "ledger_postings": (
        "posting_id BIGINT, project_id BIGINT, posted_date DATE, category STRING, paid_amount DECIMAL(18,2)"
    ),
}

# Spark types of the type names used in ROLE_DDL.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
    "DOUBLE": T.DoubleType(),
    "DECIMAL(18,2)": T.DecimalType(18, 2),
}


def _struct(ddl: str) -> T.StructType:
    fields = []
    for part in re.split(r",\s(?=[a-z_]+\s)", ddl):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


ROLE_SCHEMAS: dict[str, T.StructType] = {role: _struct(ddl) for role, ddl in {**ROLE_DDL, **OPTIONAL_DDL}.items()}

# Ledger amount columns of job_costs and the measure stem each one becomes.
JOB_AMOUNTS = {
    "invoiced": "invoiced_amount",
    "expensed": "expense_report",
    "ledger_budget": "current_budget",
    "paid": "paid_amount",
    "projected": "projected_spend",
}

JOB_STEMS = tuple(JOB_AMOUNTS)

# The seven amount stems; each is reported per USF and per desk (14 measures).
STEMS = ("plan_budget", "revised_budget") + JOB_STEMS

PLAN_MEASURES = ("plan_budget_per_usf", "plan_budget_per_desk")
REVISED_MEASURES = ("revised_budget_per_usf", "revised_budget_per_desk")
JOB_MEASURES = tuple(f"{s}_per_usf" for s in JOB_STEMS) + tuple(f"{s}_per_desk" for s in JOB_STEMS)

# Report measure order: plan, revised, then the five ledger amounts per USF and per desk.
MEASURES = PLAN_MEASURES + REVISED_MEASURES + JOB_MEASURES


def schema_of(role: str) -> T.StructType:
    """Declared schema of a source role."""
    try:
        return ROLE_SCHEMAS[role]
    except KeyError:
        raise ValueError(f"unknown source role {role!r}; expected one of {ROLES}") from None
