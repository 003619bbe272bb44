"""Runnable jobs: each takes a session and the sources, and returns its result.

``source`` is a folder holding one ``<role>.parquet`` per source role, or a
``Sources`` bundle naming any mix of paths and catalog tables. Jobs that
keep results write committed tables under ``output_root(spark)`` (the
``spark.costgrid.output.dir`` setting, else the warehouse), in a folder named
after the source so runs over different inputs never mix; streaming jobs
keep their checkpoints under ``spark.checkpoint.dir`` the same way.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from costgrid.plans import (
    allocation, analytics, categorize, chargeback, feeds, forecast, fx_checks, history, levels, payment_watch, payments, phases,
    publish, quality, refresh, reports, revised, suggestions)
from costgrid.plans.cross_rates import cross_rates as rates_between_currencies
from costgrid.session import checkpoint_root, output_root
from costgrid.sources.loader import Sources, load_source, sources_for
from costgrid.sources.tables import SnapshotTable, UpsertLog
from costgrid.streaming import totals as streams


def _tag(source) -> str:
    if isinstance(source, Sources):
        key = source.identity()
    else:
        key = os.fspath(source)
        if not re.match(r"[A-Za-z][\w+.-]*:", key):  # a location with a scheme is complete already
            key = os.path.abspath(key)
    return hashlib.sha1(key.encode()).hexdigest()[:12]


def _table_root(spark: SparkSession, source, name: str) -> str:
    return f"{output_root(spark)}/{_tag(source)}/{name}"


def _commit_and_read(spark: SparkSession, source, name: str, df: DataFrame) -> DataFrame:
    table = SnapshotTable(spark, _table_root(spark, source, name))
    table.commit(df)
    return table.read()


# --- loaders ------------------------------------------------------------------

def _loader(role: str):
    def load(spark: SparkSession, source) -> DataFrame:
        if isinstance(source, Sources):
            return source.get(role)
        return load_source(spark, role, f"{os.fspath(source).rstrip('/')}/{role}.parquet")
    load.__name__ = f"load_{role}"
    load.__doc__ = f"Read the {role} source in its declared schema, checking columns and types."
    return load


load_floors = _loader("floors")
load_projects = _loader("projects")
load_plan_budgets = _loader("plan_budgets")
load_job_costs = _loader("job_costs")
load_budgets = _loader("budgets")
load_revisions = _loader("revisions")
load_iterations = _loader("iterations")
load_revision_details = _loader("revision_details")
load_fx_rates = _loader("fx_rates")


# --- feeds ----------------------------------------------------------------------

def project_totals(spark, source):
    """Usable area and desk totals per sized project."""
    return feeds.project_totals(sources_for(spark, source).floors)


def plan_row_ranks(spark, source):
    """Plan rows numbered newest first within their project code."""
    return feeds.plan_row_ranks(sources_for(spark, source).plan_budgets)


def latest_plan_submission(spark, source):
    """Plan lines of each project code's latest submission."""
    return feeds.latest_plan_submission(sources_for(spark, source).plan_budgets)


def plan_rates(spark, source):
    """Per-USF and per-desk plan rates of the latest submissions."""
    return feeds.plan_rates(sources_for(spark, source))


def job_cost_rates(spark, source):
    """Per-USF and per-desk rates of every ledger line of a sized project."""
    return feeds.job_cost_rates(sources_for(spark, source))


def revision_ranks(spark, source):
    """Revisions numbered newest first within their budget."""
    return revised.revision_ranks(sources_for(spark, source).revisions)


def latest_revision_per_budget(spark, source):
    """Each budget's newest revision, when it is live."""
    src = sources_for(spark, source)
    return revised.latest_revision_per_budget(src.budgets, src.revisions)


def live_revision_details(spark, source):
    """Revision lines that are not soft-deleted."""
    return revised.live_revision_details(sources_for(spark, source).revision_details)


def revision_line_amounts(spark, source):
    """Live, non-junk revision lines summed per revision, raw category and description."""
    return revised.revision_line_amounts(sources_for(spark, source).revision_details)


def revision_totals(spark, source):
    """Live revision lines summed per revision."""
    return revised.revision_totals(sources_for(spark, source).revision_details)


def daily_fx_lookup(spark, source):
    """Daily rates found per revision day and line currency."""
    return revised.daily_fx_lookup(sources_for(spark, source))


def converted_revision_lines(spark, source):
    """Revised line amounts with their conversion factor."""
    return revised.converted_revision_lines(sources_for(spark, source))


def revised_line_rates(spark, source):
    """Per-USF and per-desk revised rates per category and line item."""
    return revised.revised_line_rates(sources_for(spark, source))


def revised_project_rates(spark, source):
    """Per-USF and per-desk converted totals per latest live revision."""
    return revised.revised_project_rates(sources_for(spark, source))


# --- reports ----------------------------------------------------------------------

def line_report(spark, source):
    """Build the line report, write it ordered by project and its totals, and return the table."""
    src = sources_for(spark, source)
    src.validate()
    return _commit_and_read(spark, source, "line_report", reports.line_report(src))


def category_report(spark, source):
    """Build, write and return the category report."""
    src = sources_for(spark, source)
    src.validate()
    return _commit_and_read(spark, source, "category_report", reports.category_report(src))


def project_report(spark, source):
    """Build, write and return the project report."""
    src = sources_for(spark, source)
    src.validate()
    return _commit_and_read(spark, source, "project_report", reports.project_report(src))


def publish_reports(spark, source):
    """Validate the sources, then write the three reports as committed tables."""
    src = sources_for(spark, source)
    return publish.publish_reports(src, _table_root(spark, source, "published"))


def merge_project_report(spark, source):
    """Merge the current project report into the stored keyed project report."""
    src = sources_for(spark, source)
    return publish.merge_project_report(src, _table_root(spark, source, "project_report_merged"))


def refresh_reports(spark, source):
    """Bring the stored line and project reports up to date, computing only changed projects; return what changed."""
    return refresh.refresh_reports(sources_for(spark, source), _table_root(spark, source, "refreshed"))


# --- allocation and reconciliation ---------------------------------------------------

def allocate_floors_by_area(spark, source):
    """Write and return the line report spread over floors by usable area."""
    src = sources_for(spark, source)
    alloc = allocation.allocate_to_floors(reports.line_report_rows(src), src.floors, "area")
    return _commit_and_read(spark, source, "floor_allocation_by_area", alloc)


def allocate_floors_by_desk(spark, source):
    """Write and return the line report spread over floors by desks."""
    src = sources_for(spark, source)
    alloc = allocation.allocate_to_floors(reports.line_report_rows(src), src.floors, "desk")
    return _commit_and_read(spark, source, "floor_allocation_by_desk", alloc)


def floor_spend_totals(spark, source):
    """Plan, revised, paid and projected amounts allocated to each floor by area."""
    src = sources_for(spark, source)
    return allocation.floor_spend_totals(reports.line_report_rows(src), src.floors)


def reconcile_totals(spark, source):
    """Write and return source totals against report totals per project and amount."""
    rec = allocation.reconcile_totals(sources_for(spark, source))
    return _commit_and_read(spark, source, "reconciliation", rec)


# --- data quality --------------------------------------------------------------------

def normalize_category_labels(spark, source):
    """Raw category spellings with their cleaned labels and junk flag."""
    src = sources_for(spark, source)
    return quality.normalize_category_labels(src.plan_budgets, src.revision_details)


def category_label_variants(spark, source):
    """Raw spellings and live lines per revised category label."""
    return quality.category_label_variants(sources_for(spark, source).revision_details)


def junk_category_details(spark, source):
    """Write the live revision lines with junk labels to a quarantine table and return them."""
    src = sources_for(spark, source)
    junk = quality.junk_category_details(src.revision_details)
    return _commit_and_read(spark, source, "quarantine_junk_category_lines", junk)


def resolve_project_codes(spark, source):
    """Project codes of the plan and ledger feeds, resolved to UUIDs."""
    return quality.resolve_project_codes(sources_for(spark, source))


def dropped_feed_rows(spark, source):
    """Write dropped plan and ledger rows to a quarantine table; return counts per reason."""
    src = sources_for(spark, source)
    details = _commit_and_read(spark, source, "quarantine_dropped_feed_rows",
                               quality.dropped_feed_row_details(src))
    return quality.dropped_feed_rows(src, details)


def unmatched_line_items(spark, source):
    """Ledger and revised line keys without a plan line."""
    return quality.unmatched_line_items(sources_for(spark, source))


def feed_presence_by_project(spark, source):
    """Feeds reaching the line report per sized project."""
    return quality.feed_presence_by_project(sources_for(spark, source))


def deleted_latest_revision_budgets(spark, source):
    """Budgets dropped because their newest revision is deleted."""
    src = sources_for(spark, source)
    return quality.deleted_latest_revision_budgets(src.budgets, src.revisions)


def orphan_budgets(spark, source):
    """Budgets with no known project or no revisions."""
    src = sources_for(spark, source)
    return quality.orphan_budgets(src.budgets, src.projects, src.revisions)


def floor_data_quality(spark, source):
    """Floors lacking or misstating area and desks, per project."""
    src = sources_for(spark, source)
    return quality.floor_data_quality(src.floors, src.projects)


def desk_density(spark, source):
    """Usable square feet per desk of every sized project."""
    return quality.desk_density(sources_for(spark, source).floors)


def duplicate_job_cost_lines(spark, source):
    """Ledger rows stored more than once."""
    return quality.duplicate_job_cost_lines(sources_for(spark, source).job_costs)


def duplicate_plan_rows(spark, source):
    """Plan rows stored more than once."""
    return quality.duplicate_plan_rows(sources_for(spark, source).plan_budgets)


def plan_submission_history(spark, source):
    """Plan submissions per project code and the one the reports use."""
    return quality.plan_submission_history(sources_for(spark, source).plan_budgets)


def revision_history_by_budget(spark, source):
    """Size and timing of each budget's revision history."""
    return quality.revision_history_by_budget(sources_for(spark, source).revisions)


def revision_iteration_check(spark, source):
    """Each revision's iteration reference checked against the iterations."""
    src = sources_for(spark, source)
    return quality.revision_iteration_check(src.revisions, src.iterations)


def budget_currency_mix(spark, source):
    """Currencies mixed within each latest live revision."""
    return quality.budget_currency_mix(sources_for(spark, source))


def late_revision_rows(spark, source):
    """Revisions synced over thirty days late, per month of creation."""
    return quality.late_revision_rows(sources_for(spark, source).revisions)


# --- exchange rates -------------------------------------------------------------------

def fx_coverage_gaps(spark, source):
    """Revised lines converted at 1 for lack of any rate."""
    return fx_checks.fx_coverage_gaps(revised.converted_revision_lines(sources_for(spark, source)))


def fx_duplicate_rates(spark, source):
    """Days and currencies with more than one rate row."""
    return fx_checks.fx_duplicate_rates(sources_for(spark, source).fx_rates)


def fx_monthly_summary(spark, source):
    """Monthly rate statistics per currency pair."""
    return fx_checks.fx_monthly_summary(sources_for(spark, source).fx_rates)


def plan_rates_usd(spark, source):
    """Plan rates in US dollars at the latest rate on or before the submission day."""
    return fx_checks.plan_rates_usd(sources_for(spark, source))


def revised_amounts_asof_fx(spark, source):
    """Revised line amounts in US dollars at the latest rate on or before the revision day."""
    return fx_checks.revised_amounts_asof_fx(sources_for(spark, source))


# --- analytics ------------------------------------------------------------------------

def job_cost_project_sums(spark, source):
    """Ledger totals per sized project."""
    return analytics.job_cost_project_sums(sources_for(spark, source))


def cost_per_usf_histogram(spark, source):
    """Sized projects per ten-dollar bucket of paid spend per USF."""
    return analytics.cost_per_usf_histogram(analytics.job_cost_project_sums(sources_for(spark, source)))


def approx_category_rate_quantiles(spark, source):
    """Approximate median and 90th percentile of paid per USF per ledger category."""
    return analytics.approx_category_rate_quantiles(feeds.job_cost_rates(sources_for(spark, source)))


def approx_distinct_items(spark, source):
    """Approximate distinct purchase items per sized project."""
    return analytics.approx_distinct_items(feeds.job_cost_rates(sources_for(spark, source)))


def budget_vs_actual_by_category(spark, source):
    """Revised budget against paid spend per project and category."""
    return analytics.budget_vs_actual_by_category(sources_for(spark, source))


def plan_vs_revised_by_project(spark, source):
    """Latest plan total against latest revised total per project."""
    return analytics.plan_vs_revised_by_project(sources_for(spark, source))


def projected_overrun_projects(spark, source):
    """Sized projects whose projected spend exceeds their ledger budget."""
    return analytics.projected_overrun_projects(analytics.job_cost_project_sums(sources_for(spark, source)))


def over_budget_line_items(spark, source):
    """Line items whose paid spend exceeds their plan amount."""
    return analytics.over_budget_line_items(sources_for(spark, source))


def revision_budget_change(spark, source):
    """Change between each budget's two newest live revisions."""
    return analytics.revision_budget_change(sources_for(spark, source))


def top_projects_by_paid_per_usf(spark, source):
    """The ten sized projects with the highest paid spend per USF."""
    return analytics.top_projects_by_paid_per_usf(analytics.job_cost_project_sums(sources_for(spark, source)))


def category_spend_share(spark, source):
    """Each ledger category's share of its project's paid spend."""
    return analytics.category_spend_share(feeds.job_lines(sources_for(spark, source)))


def portfolio_category_rates(spark, source):
    """Paid spend per USF for each ledger category across sized projects."""
    return analytics.portfolio_category_rates(feeds.job_cost_rates(sources_for(spark, source)))


# --- streaming ----------------------------------------------------------------------------

def _stream_dirs(spark, source, name):
    """Checkpoint and table of a stream; the table is tied to its checkpoint, since
    batch numbers restart with a new checkpoint."""
    checkpoint = f"{checkpoint_root(spark)}/costgrid/{_tag(source)}/{name}"
    bound = hashlib.sha1(checkpoint.encode()).hexdigest()[:8]
    return checkpoint, _table_root(spark, source, f"{name}-{bound}")


def _run_stream(spark, source, name, totals, keys, every):
    checkpoint, table = _stream_dirs(spark, source, name)
    log = UpsertLog(spark, table, keys, totals.schema)
    query = streams.run_into_log(totals, log, checkpoint, f"{name}_{_tag(source)}",
                                 available_now=every is None, processing_time=every,
                                 compact_every=STREAM_COMPACT_EVERY)
    query.awaitTermination()
    return log.read()


# Stream tables are compacted after this many micro-batches.
STREAM_COMPACT_EVERY = 100


def _stream_of(spark, source, role):
    return streams.stream_source(spark, role, sources_for(spark, source).location(role))


def stream_job_cost_totals(spark, source, every: str | None = None):
    """Stream ledger lines into per-project totals; return the totals table.

    Without ``every`` the job processes the files present and stops; with an
    interval such as '1 minute' it keeps running.
    """
    src = sources_for(spark, source)
    totals = streams.job_cost_totals_stream(_stream_of(spark, source, "job_costs"), feeds.sized_of(src))
    return _run_stream(spark, source, "stream_job_cost_totals", totals, ["project_uuid"], every)


def stream_latest_revisions(spark, source, every: str | None = None):
    """Stream revisions into the newest revision per budget; return that table."""
    totals = streams.latest_revisions_stream(_stream_of(spark, source, "revisions"))
    return _run_stream(spark, source, "stream_latest_revisions", totals, ["budget_uuid"], every)


def stream_revision_detail_sums(spark, source, every: str | None = None):
    """Stream revision lines into live totals per revision; return that table."""
    totals = streams.revision_detail_sums_stream(_stream_of(spark, source, "revision_details"))
    return _run_stream(spark, source, "stream_revision_detail_sums", totals, ["revision_uuid"], every)


def revised_totals_by_iteration(spark, source):
    """Each budget's newest live revision per design phase and its converted total."""
    return phases.revised_totals_by_iteration(sources_for(spark, source))


def category_crosswalk(spark, source):
    """Ledger category spellings, their cleaned labels and the plan lines each would meet."""
    return quality.category_crosswalk(sources_for(spark, source))


def spend_by_month(spark, source):
    """Paid spend per project and month, with running total and share of the revised budget."""
    return payments.spend_by_month(sources_for(spark, source))


def spend_by_phase(spark, source):
    """Paid spend per project and the design phase under way on each posting day."""
    return payments.spend_by_phase(sources_for(spark, source))


def forecast_project_spend(spark, source):
    """Paid spend per project forecast for three months, with a backtest on the latest three."""
    return forecast.forecast_project_spend(sources_for(spark, source))


def likely_double_payments(spark, source):
    """Payments with an earlier one of the same project and amount within thirty days."""
    return payments.likely_double_payments(sources_for(spark, source).get("ledger_postings"))


def unusual_payment_rates(spark, source, since=None):
    """Per month and category, payments unusually high for their project's size; ``since`` reads only newer months."""
    return payment_watch.watch_payments(sources_for(spark, source), _table_root(spark, source, "payment_watch"), since)


def suggest_ledger_categories(spark, source):
    """Ledger items with the cost category that the wording of budget lines suggests."""
    return categorize.suggest_ledger_categories(sources_for(spark, source))


# --- budget history, matching and totals ---------------------------------------------------

def budget_timeline(spark, source):
    """The revision and amount each budget stood at on any past day, by what had arrived then."""
    src = sources_for(spark, source)
    return history.budget_timeline(src.budgets, src.revisions, src.revision_details)


def revision_line_changes(spark, source):
    """Lines each revision added, removed or changed against the one before."""
    src = sources_for(spark, source)
    return history.revision_line_changes(src.revisions, src.revision_details)


def suggest_plan_matches(spark, source):
    """The plan line with the most similar wording for every line key that finds none."""
    return suggestions.suggest_plan_matches(sources_for(spark, source))


def cross_rates(spark, source):
    """Daily exchange rates between any two currencies, linked through others where needed."""
    return rates_between_currencies(sources_for(spark, source).fx_rates)


def floor_chargeback(spark, source):
    """Write and return paid spend charged to floors in cents that add up exactly."""
    return _commit_and_read(spark, source, "floor_chargeback", chargeback.floor_chargeback(sources_for(spark, source)))


def cost_totals_by_level(spark, source):
    """Plan, revised, paid and projected totals per item, category, project and portfolio."""
    return levels.cost_totals_by_level(sources_for(spark, source))
