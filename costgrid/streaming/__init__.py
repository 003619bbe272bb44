"""Structured Streaming jobs keeping ledger and revision totals current."""

from costgrid.streaming.totals import (
    job_cost_totals_stream,
    latest_revisions_stream,
    revision_detail_sums_stream,
    run_into_log,
    stream_source,
)

__all__ = [
    "job_cost_totals_stream",
    "latest_revisions_stream",
    "revision_detail_sums_stream",
    "run_into_log",
    "stream_source",
]
