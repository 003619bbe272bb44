"""DataFrame plans for the cost feeds, reports, checks and allocations.

Modules:

* ``feeds`` — project area and desk totals, the plan feed (latest submission)
  and the job cost feed, as per-USF and per-desk rates.
* ``revised`` — the revised budget feed: newest live revision per budget,
  summed lines, currency conversion, rates.
* ``reports`` — the line, category and project reports.
* ``allocation`` — report rates spread over floors, floor totals, and the
  reconciliation of reports with their sources.
* ``publish`` — validated, jointly committed report tables and the keyed
  merge of the project report.
* ``quality`` — data-quality checks on codes, labels, revisions and floors.
* ``fx_checks`` — exchange-rate coverage, duplicates, monthly statistics and
  as-of conversions.
* ``analytics`` — spend sums, variances, overruns and benchmarks.
* ``phases`` — revised totals per design phase.

Every module keeps, beside its plans, plain SQL (DuckDB) constants stating
the same results, which the tests compare against.
"""
