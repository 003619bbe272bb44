"""Each plan against its plain SQL statement (plain joins and windows) on the odd tables.

The odd tables carry NULL keys, repeated rows and repeated keys.
"""

import pytest

from costgrid.plans import (
    analytics, cross_rates, levels
    )
from costgrid.sources.loader import Sources
from costgrid.streaming import totals as stream_sql
from tests.compare import assert_same_rows, data_dir

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def odd(spark):
    return Sources.from_directory(spark, ODD)


def test_stream_sql_is_consistent_with_batch(odd):
    # The streams' final tables equal batch results; check the SQL that states them.
    assert_same_rows(
        analytics.job_cost_project_sums(odd).drop("paid_per_usf"), stream_sql.STREAM_JOB_COST_TOTALS_SQL, ODD)
