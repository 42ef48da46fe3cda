"""Physical plans: no Python evaluation or cartesian products where none is needed, no
shuffle in per-session work, and filters and projections pushed into the scan."""

from __future__ import annotations

import pytest

from quarry.plans import log_jobs, session_jobs, text_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [session_jobs.session_types, session_jobs.session_vin_features,
                                 session_jobs.oversized_sessions, session_jobs.session_events_flat,
                                 log_jobs.short_events, log_jobs.parse_event_log, text_jobs.line_tokens])
def test_no_shuffle_in_per_row_work(spark, small_tables, job):
    p = plan(job(spark, small_tables))
    assert "Exchange" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("job", [log_jobs.subtype_stats_from_log, log_jobs.vin_report_from_log,
                                 text_jobs.word_stats_running])
def test_no_cartesian_or_python(spark, small_tables, job):
    p = plan(job(spark, small_tables))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_user_filter_reaches_the_scan(spark, small_tables):
    p = plan(log_jobs.short_events(spark, small_tables))
    assert "PushedFilters: [IsNotNull(user_id), Not(EqualTo(user_id,))]" in p
