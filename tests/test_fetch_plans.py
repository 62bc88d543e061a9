"""Plans of the jobs that read mail and attachments: what they read and what they shuffle."""

from __future__ import annotations

import re

import pytest

from sheetseries.plans import ingest_jobs, mail_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [mail_jobs.run_sender_counts, mail_jobs.run_match_reports])
def test_headers_and_attachments_are_not_read(spark, tiny, job):
    scans = re.findall(r"mail_items.*ReadSchema: (.*)", plan_of(job(spark, tiny)))
    assert scans and not any("headers" in s or "attachments" in s for s in scans)


def test_attachments_are_filtered_where_they_are_read(spark, tiny):
    plan = plan_of(ingest_jobs.run_unpivot_reports(spark, tiny))
    lines = plan.splitlines()
    scan = next(k for k, line in enumerate(lines) if "FileScan" in line and "content" in line)
    join = max(k for k in range(scan) if "Join" in lines[k])
    assert "BroadcastHashJoin" in lines[join]
    assert not any("Exchange" in line for line in lines[join:scan])
