"""Mail and archive queries against the same results stated in DuckDB SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from sheetseries.operators import files, mail_ops
from sheetseries.plans import file_jobs, mail_jobs

from .conftest import tables_dir
from .oracle import assert_same

CASES = [
    (mail_jobs.run_identify_messages, mail_ops.IDENTIFY_MESSAGES_SQL),
    (mail_jobs.run_sender_counts, mail_ops.SENDER_COUNTS_SQL),
    (file_jobs.run_latest_archive_files, files.LATEST_ARCHIVE_FILES_SQL),
]
SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(tables_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, scale, job, sql):
    tables = tables_dir(scale)
    assert assert_same(job(spark, tables), tables, sql) > 0
