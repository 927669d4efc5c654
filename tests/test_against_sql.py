"""Each job equals its SQL restatement on the sf0.01 tables and on the small
copy with NULLs, repeated rows and repeated keys."""

import pytest

from campaignlens import jobs
from campaignlens.plans import sql
from tests.compare import assert_same

NAMES = [n for n in sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_dir, name, folder):
    root = data_dir / folder
    if not root.exists():
        root = data_dir.parent / folder
    assert_same(getattr(jobs, name)(spark, str(root)), str(root), sql.statement(name))
