"""Order checks against reference SQL, on the stored tables and on odd rows."""

from __future__ import annotations

import os

import pytest

from brewline.plans import order_jobs as jobs
from brewline.plans import order_jobs_sql as sql
from oracle import assert_same

CASES = [
    ("check_not_null", sql.CHECK_NOT_NULL),
    ("check_foreign_keys", sql.CHECK_FOREIGN_KEYS),
    ("round_to_second", sql.ROUND_TO_SECOND),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, folder, name, query):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(getattr(jobs, name)(spark, path), query, path)
