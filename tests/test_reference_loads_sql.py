"""The customer key check against reference SQL, on the stored tables and on odd rows."""

from __future__ import annotations

import os

import pytest

from brewline.plans import reference_loads as loads
from brewline.plans import reference_loads_sql as sql
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enforce_primary_key_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(loads.enforce_primary_key(spark, path), sql.ENFORCE_PRIMARY_KEY, path)
