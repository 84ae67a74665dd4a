"""Every job with a SQL statement matches DuckDB on the sf0.01 tables and the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest

from eventlens.plans.oracles import ORACLES
from tests.compare import assert_same
from tests.jobs import JOBS


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(JOBS[name](spark, root), ORACLES[name], root, name)
