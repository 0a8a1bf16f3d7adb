"""Every job with reference SQL returns what the SQL returns, on the regular
tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from tidemark import jobs
from tidemark.plans.reference import reference_names, reference_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    result = getattr(jobs, name)(spark, root)
    assert_same(result, root, reference_sql(name))
