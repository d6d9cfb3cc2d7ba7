"""Every job with reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from shelfsense.plans import jobs
from shelfsense.plans.compare import compare
from shelfsense.plans.reference_sql import reference_queries

NAMES = sorted(reference_queries())


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        ok, msg = compare(df, reference_queries()[name], folder)
        assert ok, f"{name} on {folder}: {msg}"
