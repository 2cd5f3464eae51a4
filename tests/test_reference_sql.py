"""Each query with a reference SQL statement returns exactly what the SQL says."""

import pytest

from refundlens.plans import features, io, reports, scoring
from refundlens.plans.reference_sql import names, reference_sql
from tests.conftest import assert_same_rows, run_duck

MODULES = (io, scoring, reports, features)


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_reference_sql_has_a_job():
    for name in names():
        job(name)


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols, expected = run_duck(reference_sql(name), sf001)
    assert df.columns == cols
    assert_same_rows(df.collect(), expected, cols)
