"""Every job with reference SQL equals that SQL on DuckDB, on the smallest
tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import os

import pytest

from tests.compare import multiset_diff
from ripple.plans import current, monitoring, records, sensors, streams, text, user
from ripple.plans.sql import reference_sql
from tests.conftest import duck

MODULES = [sensors, text, records, user, streams, monitoring, current]
SQL = reference_sql()


def job(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_equals_reference(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    df = job(name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    ref = duck(folder).execute(SQL[name])
    assert df.columns == [d[0] for d in ref.description]
    diff = multiset_diff(got, [tuple(r) for r in ref.fetchall()])
    assert diff is None, diff
