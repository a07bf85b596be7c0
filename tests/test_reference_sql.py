"""Every job with reference SQL returns the same multiset of rows as DuckDB over the same tables."""

import pytest

import compare
from daylake.plans import ingest, reference_sql, reports, tables

SQL = reference_sql()


def _job(name):
    for mod in (reports, ingest, tables):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def con(sf001):
    return compare.duck(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    df = _job(name)(spark, sf001)
    assert compare.diff(df, con, SQL[name]) is None
