"""Each job with reference SQL returns the same bag of rows as DuckDB over the raw tables."""

import os

import pytest

from compare import bag_diff, duck_connection, duck_rows, spark_rows
from repolens import jobs
from repolens.plans import sql as refsql

NAMES = refsql.available()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duck_connection(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, duck, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(duck, refsql.reference_sql(name))
    only_spark, only_sql = bag_diff(got, want)
    assert not only_spark and not only_sql, (len(got), len(want), only_spark, only_sql)
