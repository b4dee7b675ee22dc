"""Each query with reference SQL agrees with it, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows, spark_rows
from lakeacl.plans import ingest, lake, sync
from lakeacl.plans.reference_sql import REFERENCE_SQL

JOBS = {name: getattr(mod, name) for name in REFERENCE_SQL for mod in (ingest, sync, lake) if hasattr(mod, name)}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = f"{data_root}/{folder_name}"
    got = spark_rows(JOBS[name](spark, folder))
    want = duck_rows(REFERENCE_SQL[name], folder)
    assert got == want, diff(got, want)
