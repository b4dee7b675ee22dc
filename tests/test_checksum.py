"""Policy checksums are equal exactly when the policy content is equal."""

from __future__ import annotations

import os
import re

import duckdb
import pytest

from lakeacl.plans import ingest
from lakeacl.sources.tables import table_path

# Content of each page row, text trimmed; nulls compare equal and item order counts.
CONTENT_SQL = """
select distinct on (poll_id, repository_name, id) poll_id, repository_name, id,
  (trim(policy_name), trim(repository_type), trim(databases), trim(tables), trim(table_type), is_enabled,
   is_recursive, perm_map_list) as content
from read_parquet('{path}')
"""


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_checksum_follows_content(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    sums = ingest.policy_checksum(spark, folder).toPandas()
    assert all(re.fullmatch(r"[0-9a-f]{40}", s) for s in sums["checksum"])
    con = duckdb.connect()
    con.register("sums", sums)
    con.execute("create view content as " + CONTENT_SQL.format(path=table_path(folder, "policy_pages")))
    rows, keys = con.execute("select count(*), count(distinct (poll_id, repository_name, id)) from sums").fetchone()
    assert rows == keys == con.execute("select count(*) from content").fetchone()[0]
    joined = "select s.checksum, c.content from sums s join content c using (poll_id, repository_name, id)"
    assert con.execute(f"select count(*) from ({joined})").fetchone()[0] == rows
    per_sum = f"select max(n) from (select count(distinct content) n from ({joined}) group by checksum)"
    per_content = f"select max(n) from (select count(distinct checksum) n from ({joined}) group by content)"
    assert con.execute(per_sum).fetchone()[0] == 1
    assert con.execute(per_content).fetchone()[0] == 1
