"""Hand-worked cases for the column expressions and the small operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeacl.functions.acl import explode_entries, rwx
from lakeacl.functions.text import path_list, perm_map_json
from lakeacl.functions.urls import ancestors, rewrite_location, url_parts
from lakeacl.operators import catalog, grants, principals

BASE = "https://lake.example/data"


def col_values(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rewrite_location(spark):
    got = col_values(spark, [
        "abfs://data@lake.example/sales", "abfss://raw@lake2.example/landing/x/", "abfs://c@h",
        "hdfs://nn:8020/warehouse/tablespace/sales.db", "hdfs://nn/warehouse/", "hdfs://nn/user/other",
        "/tmp/x", None], lambda c: rewrite_location(c, BASE))
    assert got == ["https://lake.example/data/sales", "https://lake2.example/raw/landing/x", "https://h/c",
                   BASE + "/tablespace/sales.db", BASE, None, None, None]


def test_ancestors_respect_segments(spark):
    got = col_values(spark, ["https://h/c/a/b1"], ancestors)[0]
    assert got == ["https://h", "https://h/c", "https://h/c/a", "https://h/c/a/b1"]
    assert "https://h/c/a/b" not in got


def test_url_parts(spark):
    df = spark.createDataFrame([("https://acct.dfs.example/cont/dir a/fïle",), ("https://acct.dfs.example/cont",)],
                               "url string")
    parts = url_parts("url")
    rows = df.select(*[parts[k] for k in ("host", "account", "container", "directory")]).collect()
    assert [tuple(r) for r in rows] == [("acct.dfs.example", "acct", "cont", "dir a/fïle"),
                                        ("acct.dfs.example", "acct", "cont", "")]


def test_path_list_tolerates_missing_bracket(spark):
    got = col_values(spark, ["path=[/x, /y", "['a', \"b\", '']", "[]", None], path_list)
    assert got == [["/x", "/y"], ["a", "b"], [], None]


def test_perm_map_json_single_and_double_quotes(spark):
    got = col_values(spark, ["[{'userList': ['u1'], 'groupList': [], 'permList': ['select']}]",
                             '[{"userList": ["u2"], "groupList": ["g"], "permList": ["all"]}]',
                             "[{'userList': ['u1'], 'groupL"], perm_map_json)
    assert got[0][0]["user_list"] == ["u1"] and got[0][0]["perm_list"] == ["select"]
    assert got[1][0]["group_list"] == ["g"]
    assert got[2] is None


def test_explode_entries_named_only(spark):
    df = spark.createDataFrame([("o", "user::rwx, user:o1:r-x,default:user:o1:rwx,mask::rwx,group:g1,other::---")],
                               "url string, acl string")
    rows = sorted(tuple(r) for r in explode_entries(df, "acl", ["url"])
                  .select("scope", "principal_type", "oid", "perm").collect())
    assert rows == [("access", "group", "g1", None), ("access", "user", "o1", "r-x"), ("default", "user", "o1", "rwx")]


def test_rwx(spark):
    assert col_values(spark, [0, 4, 6, 7, 1], rwx, "v int") == ["---", "r--", "rw-", "rwx", "--x"]


def test_expand_databases_prefixes_and_case(spark):
    dbs = spark.createDataFrame([(1, "x_1", "l1"), (2, "x_10", "l2"), (3, "y", "l3"), (4, "xa_1", "l4")],
                                "db_id long, name string, db_location_uri string")
    pol = spark.createDataFrame([("r", 1, " X_1 , zz"), ("r", 2, "x_*"), ("r", 3, "*"), ("r", 4, ",,")],
                                "repository_name string, id long, databases string")
    got = sorted(tuple(r) for r in catalog.expand_databases(pol, dbs).collect())
    assert got == [("r", 1, "x_1", True), ("r", 1, "zz", False), ("r", 2, "x_1", True), ("r", 2, "x_10", True),
                   ("r", 3, "x_1", True), ("r", 3, "x_10", True), ("r", 3, "xa_1", True), ("r", 3, "y", True)]


def test_table_scope_cases(spark):
    # Database sales at B/sales with tables a, b and pay; inclusion, exclusion and wildcards.
    dbs = spark.createDataFrame([(1, "sales", "abfs://data@lake.example/sales")],
                                "db_id long, name string, db_location_uri string")
    tbls = spark.createDataFrame([(1, 1, 11, "a"), (2, 1, 12, "b"), (3, 1, 13, "pay"), (4, 1, 14, "view")],
                                 "tbl_id long, db_id long, sd_id long, tbl_name string")
    sds = spark.createDataFrame([(11, "abfs://data@lake.example/sales/a"), (12, "abfs://data@lake.example/sales/b/"),
                                 (13, "abfs://data@lake.example/sales/pay"), (14, None)], "sd_id long, location string")
    pol = spark.createDataFrame([
        ("r", 1, ["sales"], "*", "Inclusion"), ("r", 2, ["sales"], "a", None), ("r", 3, ["sales"], "a, pay", "Exclusion"),
        ("r", 4, ["sales"], "*", "Exclusion"), ("r", 5, ["sales"], "b,*", "Inclusion")],
        "repository_name string, id long, db_names array<string>, tables string, table_type string")
    got = sorted(tuple(r) for r in catalog.table_scope(pol, dbs, tbls, sds, BASE)
                 .select("id", "url", "level").collect())
    assert got == [(1, "https://lake.example/data/sales", "database"),
                   (2, "https://lake.example/data/sales/a", "table"),
                   (3, "https://lake.example/data/sales/b", "table"),
                   (5, "https://lake.example/data/sales/b", "table")]


def test_fold_and_ace_build(spark):
    rules = spark.createDataFrame([("select", "r"), ("read", "r"), ("update", "w"), ("write", "w"), ("all", "r"),
                                   ("all", "w"), ("all", "x"), ("read", "r")], "access_name string, acl_letter string")
    items = spark.createDataFrame([
        ("r", 1, 0, ["u1"], [], ["select"]), ("r", 1, 1, [], ["g1"], ["update", "READ"]),
        ("r", 1, 2, ["u2"], ["g1"], ["all"]), ("r", 1, 3, ["u1"], [], ["create"])],
        "repository_name string, id long, item int, users array<string>, groups array<string>, perms array<string>")
    folded = grants.fold(items, rules)
    assert sorted(tuple(r) for r in folded.select("item", "rwx").collect()) == [
        (0, "r--"), (1, "rw-"), (2, "rwx"), (3, "---")]
    assert [r[0] for r in grants.fold(items.where("item = 0"), rules, add_execute=True).select("rwx").collect()] == [
        "r-x"]
    ps = spark.createDataFrame([("r", 1, 0, "user", "o1"), ("r", 1, 2, "group", "g9"), ("r", 1, 2, "user", "o2")],
                               "repository_name string, id long, item int, principal_type string, oid string")
    aces = {r["item"]: (r["acentry_modify"], r["acentry_remove"]) for r in grants.ace_build(items, folded, ps).collect()}
    assert aces[0] == ("user:o1:r--,default:user:o1:r--", "user:o1,default:user:o1")
    assert aces[2][0] == "user:o2:rwx,default:user:o2:rwx,group:g9:rwx,default:group:g9:rwx"
    assert aces[1] == ("", "")


def test_exclusion_and_resolution(spark):
    # Made-up directory entries and names for the test.
    rules = spark.createDataFrame([("U", "admin"), ("u", "Admin "), ("G", "public"), ("G", "Public")],
                                  "type string, identifier string")
    items = spark.createDataFrame([("r", 1, 0, ["ADMIN"], ["public"], ["select"]),
                                   ("r", 1, 1, ["ann", "admin"], [], ["select"]), ("r", 1, 2, [], [], [])],
                                  "repository_name string, id long, item int, users array<string>, "
                                  "groups array<string>, perms array<string>")
    ex = {r["item"]: r for r in principals.exclusion(items, rules).collect()}
    assert ex[0]["all_excluded"] and ex[0]["excluded"] == ["ADMIN", "public"]
    assert ex[1]["users"] == ["ann"] and not ex[1]["all_excluded"]
    assert not ex[2]["all_excluded"]
    directory = spark.createDataFrame([("o2", "user", "Ann@corp.example "), ("o1", "user", "ann"),
                                       ("o3", "group", "Ops"), ("o4", "user", "annabel@corp.example")],
                                      "oid string, principal_type string, name string")
    names = spark.createDataFrame([("user", "ann"), ("user", "ANN@corp.example"), ("group", "ops"), ("user", "anna")],
                                  "principal_type string, principal string")
    got = {(r[0], r[1]): r[2] for r in principals.resolve(names, directory).collect()}
    assert got == {("user", "ann"): "o1", ("user", "ANN@corp.example"): "o2", ("group", "ops"): "o3",
                   ("user", "anna"): None}
