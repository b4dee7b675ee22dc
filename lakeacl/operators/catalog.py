"""Metastore operators: database patterns, locations, table scopes and catalog lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import comma_list
from lakeacl.functions.urls import DEFAULT_BASE_URL, ancestors, rewrite_location

KEY = ["repository_name", "id"]


def metastore_catalog(dbs: DataFrame, tbls: DataFrame, sds: DataFrame) -> DataFrame:
    """One row per table of a known database, with its database and storage location."""
    d = dbs.select("db_id", F.col("name").alias("db_name"), "db_location_uri")
    s = sds.select("sd_id", "location")
    return (tbls.select("tbl_id", "db_id", "sd_id", "tbl_name", "tbl_type")
            .join(d, "db_id").join(s, "sd_id", "left")
            .select("tbl_id", "db_id", "db_name", "db_location_uri", "tbl_name", "tbl_type", "location"))


def location_urls(dbs: DataFrame, sds: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each distinct database or table location with its lake URL (null if it has none)."""
    locs = (dbs.select(F.col("db_location_uri").alias("location"))
            .unionByName(sds.select("location"))
            .where(F.col("location").isNotNull()).distinct())
    return locs.select("location", rewrite_location("location", base_url).alias("url"))


def expand_databases(policies: DataFrame, dbs: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Split each policy's database list into single names, resolving patterns.

    Elements are trimmed and lower-cased; a bare ``*`` matches every database, ``x*``
    every name starting with ``x`` (``_`` is a literal), anything else only itself.
    Patterns are matched by an equality join against every prefix of every database
    name, so no nested-loop join is needed. Returns ``key, db_name, known``.
    """
    names = dbs.select(F.lower(F.col("name")).alias("db_name")).distinct()
    elems = (policies.select(*key, F.explode(comma_list("databases", lower=True)).alias("elem"))
             .withColumn("is_pattern", F.col("elem").endswith("*")))
    literal = (elems.where(~F.col("is_pattern"))
               .join(names.withColumn("known", F.lit(True)), F.col("elem") == F.col("db_name"), "left")
               .select(*key, F.col("elem").alias("db_name"), F.coalesce("known", F.lit(False)).alias("known")))
    prefixes = names.select("db_name", F.explode(F.sequence(F.lit(0), F.length("db_name"))).alias("n")) \
                    .select("db_name", F.expr("substring(db_name, 1, n)").alias("prefix"))
    patterns = (elems.where(F.col("is_pattern"))
                .select(*key, F.expr("substring(elem, 1, length(elem) - 1)").alias("prefix"))
                .join(prefixes, "prefix")
                .select(*key, "db_name", F.lit(True).alias("known")))
    return literal.unionByName(patterns).groupBy(*key, "db_name").agg(F.max("known").alias("known"))


def database_lists(policies: DataFrame, key: list[str] = KEY) -> DataFrame:
    """``key, db_list``: the database names and patterns of each policy as one text.

    Many policies have the same list, so it is resolved once for each text (``listed_databases``).
    """
    return policies.groupBy(*key).agg(F.array_join(F.array_sort(F.collect_set("databases")), ",").alias("db_list"))


def listed_databases(lists: DataFrame, dbs: DataFrame) -> DataFrame:
    """``db_list, db_name, known`` of each distinct ``db_list``, as ``expand_databases`` resolves it."""
    return expand_databases(lists.select("db_list").distinct().withColumn("databases", F.col("db_list")), dbs, ["db_list"])


def matching(name: F.Column) -> F.Column:
    """All elements of a database list that match the lower-cased ``name``: the name itself and each pattern on a start of it."""
    starts = F.transform(F.sequence(F.lit(0), F.length(name)), lambda n: F.call_function("substring", name, F.lit(1), n))
    return F.array_distinct(F.concat(F.array(name), F.transform(starts, lambda x: F.concat(x, F.lit("*")))))


def known_lists(lists: DataFrame, dbs: DataFrame) -> DataFrame:
    """Each distinct ``db_list`` that names a known database, found without a row for each database that it matches."""
    elements = dbs.select(F.explode(matching(F.lower("name"))).alias("elem")).distinct()
    return (lists.select("db_list", F.explode(comma_list("db_list", lower=True)).alias("elem"))
            .join(elements, "elem", "left_semi").select("db_list").distinct())


def with_databases(policies: DataFrame, dbs: DataFrame) -> DataFrame:
    """``policies`` with the sorted known names of their ``db_list`` as ``db_names``."""
    names = listed_databases(policies, dbs).where("known").groupBy("db_list").agg(F.sort_array(F.collect_list("db_name")).alias("db_names"))
    return policies.join(names, "db_list")


def database_locations(expanded: DataFrame, dbs: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Known names, their stored locations and the unknown names of each policy, sorted."""
    d = dbs.select(F.lower("name").alias("db_name"), "db_location_uri")
    j = expanded.join(d, "db_name", "left")
    return j.groupBy(*key).agg(
        F.sort_array(F.collect_list(F.when(F.col("known"), F.col("db_name")))).alias("db_names"),
        F.sort_array(F.collect_list(F.when(F.col("known"), F.col("db_location_uri")))).alias("paths"),
        F.sort_array(F.collect_list(F.when(~F.col("known"), F.col("db_name")))).alias("unknown"),
    )


def policy_tables(policies: DataFrame, dbs: DataFrame, tbls: DataFrame, sds: DataFrame,
                  key: list[str] = KEY) -> DataFrame:
    """Every table, with its location, of the databases of each policy scoped to named tables."""
    p = (policies.where(F.col("tables") != "*")
         .select(*key, F.explode("db_names").alias("db_name")))
    d = dbs.select("db_id", F.lower("name").alias("db_name"))
    t = tbls.select("db_id", "sd_id", "tbl_name")
    return (p.join(d, "db_name").join(t, "db_id").join(sds.select("sd_id", "location"), "sd_id", "left")
            .select(*key, "db_name", "tbl_name", "location"))


def table_scope(policies: DataFrame, dbs: DataFrame, tbls: DataFrame, sds: DataFrame,
                base_url: str = DEFAULT_BASE_URL, key: list[str] = KEY) -> DataFrame:
    """Target lake folders of each policy from ``db_names``, ``tables`` and ``table_type``.

    Inclusion of ``*``: the database folders. Inclusion of a list: the listed tables,
    found by an equality join on (database, name). Exclusion of a list: every other table
    of those databases, by an anti join. Exclusion of ``*``: nothing. Only a first
    element ``*`` is a wildcard, a null ``table_type`` means Inclusion and null ``tables`` reach nothing. Returns
    ``key, url, level``, one row per distinct URL.
    """
    tl = F.transform(F.split(F.col("tables"), ","), lambda x: F.trim(x))
    p = (policies.select(*key, F.explode("db_names").alias("db_name"),
                         tl.alias("tlist"),
                         F.when(F.col("table_type") == "Exclusion", "Exclusion").otherwise("Inclusion")
                         .alias("mode"))
         .withColumn("wildcard", F.coalesce(F.get(F.col("tlist"), 0) == "*", F.lit(False))))
    d = dbs.select("db_id", F.lower("name").alias("db_name"), "db_location_uri")
    db_level = (p.where(F.col("wildcard") & (F.col("mode") == "Inclusion")).join(d, "db_name")
                .select(*key, "db_name", rewrite_location("db_location_uri", base_url).alias("url"),
                        F.lit("database").alias("level")))
    tables = (tbls.select("db_id", "sd_id", "tbl_name")
              .join(sds.select("sd_id", "location"), "sd_id", "left").join(d.select("db_id", "db_name"), "db_id")
              .select("db_name", "tbl_name", "location"))
    listed = p.where(~F.col("wildcard")).select(*key, "db_name", "mode", F.explode("tlist").alias("tbl_name"))
    included = (listed.where(F.col("mode") == "Inclusion").join(tables, ["db_name", "tbl_name"])
                .select(*key, "db_name", "location"))
    excl_pol = p.where(F.col("tlist").isNotNull() & ~F.col("wildcard") & (F.col("mode") == "Exclusion")).select(*key, "db_name").distinct()
    excluded = (excl_pol.join(tables, "db_name")
                .join(listed.where(F.col("mode") == "Exclusion").select(*key, "db_name", "tbl_name"),
                      [*key, "db_name", "tbl_name"], "left_anti")
                .select(*key, "db_name", "location"))
    tbl_level = (included.unionByName(excluded)
                 .select(*key, "db_name", rewrite_location("location", base_url).alias("url"),
                         F.lit("table").alias("level")))
    return (db_level.unionByName(tbl_level).where(F.col("url").isNotNull())
            .groupBy(*key, "url").agg(F.min("level").alias("level"), F.min("db_name").alias("db_name")))


def with_places(groups: DataFrame, dbs: DataFrame, tbls: DataFrame, sds: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """The ``group`` of each row of ``groups`` (``db_list, tables, table_type``) that ``table_scope`` gives any place.

    Tables are counted once for each database name or pattern in use, so a pattern on all databases
    forms no row for each of them. An exclusion leaves a place where more tables are found than it lists.
    """
    tl = F.transform(F.split("tables", ","), lambda x: F.trim(x))
    p = (groups.select("group", F.explode(comma_list("db_list", lower=True)).alias("elem"), tl.alias("tlist"),
                       (F.col("table_type") == "Exclusion").alias("excludes"))
         .withColumn("wildcard", F.coalesce(F.get(F.col("tlist"), 0) == "*", F.lit(False))))
    matched = (dbs.select("db_id", rewrite_location("db_location_uri", base_url).isNotNull().alias("located"),
                          F.explode(matching(F.lower("name"))).alias("elem"))
               .join(p.select("elem").distinct(), "elem", "left_semi"))
    whole = p.where("wildcard and not excludes").join(matched.where("located"), "elem", "left_semi")
    located = sds.where(rewrite_location("location", base_url).isNotNull()).select("sd_id")
    found = (tbls.join(located, "sd_id").groupBy("db_id", "tbl_name").count().join(matched, "db_id")
             .groupBy("elem", "tbl_name").agg(F.sum("count").alias("n")))
    listed = p.where("not wildcard").select("group", "elem", "excludes", F.explode("tlist").alias("tbl_name")).distinct().join(found, ["elem", "tbl_name"])
    left_out = listed.where("excludes").groupBy("group", "elem").agg(F.sum("n").alias("out"))
    rest = (p.where("tlist is not null and not wildcard and excludes").join(found.groupBy("elem").agg(F.sum("n").alias("n")), "elem")
            .join(left_out, ["group", "elem"], "left").where("n > coalesce(out, 0)"))
    return whole.select("group").unionByName(listed.where("not excludes").select("group")).unionByName(rest.select("group")).distinct()


def table_search(dbs: DataFrame, tbls: DataFrame, text: str = "dim") -> DataFrame:
    """Tables of known databases whose name contains ``text`` ignoring case; all if empty."""
    t = tbls.select("db_id", "tbl_name", "tbl_type")
    if text:
        t = t.where(F.instr(F.lower("tbl_name"), text.lower()) > 0)
    return t.join(dbs.select("db_id", F.col("name").alias("db_name")), "db_id").select("db_name", "tbl_name", "tbl_type")


def partition_keys(dbs: DataFrame, tbls: DataFrame, sds: DataFrame, objects: DataFrame,
                   base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Partition column names of each table, from the smallest partition folder below it.

    Files are matched to table folders by an equality join on their ancestors; the
    smallest spec per table is a partial aggregation, so a huge table folder is reduced
    map-side before the shuffle.
    """
    cat = (metastore_catalog(dbs, tbls, sds).where(F.col("location").isNotNull())
           .select("db_name", "tbl_name", rewrite_location("location", base_url).alias("table_url"))
           .where(F.col("table_url").isNotNull()))
    parent = F.expr("substring(url, 1, length(url) - length(substring_index(url, '/', -1)) - 1)")
    folders = (objects.where(~F.col("is_dir")).select(parent.alias("folder"))
               .select("folder", F.explode(ancestors("folder")).alias("table_url")))
    spec = F.expr("substring(folder, length(table_url) + 2)")
    specs = (folders.join(cat.select("table_url").distinct(), "table_url", "left_semi")
             .select("table_url", spec.alias("spec"))
             .where((F.col("spec") != "") & F.forall(F.split("spec", "/"), lambda s: F.instr(s, "=") > 0)))
    first = specs.groupBy("table_url").agg(F.min("spec").alias("first_spec"))
    return (cat.join(first, "table_url")
            .select("db_name", "tbl_name", "first_spec",
                    F.transform(F.split("first_spec", "/"), lambda s: F.substring_index(s, "=", 1)).alias("keys")))
