"""URL filters as of the time of capture.

Block lists change: an entry is added, taken off and perhaps added again. Its dated changes
become validity intervals, and each capture is judged by the entries in force when it was
fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Host of a URL in lower case, without user, port and final dot.
HOST = r"regexp_extract(lower(trim(url)), '^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\\.?(?:[:/?#]|$)', 1)"
#: Path without query, fragment and final slash.
PATH = r"regexp_extract(trim(url), '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*?)/?(?:[?#]|$)', 1)"
#: The host and every domain above it, and the full address without scheme and query.
ENTRIES = """array_distinct(concat(
    transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.')),
    array(concat(host, path))))"""


def validity(changes: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` (null: still in force) from dated changes.

    ``changes`` has ``list``, ``entry`` (a domain, or host and path), ``changed_at`` and
    ``listed`` (true: added, false: taken off). Changes that alter nothing merge into the
    interval before them; of two at the same time the addition counts. Rows with a null are
    ignored, and repeated rows count once.
    """
    distinct = (changes.where("list is not null and entry is not null and changed_at is not null and listed is not null")
                .groupBy("list", F.lower("entry").alias("entry"), "changed_at").agg(F.max("listed").alias("listed")))
    entry = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = distinct.withColumn("was", F.lag("listed", 1, False).over(entry)).where("listed <> was")
    return (turns.withColumn("until", F.lead("changed_at").over(entry)).where("listed")
            .select("list", "entry", F.col("changed_at").alias("since"), "until"))


def judge(captures: DataFrame, changes: DataFrame, salts: int = 32) -> DataFrame:
    """``captures`` (``url``, ``fetched_at`` and others) with ``blocked`` and ``matches``.

    ``matches`` lists the entries (list, entry) in force at ``fetched_at``, sorted; an entry
    covers its domain with all subdomains, or one address. All captures stay. A null or
    malformed url and a null time match nothing. Captures are matched once for each distinct
    pair of url and time, so repeated captures cost one lookup. Most captures ask for a few
    names, such as ``com`` or a very large host. These lookups are dealt over ``salts`` keys,
    each with its own copy of the lists, which are small beside the captures.
    """
    seen = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = (seen.withColumn("host", F.expr(HOST)).withColumn("path", F.expr(PATH)).where("host <> ''")
             .select("url", "fetched_at", F.explode(F.expr(ENTRIES)).alias("asked")).withColumn("asked", F.lower("asked"))
             .withColumn("salt", F.pmod(F.xxhash64("url", "fetched_at"), F.lit(salts)).cast("int")))
    lists = validity(changes).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    active = (F.col("asked") == F.col("entry")) & (F.col("salt") == F.col("copy")) & (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = (asked.join(lists, active).groupBy("url", "fetched_at")
             .agg(F.sort_array(F.collect_set(F.struct("list", "entry"))).alias("found")))
    rows = captures.select(F.struct("*").alias("row"), "url", "fetched_at").join(found, ["url", "fetched_at"], "left")
    return rows.select(*[F.col("row")[c].alias(c) for c in captures.columns if c not in ("blocked", "matches")],
                       F.col("found").isNotNull().alias("blocked"), F.coalesce("found", F.expr("cast(array() as array<struct<list:string,entry:string>>)")).alias("matches"))
