"""Lake URL expressions: location rewrite, URL parts, depth and ancestors.

Path containment is tested on whole segments: ``/a/b1`` is not below ``/a/b``. Instead of a
``startswith`` join, which Spark can only run as a nested loop, every URL is expanded into
itself and its ancestors and joined by equality; that costs rows times depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default lake folder that replaces the HDFS warehouse root.
DEFAULT_BASE_URL = "https://lake01.dfs.core.example/warehouse"

_ABFS = r"^abfss?://([^@/]+)@([^/]+)(/.*)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rewrite_location(location, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Metastore location to lake https URL, or null.

    ``abfs[s]://C@H/P`` becomes ``https://H/C/P``; an ``hdfs://`` location holding
    ``/warehouse`` becomes ``base_url`` plus what follows its first ``/warehouse``.
    Trailing slashes are stripped first, so the URL never ends in ``/``.
    """
    loc = F.regexp_replace(_col(location), "/+$", "")
    base = base_url.rstrip("/")
    wh = F.instr(loc, "/warehouse")
    return (F.when(loc.rlike(_ABFS),
                   F.concat(F.lit("https://"), F.regexp_extract(loc, _ABFS, 2), F.lit("/"),
                            F.regexp_extract(loc, _ABFS, 1), F.regexp_extract(loc, _ABFS, 3)))
            .when(loc.startswith("hdfs://") & (wh > 0),
                  F.concat(F.lit(base), F.substring(loc, wh + F.lit(len("/warehouse")), 1 << 30)))
            .otherwise(F.lit(None).cast("string")))


def depth(url) -> Column:
    """Number of '/' characters in the URL."""
    u = _col(url)
    return F.length(u) - F.length(F.regexp_replace(u, "/", ""))


def ancestors(url) -> Column:
    """The URL and each ancestor on whole segments, from ``https://host`` down to itself."""
    u = _col(url)
    n = depth(u) + 1
    return F.when(n >= 3, F.transform(F.sequence(F.lit(3), n), lambda i: F.call_function("substring_index", u, F.lit("/"), i)))


def strict_ancestors(url) -> Column:
    """Ancestors on whole segments, without the URL itself."""
    u = _col(url)
    n = depth(u)
    return F.when(n >= 3, F.transform(F.sequence(F.lit(3), n), lambda i: F.call_function("substring_index", u, F.lit("/"), i)))


def parent(url) -> Column:
    """The URL without its last segment."""
    u = _col(url)
    return F.substring(u, F.lit(1), F.length(u) - F.length(F.substring_index(u, "/", -1)) - 1)


_LAKE_URL = r"^https://([^/]*)/([^/]*)(/(.*))?$"


def url_parts(url) -> dict[str, Column]:
    """Host, account, container and directory of ``https://HOST/CONTAINER/REST``."""
    u = _col(url)
    host = F.regexp_extract(u, _LAKE_URL, 1)
    return {
        "host": host,
        "account": F.substring_index(host, ".", 1),
        "container": F.regexp_extract(u, _LAKE_URL, 2),
        "directory": F.regexp_extract(u, _LAKE_URL, 4),
    }
