"""Text helpers: trimming, comma lists, path-list text and permission-list JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c) -> Column:
    """Trimmed text; empty text and 'nan' in any case become null."""
    t = F.trim(_col(c))
    return F.when((t == "") | (F.lower(t) == "nan"), F.lit(None).cast("string")).otherwise(t)


def comma_list(c, lower: bool = False) -> Column:
    """Split on commas and trim each element; empty elements are dropped."""
    parts = F.transform(F.split(_col(c), ","), lambda x: F.trim(x))
    if lower:
        parts = F.transform(parts, lambda x: F.lower(x))
    return F.filter(parts, lambda x: x != "")


def path_list(c) -> Column:
    """Elements of list text such as ``path=[a, b]`` or ``['a', 'b']``.

    A leading ``path=``, one leading ``[`` and one trailing ``]`` are removed where
    present, so a missing closing bracket is tolerated. Each element is trimmed and loses
    one pair of surrounding quotes; empty elements are dropped. Null text gives null.
    """
    s = F.regexp_replace(_col(c), r"^path=", "")
    s = F.regexp_replace(s, r"^\[", "")
    s = F.regexp_replace(s, r"\]$", "")
    items = F.transform(F.split(s, ","),
                        lambda x: F.regexp_replace(F.trim(x), r"""^(['"])(.*)\1$""", "$2"))
    return F.filter(items, lambda x: x != "")


PERM_MAP_JSON = T.ArrayType(T.StructType([
    T.StructField("userList", T.ArrayType(T.StringType()), True),
    T.StructField("groupList", T.ArrayType(T.StringType()), True),
    T.StructField("permList", T.ArrayType(T.StringType()), True),
]))


def perm_map_json(c) -> Column:
    """Permission items parsed from JSON text with single or double quotes.

    The result has the same field names as the page tables (``user_list``, ``group_list``,
    ``perm_list``). Text that does not parse gives null.
    """
    parsed = F.from_json(_col(c), PERM_MAP_JSON, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    return F.transform(parsed, lambda it: F.struct(it["userList"].alias("user_list"),
                                                   it["groupList"].alias("group_list"),
                                                   it["permList"].alias("perm_list")))


def whole_json(c, schema: str, single_quotes: bool = False) -> Column:
    """Text parsed as ``schema``, or null unless all of it is one JSON value of that type.

    Spark's parser ignores what follows the first value. So the text is also read as the first of
    two list elements, the second being its own hash: anything after the value displaces that one.
    """
    text, options = _col(c), {"allowSingleQuotes": str(single_quotes).lower()}
    mark = F.xxhash64(text).cast("string")
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "array<string>", options)
    return F.when((F.size(pair) == 2) & (F.get(pair, 1) == mark), F.from_json(text, schema, options))


def names(arr, lower: bool = False) -> Column:
    """Trimmed, non-empty elements of a possibly null string array."""
    items = F.transform(F.coalesce(_col(arr), F.array().cast("array<string>")), lambda x: F.trim(x))
    if lower:
        items = F.transform(items, lambda x: F.lower(x))
    return F.filter(items, lambda x: x.isNotNull() & (x != ""))


def sorted_set(arr) -> Column:
    """Sorted distinct elements of an array."""
    return F.array_sort(F.array_distinct(_col(arr)))
