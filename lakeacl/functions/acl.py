"""ACL text: entries, permission masks and access-control entry strings.

An ACL is a comma list such as ``user::rwx,user:OID:r-x,default:group:OID:rw-,mask::rwx``.
Named entries carry an object id; unnamed owner, group, mask and other entries do not.
Permissions are carried as an integer mask (r=4, w=2, x=1) and rendered as ``rwx`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ACL letters and their bits.
LETTER_BITS = {"r": 4, "w": 2, "x": 1}

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_entries(df: DataFrame, text_col: str, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per named user or group entry of an ACL or acentry text.

    Adds the trimmed ``entry`` text, ``scope`` ('access' or 'default'), ``principal_type``,
    ``oid`` and ``perm`` (the text after the oid, null when absent, as in remove entries).
    Entries are split on ':' rather than matched by a regular expression, which halves
    the parsing cost. A null text gives no rows.
    """
    pos_cols = ["entry_pos"] if with_pos else []
    exploded = df.select(*keep, F.posexplode(F.split(F.col(text_col), ",")).alias("entry_pos", "entry"))
    e = F.trim(F.col("entry"))
    parts = F.split(e, ":")
    off = F.when(F.get(parts, 0) == "default", 1).otherwise(0)
    n = F.size(parts) - off
    parsed = exploded.select(
        *keep, *pos_cols, e.alias("entry"),
        F.when(off == 1, "default").otherwise("access").alias("scope"),
        F.get(parts, off).alias("principal_type"),
        F.get(parts, off + 1).alias("oid"),
        F.when(n == 3, F.get(parts, off + 2)).alias("perm"),
        n.alias("n_parts"))
    return (parsed.where(F.col("principal_type").isin("user", "group") & (F.col("oid") != "")
                         & F.col("n_parts").isin(2, 3)).drop("n_parts"))


def named_entries(acl) -> Column:
    """Array of ``scope, principal_type, oid, perm`` of an ACL's named entries, of any principal type.

    The text is parsed within its row; a null text gives null.
    """
    parts = F.transform(F.split(_col(acl), ","), lambda e: F.split(F.trim(e), ":"))
    scoped = F.transform(parts, lambda p: F.when(F.get(p, 0) == "default", p).otherwise(F.concat(F.array(F.lit("access")), p)))
    named = F.filter(scoped, lambda p: (F.size(p) == 4) & (F.get(p, 2) != ""))
    return F.transform(named, lambda p: F.struct(*[F.get(p, k).alias(name) for k, name in enumerate(("scope", "principal_type", "oid", "perm"))]))


def perm_mask(perm) -> Column:
    """Mask of the letters r, w and x present in a permission text."""
    p = _col(perm)
    return sum((F.when(F.instr(p, letter) > 0, F.lit(bit)).otherwise(F.lit(0))
                for letter, bit in LETTER_BITS.items()), F.lit(0))


def letter_mask(letter) -> Column:
    """Mask of one ACL letter; 0 for anything else."""
    lt = F.lower(F.trim(_col(letter)))
    return (F.when(lt == "r", 4).when(lt == "w", 2).when(lt == "x", 1).otherwise(0))


def rwx(mask) -> Column:
    """Three-letter permission text of a mask, such as ``r-x``."""
    m = _col(mask)
    return F.concat(F.when((m.bitwiseAND(4)) > 0, "r").otherwise("-"),
                    F.when((m.bitwiseAND(2)) > 0, "w").otherwise("-"),
                    F.when((m.bitwiseAND(1)) > 0, "x").otherwise("-"))


def mask_letters(mask) -> Column:
    """Array of the letters set in a mask, in r, w, x order."""
    m = _col(mask)
    return F.filter(F.array(*[F.when(m.bitwiseAND(bit) > 0, F.lit(letter))
                              for letter, bit in LETTER_BITS.items()]), lambda x: x.isNotNull())


def ace_text(principal_type, oid, perm=None) -> Column:
    """``type:oid:perm,default:type:oid:perm``, or without ``:perm`` for removals."""
    core = F.concat(_col(principal_type), F.lit(":"), _col(oid))
    if perm is not None:
        core = F.concat(core, F.lit(":"), _col(perm))
    return F.concat(core, F.lit(",default:"), core)
