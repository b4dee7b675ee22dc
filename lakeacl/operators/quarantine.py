"""Records that the sync jobs cannot read, with their text as stored, so that their owners can mend them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeacl.functions.text import whole_json
from lakeacl.operators.changes import CHANGE_KEY


def _records(rows: DataFrame, source: str, key: Column, text: str) -> DataFrame:
    return rows.select(F.lit(source).alias("source"), key.cast("string").alias("record_key"), F.col(text).alias("raw_text"))


def unreadable_images(changes: DataFrame) -> DataFrame:
    """Change images whose permission list is present but is not a JSON list of objects."""
    items = whole_json("perm_map_list", "array<map<string,string>>", single_quotes=True)
    readable = items.isNotNull() & ~F.exists(items, lambda item: item.isNull())
    bad = changes.where(F.col("perm_map_list").isNotNull() & ~readable).dropDuplicates(CHANGE_KEY)
    return _records(bad, "policy_changes", F.concat_ws(":", "seq", "op"), "perm_map_list")


def unreadable_dead_letters(events: DataFrame) -> DataFrame:
    """Dead-letter events whose message names no transaction."""
    named = whole_json("message", "id BIGINT")["id"]
    bad = events.where((F.col("kind") == "dead_letter") & named.isNull()).dropDuplicates(["event_id"])
    return _records(bad, "txn_events", F.col("event_id"), "message")


def unreadable_work_items(ledger: DataFrame) -> DataFrame:
    """Ledger rows whose included principals are not a JSON object."""
    bad = ledger.where(whole_json("principals_included", "map<string,string>").isNull()).dropDuplicates(["txn_id"])
    return _records(bad, "txn_ledger", F.col("txn_id"), "principals_included")


def unreadable(changes: DataFrame, events: DataFrame, ledger: DataFrame) -> DataFrame:
    """``source, record_key, raw_text`` of every unreadable record; repeated deliveries count once."""
    return unreadable_images(changes).unionByName(unreadable_dead_letters(events)).unionByName(unreadable_work_items(ledger))
