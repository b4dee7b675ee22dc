"""Table writers used by the jobs.

State is plain Parquet. Tables a run rebuilds are replaced whole; logs a run adds to are
partitioned by run (or version, or audit time), so a rerun of the same run replaces only its
own partition and a replayed micro-batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table (staging, metastore copies, grant snapshot, current state)."""
    df.write.mode("overwrite").parquet(path)


def append_run(df: DataFrame, path: str, column: str, value: int | str) -> None:
    """Add the rows of run ``value`` to a log table partitioned by ``column``.

    Only that run's partition is written, so a rerun replaces it, also when it has no rows.
    """
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_messages(messages: DataFrame, path: str) -> None:
    """Queue messages as JSON text files, one message per line."""
    messages.select("message").write.mode("overwrite").text(path)


def stamp(df: DataFrame, at: str, column: str = "audit_timestamp") -> DataFrame:
    """Adds a fixed timestamp to every row."""
    return df.withColumn(column, F.to_timestamp(F.lit(at)))
