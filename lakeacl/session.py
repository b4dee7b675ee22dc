"""Session settings and the shared folder for checkpoints and job state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. AQE re-plans joins at run time: it turns a join into
# a broadcast only when the measured shuffle size is under the threshold, splits skewed
# partitions of sort-merge joins, and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.sources.fileCompressionFactor": "50",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "lakeacl",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings and the UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def expect_compressed(spark: SparkSession) -> None:
    """Let the session estimate stored tables at their size in memory, unless it has an estimate of its own.

    Paths, principals and ACL texts repeat so much that Parquet stores them in a fiftieth of the memory
    that their rows take. Judged by the size of their files, tables of a gigabyte would be broadcast.
    """
    name = "spark.sql.sources.fileCompressionFactor"
    if float(spark.conf.get(name)) == 1:
        spark.conf.set(name, RECOMMENDED_CONF[name])


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written state, as the cluster names it.

    Reads ``spark.checkpoint.dir`` from the session. Only a local session without that
    setting gets a fresh folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    app = sc.applicationId
    if app not in _LOCAL_DIRS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        _LOCAL_DIRS[app] = tempfile.mkdtemp(prefix="lakeacl-")
    return _LOCAL_DIRS[app]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared folder and read it back.

    Cuts the lineage of a table that several later steps read, so the plan above it runs
    once (a single job), a lost executor re-reads files instead of recomputing, and the
    optimizer sees the real size of the written table when it chooses join strategies.
    """
    path = new_run_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
