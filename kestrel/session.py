"""Session settings and the shared work folder that jobs write their tables to.

Jobs that must survive lost executors cut lineage by writing a table (or a
DataFrame checkpoint) into the folder that the cluster names in
``spark.checkpoint.dir``.  The folder is read from the session; nothing here
picks a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment is expected to carry; ``configure`` applies them to an
# existing session without touching the ones that cannot change at runtime.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply adaptive execution, skew-join handling and a UTC session clock."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder to write "
            "their tables and checkpoints to"
        )
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared root."""
    return f"{checkpoint_root(spark)}/kestrel/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage: later stages restart from the written files
    instead of recomputing the plan when an executor is lost.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # a table without rows may have no file to take the schema from
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder (never a local one)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
