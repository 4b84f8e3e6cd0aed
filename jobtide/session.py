"""Session conventions: UTC time, a shared working folder, and small scalar lookups.

Jobs write intermediate and output tables under the folder the cluster
names in `spark.checkpoint.dir` (shared storage, so a lost executor never
takes data with it).  Only a local session without that setting gets a
fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    All times are UTC (date parts, windows, rendering).  Constraint
    propagation is switched off: the JSON normalisation builds wide
    projections, and inferring constraints over them costs the optimizer
    minutes while adding no useful filter.  JSON values stored between two
    steps are read back whole, so Parquet files don't get columns for their
    fields, which cost time to find, write and put together again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.variant.inferShreddingSchema", "false")


def workspace(spark: SparkSession) -> str:
    """The shared working folder: `spark.checkpoint.dir`, or a new local folder for local sessions."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="jobtide-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of a job under the workspace."""
    return os.path.join(workspace(spark), "jobtide", job, uuid.uuid4().hex)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write `df` once as Parquet under the workspace and return the table read back.

    This cuts lineage where one intermediate result feeds several outputs.
    Unlike `checkpoint()`, which computes its input once for the action and
    again for the checkpoint files, the rows are computed exactly once; and
    the folder is on the shared workspace, so losing an executor loses
    nothing.
    """
    path = os.path.join(run_folder(df.sparkSession, "materialized"), label)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate (e.g. a max over a column)."""
    row = df.first()
    return None if row is None else row[0]


def local_session(app: str = "jobtide", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests, examples, timing runs)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Parsing and tagging cost CPU per record, not per byte: let adaptive
        # execution keep small shuffles spread over the task slots.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
