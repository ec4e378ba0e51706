"""Session settings the jobs rely on.

The jobs compare timestamps as UTC instants, run with adaptive query
execution so that small lookup sides become broadcast joins and skewed
partitions are split at run time, and cut lineage into the shared
checkpoint folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings applied to every session the library builds or is handed.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Dynamic overwrite replaces only the partitions a write touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "metaweave", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests.

    The web UI stays off. A checkpoint folder is set only when the caller
    passes one and the session does not already name one.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_folder(spark, required=False):
        # spark.checkpoint.dir is fixed when the context starts; a folder for a
        # context started without one is given to the context itself.
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint, and keeps retried tasks from recomputing long lineages.
    """
    spark = df.sparkSession
    folder = checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def landed_copy(df: DataFrame) -> DataFrame:
    """``df`` as a new table below the shared checkpoint folder.

    Like a checkpoint it survives the loss of executors. Unlike one, readers
    take only the columns they use, and the planner knows its true size, so it
    can broadcast a small table and leave the other side of a join in place.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/landed/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
