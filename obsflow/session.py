"""Session helpers: shared scratch space and lineage cuts.

Intermediate tables and checkpoints go to the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs "
            "that stage tables or cut lineage")
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the scratch folder for one run of one job."""
    return f"{scratch_dir(spark)}/obsflow/{job}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir(spark))
    return df.checkpoint(eager=True)


_MEMO: dict[str, dict] = {}


def memo(spark: SparkSession) -> dict:
    """Per-application store of what was materialised, keyed by job and data folder."""
    return _MEMO.setdefault(spark.sparkContext.applicationId, {})


def forget_staged(spark: SparkSession) -> None:
    """Drop the session's record of staged tables, so the next jobs recompute them."""
    _MEMO.pop(spark.sparkContext.applicationId, None)


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Name, size and time of change of every table in a data folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    tables = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(folder)
    return tuple((t.getPath().getName(), t.getLen(), t.getModificationTime()) for t in tables)


def staged(spark: SparkSession, key: str, build, partition_by: list[str] | None = None) -> DataFrame:
    """Materialise ``build()`` once per session as parquet in the shared scratch folder.

    ``key`` is "name|data folder".  Later calls with the same key in the same
    application read the written table back while the folder's tables are unchanged, so a chain of jobs (matching, trimming, cleaning, holdouts) is computed
    once and each later stage starts from stored rows with a short lineage.
    """
    store = memo(spark)
    entry = ("staged", key, input_version(spark, key.split("|", 1)[1]))
    path = store.get(entry)
    if path is None:
        df = build()
        path = new_run_dir(spark, key.split("|")[0])
        if partition_by:
            # Rebalance on the partition columns: adaptive execution coalesces small and splits
            # skewed partitions, so each value gets a few files of the advisory size rather than
            # one small file per task and value.
            df = df.hint("rebalance", *partition_by)
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        store[entry] = path
    return spark.read.parquet(path)
