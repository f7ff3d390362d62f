"""CSV and parquet staging of intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, null_token: str = "") -> str:
    """Headered CSV with NULL written as ``null_token``; row_id travels with the rows."""
    (df.write.mode("overwrite").option("header", True).option("nullValue", null_token)
     .option("emptyValue", null_token).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headered CSV with a declared schema, or inferred types when none is given."""
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Persist a table as parquet, optionally partitioned (for pruning on read)."""
    if partition_by:
        # Rebalanced on the partition columns, so each value is written as a few files of the
        # advisory size (skewed values split, small ones coalesced) instead of one per task.
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
