"""Loading the delivered tables from a data folder (one parquet per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.scalar import parse_compact_date
from obsflow.operators.clean import sentinel_to_null
from obsflow.presets import PRODUCTION_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A delivered table by name; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production rows with NULL for every missing spelling and ``sample_date`` parsed."""
    df = sentinel_to_null(read_table(spark, data_dir, "production").select(*PRODUCTION_COLUMNS))
    return df.withColumn("sample_date", parse_compact_date("yymmdd_in"))


def bottle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottle rows with NULL for every missing spelling and ``sample_date`` parsed."""
    df = sentinel_to_null(read_table(spark, data_dir, "bottle"))
    return df.withColumn("sample_date", parse_compact_date("yyyymmdd"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def variable_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "variable_units").select("name", "unit", "source")


def pigment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw pigment text, one row per delivered line: file, line_no, line."""
    return read_table(spark, data_dir, "pigment_lines").select("file", "line_no", "line")


def with_station_from_file(df: DataFrame, file_col: str = "file") -> DataFrame:
    return df.withColumn("station", F.regexp_extract(F.col(file_col), r"station_(\d+)", 1)
                         .try_cast("long"))
