"""Structured Streaming: match production rows as they arrive.

Production files landing in a folder are read as a stream with a declared schema;
bottle and pigment data are reference tables.  The reference tables are reduced
once to one row per station, date and depth and stored, so each micro-batch only
explodes its own rows into date bands and joins the stored candidates, pruned to
the batch's date range.

Each micro-batch is written to its own folder named by the batch id, replacing
what a replayed batch wrote before.  With the source offsets kept in the
checkpoint, a stop and restart resumes where it left off: no row is lost and no
row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions.scalar import parse_compact_date
from obsflow.operators.clean import sentinel_to_null
from obsflow.operators.match import within_bands
from obsflow.plans.matching import match_to_reduced, reduce_sources
from obsflow.presets import MATCH_COLUMNS, PRODUCTION_COLUMNS

PRODUCTION_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("row_id", "id", "station", "yymmdd_in", "yymmdd_out")]
    + [T.StructField(c, T.DoubleType()) for c in ("decy_in", "decy_out")]
    + [T.StructField(c, T.LongType()) for c in ("hhmm_in", "hhmm_out")]
    + [T.StructField(c, T.DoubleType()) for c in ("lat_in", "lat_out", "long_in", "long_out", "qf", "depth",
                                                  "pres", "prod_temp", "salt", "lt1", "lt2", "lt3", "dark",
                                                  "t0", "pp")]
    + [T.StructField("loaded_at", T.TimestampType())])


def stage_reference(pigment_rows: DataFrame, bottle_rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Reduce the reference tables once and store them, partitioned by year of the date key."""
    spark = pigment_rows.sparkSession
    out = []
    for name, reduced in zip(("pigments", "bottle"), reduce_sources(pigment_rows, bottle_rows)):
        target = f"{path}/{name}"
        (reduced.withColumn("_year", F.year("_band")).hint("rebalance", "_year")
         .write.mode("overwrite").partitionBy("_year").parquet(target))
        out.append(spark.read.parquet(target))
    return out[0], out[1]


def match_batch(batch: DataFrame, pig_reduced: DataFrame, bot_reduced: DataFrame) -> DataFrame:
    """Production rows of one batch (missing as NULL) with the thirteen matched columns."""
    prod = sentinel_to_null(batch.select(*PRODUCTION_COLUMNS)).withColumn(
        "sample_date", parse_compact_date("yymmdd_in"))
    span = prod.agg(F.min("sample_date").alias("lo"), F.max("sample_date").alias("hi")).first()
    if span["lo"] is not None:
        # Only candidates dated within a day of the batch can match; the year partitions prune the scan.
        lo, hi = F.date_sub(F.lit(span["lo"]), 1), F.date_add(F.lit(span["hi"]), 1)
        years = (F.col("_year") >= F.lit(span["lo"].year - 1)) & (F.col("_year") <= F.lit(span["hi"].year + 1))
        pig_reduced = pig_reduced.where(years & F.col("_band").between(lo, hi))
        bot_reduced = bot_reduced.where(years & F.col("_band").between(lo, hi))
        # Late rows stretch that range over years, of which they need a few days at their stations.
        pig_reduced, bot_reduced = (within_bands(r, prod, anchor_date="sample_date", cand_date="_band", keys=["station"])
                                    for r in (pig_reduced, bot_reduced))
    matches = match_to_reduced(prod, pig_reduced.drop("_year"), bot_reduced.drop("_year"))
    return prod.join(matches, "row_id", "left").select(*PRODUCTION_COLUMNS, *MATCH_COLUMNS)


def start_matching_stream(spark: SparkSession, source_dir: str, pig_reduced: DataFrame,
                          bot_reduced: DataFrame, sink_dir: str, checkpoint_dir: str, *,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream from ``source_dir`` into ``sink_dir``; progress lives in ``checkpoint_dir``.

    Files are taken oldest first, ``files_per_batch`` at a time.  With
    ``available_now`` the query processes what is there and stops; otherwise it
    keeps running until stopped.
    """
    stream = (spark.readStream.schema(PRODUCTION_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", False).parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (match_batch(batch, pig_reduced, bot_reduced).write.mode("overwrite")
         .parquet(f"{sink_dir}/batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matched(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The matched table the stream has appended so far."""
    return spark.read.parquet(sink_dir).drop("batch")
