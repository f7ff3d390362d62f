"""Dealing documents to shards so that bytes, tokens and rows are balanced together.

Documents with equal texts form a group, and a group stays in one shard unless it alone exceeds a
shard's fair share of some measure.  Groups are placed by vector bin packing: the largest first, each
where the dot product of its measures with the shard's residual capacity is highest.  Small groups
are packed in bundles, so the packing handles a bounded number of items however many documents there
are; everything else is grouped, joined and numbered by Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from obsflow.llm.storage import stored

#: Bundles of small groups.  A group above one bundle's mean share in a measure is placed by itself.
BUNDLES = 4096
#: Parts of a group that is too large for one shard.
PARTS = 64
MEASURES = ("size", "tokens", "rows")
#: Bytes count most in the choice of a shard, so shards end up near equal in size above all.
WEIGHTS = np.array([4.0, 1.0, 1.0])


def pack(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each row of ``items`` (shares of the total in each measure)."""
    residual = np.full((shards, items.shape[1]), 1 / shards)
    placed = np.zeros(len(items), int)
    for k in np.argsort(-items.max(axis=1), kind="stable"):
        placed[k] = np.argmax(residual @ (items[k] * WEIGHTS))
        residual[placed[k]] -= items[k]
    return placed


def assign_shards(docs: DataFrame, shards: int, columns: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``columns`` as ``row``, size, tokens, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus 1; a null text counts as empty.  Slots number each shard's
    rows from 0 without gaps.  Pass all columns to write whole documents out by shard and slot.
    """
    body = F.coalesce(text, F.lit(""))
    measured = stored(docs.select(
        F.struct(*columns).alias("row"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.size(F.split(body, r"[\x20\x09-\x0D]+")).cast("long").alias("tokens"), F.lit(1).cast("long").alias("rows"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.xxhash64(body).alias("group"),
        F.floor(F.rand(1) * PARTS).alias("part")), "measured")
    total = [x or 1 for x in measured.agg(*(F.sum(m) for m in MEASURES)).first()]
    share = F.greatest(*(F.sum(m) / t for m, t in zip(MEASURES, total)))
    # Fewer than 3 x BUNDLES groups can have so large a share.
    large = (measured.groupBy("group").agg(share.alias("share")).where(F.col("share") > 1 / BUNDLES)
             .select(F.col("group").alias("large"), "share"))
    large = F.broadcast(stored(large, "large"))
    lone = F.col("large").isNotNull()
    bundled = stored(measured.join(large, F.col("group") == F.col("large"), "left").select(
        "row", *MEASURES, "text_crc32", "group",
        F.when(lone, F.col("group")).otherwise(F.pmod("group", F.lit(BUNDLES))).alias("bundle"),
        F.when(~lone, -2).when(F.col("share") <= 1 / shards, -1).otherwise(F.col("part")).cast("int").alias("part")), "bundled")
    items = bundled.groupBy("bundle", "part").agg(*(F.sum(m).alias(m) for m in MEASURES)).orderBy("bundle", "part").toPandas()
    items["shard"] = pack(items[list(MEASURES)].to_numpy(float) / total, shards)
    items["offset"] = items.groupby("shard")["rows"].cumsum() - items["rows"]
    plan = docs.sparkSession.createDataFrame(items[["bundle", "part", "shard", "offset"]],
                                             "bundle long, part int, shard int, offset long")
    place = F.row_number().over(Window.partitionBy("bundle", "part").orderBy("group", "row"))
    return (bundled.withColumn("place", place).join(F.broadcast(plan), ["bundle", "part"])
            .select("row", "size", "tokens", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot")))
