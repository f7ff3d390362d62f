"""Ordered-sequence operators that never funnel all rows through one task.

``Window.orderBy`` without a partition key moves every row to a single task.  Here
a global order is established by range partitioning on the full sort key (which
ends in a unique column, so a hot value still splits across partitions), rows are
numbered inside each partition, and each partition's offset comes from a small
table of per-partition counts (one row per partition).

Sliding windows over positions are cut into blocks of consecutive positions; each
block also receives copies of the rows it needs from its neighbours (a halo), the
window runs within the block, and the copies are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.session import checkpoint


def _target_partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def row_position(df: DataFrame, order_by: Sequence[str], series_by: Sequence[str] = (),
                 name: str = "pos", partitions: int | None = None) -> DataFrame:
    """Add a dense zero-based position in ``order_by`` order, within each ``series_by`` group.

    ``order_by`` should make the order total (end it with a unique column).  The
    range-partitioned, numbered rows are checkpointed so both the counts and the
    numbering come from one materialisation.
    """
    keys = [*series_by, *order_by]
    seq = F.monotonically_increasing_id()
    # The id counts the sorted rows of a partition in its lower 33 bits, below the partition's number.
    numbered = checkpoint(df.repartitionByRange(_target_partitions(df, partitions), *keys)
                          .sortWithinPartitions(*keys).withColumn("_seq", seq)
                          .withColumn("_part", F.shiftright("_seq", 33)))
    # Small table: one row per (partition, series) pair present in that partition.
    counts = numbered.groupBy("_part", *series_by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    earlier = Window.partitionBy(*series_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *series_by,
                            (F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (numbered.join(offsets, on=["_part", *series_by], how="inner")
            .withColumn(name, F.col("_offset") + F.col("_seq"))
            .drop("_part", "_seq", "_offset"))


def with_halo(df: DataFrame, pos: str, block: int, before: int, after: int = 0) -> DataFrame:
    """Assign rows to blocks of ``block`` positions, copying edge rows to neighbours.

    Every output row has ``_block`` and ``_own`` (False for copies).  A block sees the
    ``before`` positions preceding it and the ``after`` positions following it.
    """
    if before > block or after > block:
        raise ValueError("halo wider than a block")
    p = F.col(pos)
    b = F.floor(p / F.lit(block)).cast("long")
    offset = p - b * F.lit(block)
    choices = [F.struct(b.alias("_block"), F.lit(True).alias("_own"))]
    if before:
        choices.append(F.when(offset >= F.lit(block - before),
                              F.struct((b + 1).alias("_block"), F.lit(False).alias("_own"))))
    if after:
        choices.append(F.when(offset < F.lit(after),
                              F.struct((b - 1).alias("_block"), F.lit(False).alias("_own"))))
    return (df.withColumn("_copies", F.filter(F.array(*choices), lambda x: x.isNotNull()))
            .withColumn("_c", F.explode("_copies")).drop("_copies")
            .select("*", "_c._block", "_c._own").drop("_c"))


def sliding_sequences(df: DataFrame, pos: str, features: Sequence[str], label: str, length: int,
                      extra: dict[str, str] | None = None, block: int | None = None) -> DataFrame:
    """Windows of ``length`` consecutive rows and the next row's label.

    With n rows there are n - length windows; window w holds the features of rows
    w .. w+length-1 and the label of row w+length.  ``extra`` maps output names to
    columns taken from the label row.  Output: pos (= w), features, label, extras.
    """
    extra = extra or {}
    block = max(block or 4 * length, length)
    rows = df.select(F.col(pos).alias("_p"), F.array(*[F.col(c).cast("double") for c in features]).alias("_f"),
                     F.col(label).cast("double").alias("_y"),
                     *[F.col(v).alias(f"_x_{k}") for k, v in extra.items()])
    haloed = with_halo(rows, "_p", block, before=length)
    w = Window.partitionBy("_block").orderBy("_p").rowsBetween(-length, -1)
    out = (haloed
           .withColumn("_win", F.collect_list("_f").over(w))
           .where(F.col("_own") & (F.col("_p") >= F.lit(length)))
           .select((F.col("_p") - F.lit(length)).alias(pos), F.col("_win").alias("features"),
                   F.col("_y").alias("label"), *[F.col(f"_x_{k}").alias(k) for k in extra]))
    return out


def centred_mean(df: DataFrame, pos: str, value: str, period: int, n: int,
                 block: int | None = None, name: str = "trend") -> DataFrame:
    """Centred moving average over ``period`` rows (half weight on the ends when even).

    NULL for the first and last period // 2 positions.  ``n`` is the row count.
    """
    half = period // 2
    block = max(block or 8 * period, half)
    haloed = with_halo(df, pos, block, before=half, after=half)
    w = Window.partitionBy("_block").orderBy(pos).rowsBetween(-half, half)
    v = F.col(value)
    if period % 2 == 1:
        trend = F.avg(v).over(w)
    else:
        # Even period: period + 1 rows with the two end rows at half weight.
        ends = (F.first(v).over(w) + F.last(v).over(w)) / F.lit(2.0)
        trend = (F.sum(v).over(w) - ends) / F.lit(float(period))
    p = F.col(pos)
    valid = (p >= F.lit(half)) & (p < F.lit(n - half))
    return (haloed.withColumn(name, F.when(valid, trend))
            .where(F.col("_own")).drop("_block", "_own"))


def seasonal_decompose(df: DataFrame, pos: str, value: str, period: int) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual.

    Trend is the centred mean over ``period`` rows; seasonal is the mean detrended
    value per pos mod period, centred to sum to zero; residual is the rest.  Needs at
    least two full periods, otherwise returns no rows.
    """
    n = df.count()
    cols = [pos, value]
    base = df.select(*cols)
    if n < 2 * period:
        return base.select(F.col(pos), F.col(value), *[F.lit(None).cast("double").alias(c)
                                                      for c in ("trend", "seasonal", "residual")]).limit(0)
    trended = centred_mean(base, pos, value, period, n)
    phase = (F.col(pos) % F.lit(period)).alias("_phase")
    # One row per phase: bounded by the period, not by the data.
    means = (trended.groupBy(phase)
             .agg(F.avg(F.col(value) - F.col("trend")).alias("_pm")))
    centred = means.withColumn("_seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy()))
    return (trended.withColumn("_phase", F.col(pos) % F.lit(period))
            .join(F.broadcast(centred.select("_phase", "_seasonal")), "_phase", "left")
            .select(F.col(pos), F.col(value), F.col("trend"),
                    F.col("_seasonal").alias("seasonal"),
                    (F.col(value) - F.col("trend") - F.col("_seasonal")).alias("residual")))


def ordered_split(df: DataFrame, pos: str, n: int, train: float = 0.7, val: float = 0.15,
                  name: str = "split") -> DataFrame:
    """First floor(train*n) positions 'train', next floor(val*n) 'val', the rest 'test'."""
    k_train = int(train * n)
    k_val = int(val * n)
    p = F.col(pos)
    return df.withColumn(name, F.when(p < F.lit(k_train), F.lit("train"))
                         .when(p < F.lit(k_train + k_val), F.lit("val"))
                         .otherwise(F.lit("test")))


def score_windows(df: DataFrame, pos: str, features: Sequence[str], label: str, length: int,
                  score: Callable[[np.ndarray, int], np.ndarray], block: int = 1024) -> DataFrame:
    """Prediction of an already trained model for every window of ``length`` rows that has a next row.

    Output: pos (of the window's first row), label (of the row after it) and prediction.  ``score``
    gets the features of consecutive rows, one row each, and ``length``, and returns one number per
    window, the last row left out.  Each task gets the rows of a block once, not once per window.
    """
    rows = df.select(F.col(pos).cast("long").alias("_p"), F.col(label).cast("double").alias("_y"),
                     *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)])

    def score_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("_p")
        if len(table) <= length:
            return pa.table({"pos": pa.array([], pa.int64()), "label": pa.array([], pa.float64()), "prediction": pa.array([], pa.float64())})
        matrix = np.column_stack([table[f"_f{i}"].to_numpy() for i in range(len(features))])
        return pa.table({"pos": table["_p"].slice(0, len(table) - length), "label": table["_y"].slice(length),
                         "prediction": score(matrix, length)})

    return (with_halo(rows, "_p", max(block, length), before=length).groupBy("_block")
            .applyInArrow(score_block, "pos long, label double, prediction double"))


def window_products(df: DataFrame, pos: str, features: Sequence[str], label: str, length: int, starts: Sequence[int]) -> np.ndarray:
    """Sums of products of (1, a window's features, the next row's label) over the windows from each of ``starts`` to the next.

    Least squares need no more of the windows than this, whose size depends on their width alone.  ``starts``
    begins with 0 and ends where the last sums end.
    """
    rows = df.select(F.col(pos).cast("long").alias("_p"), *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate([*features, label])])
    width, chunk, slab = len(features) * length, 2048, 64
    # Every block sends sums of its own, so there are a few for each core and no more.
    parts = 4 * df.sparkSession.sparkContext.defaultParallelism
    block = max(-(-(starts[-1] + length) // parts), length)

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("_p")
        first, windows = table["_p"][0].as_py(), max(len(table) - length, 0)
        matrix = np.column_stack([table[f"_f{i}"].to_numpy() for i in range(len(features) + 1)])
        sums = np.zeros((len(starts) - 1, width + 2, width + 2))
        for k, (lo, hi) in enumerate(zip(starts, starts[1:])):
            lo, hi = max(lo - first, 0), min(hi - first, windows)
            for at in range(lo, hi, chunk):
                end = min(at + chunk, hi)
                steps = np.ascontiguousarray(matrix[at:end + length - 1, :-1]).ravel()
                seen = np.lib.stride_tricks.sliding_window_view(steps, width)[::len(features)]
                z = np.column_stack([np.ones(end - at), seen, matrix[at + length:end + length, -1]])
                sums[k] += z.T @ z
        # Sent in slabs, one to a batch, so that no whole matrix is ever held by the JVM.
        return pa.Table.from_batches([pa.RecordBatch.from_pydict({"sums": [part[at:at + slab].tobytes()], "part": [k], "at": [at]})
                                      for k, part in enumerate(sums) for at in range(0, width + 2, slab)])

    spread = with_halo(rows.where(F.col("_p") < starts[-1] + length), "_p", block, before=length).repartition(parts, "_block")
    sums = (spread.groupBy("_block").applyInArrow(multiply, "sums binary, part long, at long").rdd
            .map(lambda r: ((r.part, r.at), np.frombuffer(r.sums))).reduceByKey(np.add).collect())
    products = np.zeros((len(starts) - 1, width + 2, width + 2))
    for (k, at), part in sums:
        products[k, at:at + slab] = part.reshape(-1, width + 2)
    return products
