"""Aggregations and statistics that return tables.

Each statistic is one aggregate over the data (wide, with map-side combining), then
reshaped to long form.  Only the small aggregated rows are touched by Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.distributions import t_quantile, t_two_sided_p
from obsflow.functions.scalar import round_even

_FLOATS = (T.DoubleType, T.FloatType)


def _long(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def _grouped(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The frame and its group keys, with a constant key standing in for no grouping."""
    if by:
        return df, list(by)
    return df.withColumn("_g", F.lit(0)), ["_g"]


def null_counts(df: DataFrame, sentinel: float = -999.0, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: table rows, NULLs, NaNs, sentinel values and their sum, in column order."""
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, _FLOATS):
            aggs.append(F.count_if(F.isnan(c)).alias(f"_a{i}"))
            aggs.append(F.count_if(c == F.lit(sentinel)).alias(f"_s{i}"))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType)):
            aggs.append(F.lit(0).cast("long").alias(f"_a{i}"))
            aggs.append(F.count_if(c == F.lit(int(sentinel))).alias(f"_s{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_a{i}"))
            aggs.append(F.lit(0).cast("long").alias(f"_s{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("_ord"), F.lit(f.name).alias("column_name"),
                     F.col("_rows").alias("rows"), F.col(f"_n{i}").cast("long").alias("nulls"),
                     F.col(f"_a{i}").cast("long").alias("nans"),
                     F.col(f"_s{i}").cast("long").alias("sentinels"))
            for i, f in enumerate(fields)]
    return (wide.select(_long(rows))
            .withColumn("missing", F.col("nulls") + F.col("nans") + F.col("sentinels"))
            .orderBy("_ord").drop("_ord"))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count of present values, mean, population SD, min and max."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}"),
                 F.min(x).alias(f"_lo{i}"), F.max(x).alias(f"_hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(i).alias("_ord"), F.lit(c).alias("variable"), F.col(f"_n{i}").alias("n"),
                     F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("sd"),
                     F.col(f"_lo{i}").cast("double").alias("min"), F.col(f"_hi{i}").cast("double").alias("max"))
            for i, c in enumerate(cols)]
    return wide.select(_long(rows)).orderBy("_ord").drop("_ord")


def equal_width_bins(value: Column, lo: Column, hi: Column, bins: int, by_fraction: bool = False) -> Column:
    """Bin 1..bins of equal width from lo to hi, the maximum in the last bin; all in 1 if lo = hi.

    The bin is floor((value - lo) / width) + 1 with width = (hi - lo) / bins, or with
    ``by_fraction`` floor(bins * (value - lo) / (hi - lo)) + 1; the two round
    differently for values on a bin edge.
    """
    if by_fraction:
        b = F.floor(F.lit(float(bins)) * (value - lo) / (hi - lo)).cast("int") + F.lit(1)
    else:
        width = (hi - lo) / F.lit(float(bins))
        b = F.floor((value - lo) / width).cast("int") + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(b, F.lit(1)), F.lit(bins)))


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width histogram of present values per group, each group on its own edges.

    Empty bins count zero.  Output: by..., bin, lo, hi, rows.
    """
    x = F.col(col)
    out_by = list(by)
    present, by = _grouped(df.where(x.isNotNull() & ~F.isnan(x)), by)
    # One row per group: the join back is a broadcast equi-join on the group keys.
    edges = present.groupBy(*by).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    counted = present.join(F.broadcast(edges), by)
    counts = (counted.groupBy(*by, equal_width_bins(x, F.col("_lo"), F.col("_hi"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    grid = edges.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*by, "bin"], "left")
            .select(*out_by, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
                    F.when(F.col("bin") == bins, F.col("_hi"))
                    .otherwise(F.col("_lo") + F.col("bin") * width).alias("hi"),
                    F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("rows")))


def kernel_density(df: DataFrame, col: str, points: int = 200, by: Sequence[str] = (),
                   hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth on an even grid from min to max.

    h = sample SD * n^(-1/5).  Each value contributes to every grid point through an
    in-row array, summed by a grouped aggregate with map-side combining, so the
    work is linear in rows and no join pairs rows with rows.  ``scaled`` multiplies
    the density by n * (max - min) / hist_bins to overlay a histogram.  A group whose
    values are all equal has no bandwidth, so its densities are NULL.
    """
    x = F.col(col)
    out_by = list(by)
    present, by = _grouped(df.where(x.isNotNull() & ~F.isnan(x)), by)
    stats = present.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.min(x).alias("_lo"),
                                     F.max(x).alias("_hi"), F.stddev_samp(x).alias("_sd"))
    stats = stats.withColumn("_h", F.nullif(F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)), F.lit(0.0)))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    joined = present.join(F.broadcast(stats), by)
    norm = F.lit(1.0 / math.sqrt(2.0 * math.pi))
    contrib = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.exp(-F.pow((F.col("_lo") + i * step - x) / F.col("_h"), 2) / F.lit(2.0)))
    sums = (joined.select(*by, F.posexplode(contrib).alias("i", "_k"))
            .groupBy(*by, "i").agg(F.sum("_k").alias("_sum")))
    out = sums.join(F.broadcast(stats), by)
    density = F.col("_sum") / F.col("_n") * norm / F.col("_h")
    return out.select(*out_by, F.col("i").cast("int").alias("i"),
                      (F.col("_lo") + F.col("i") * step).alias("x"),
                      density.alias("density"),
                      (density * F.col("_n") * (F.col("_hi") - F.col("_lo")) / F.lit(float(hist_bins)))
                      .alias("scaled"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], digits: int | None = 2) -> DataFrame:
    """Pearson r of every ordered pair (diagonal included), NULL for constant columns.

    Each row gives its value pairs to one aggregate keyed by pair, which combines before the shuffle
    to one row per pair and task.
    """
    n = len(cols)
    pairs = [F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(cols[i]).cast("double").alias("x"),
                      F.col(cols[j]).cast("double").alias("y")) for i in range(n) for j in range(i, n)]
    r = F.try_divide(F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y")))
    found = (df.select(_long(pairs)).groupBy("a", "b")
             .agg(F.when((F.var_pop("x") > 0) & (F.var_pop("y") > 0), r).alias("r")))
    i, j = F.floor(F.col("id") / n).cast("int"), (F.col("id") % n).cast("int")
    grid = df.sparkSession.range(n * n).select("id", i.alias("i"), j.alias("j"), F.least(i, j).alias("a"),
                                               F.greatest(i, j).alias("b"))
    names = F.array(*[F.lit(c) for c in cols])
    return (grid.join(found, ["a", "b"], "left").orderBy("id")
            .select(names[F.col("i")].alias("var_a"), names[F.col("j")].alias("var_b"),
                    (F.col("r") if digits is None else round_even(F.col("r"), digits)).alias("corr")))


def pairwise_bins(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Joint counts of each unordered pair of columns on equal-width bins."""
    edges = df.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)]).withColumn("_g", F.lit(0))
    # A single row of edges, joined to every row by broadcast on a constant key.
    binned = df.withColumn("_g", F.lit(0)).join(F.broadcast(edges), "_g").select(*[
        equal_width_bins(F.col(c), F.col(f"_lo{i}"), F.col(f"_hi{i}"), bins, by_fraction=True).alias(f"_b{i}")
        for i, c in enumerate(cols)])
    pairs = [F.struct(F.lit(cols[i]).alias("var_a"), F.lit(cols[j]).alias("var_b"),
                      F.col(f"_b{i}").alias("bin_a"), F.col(f"_b{j}").alias("bin_b"))
             for i in range(len(cols)) for j in range(i + 1, len(cols))]
    return (binned.select(_long(pairs))
            .groupBy("var_a", "var_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("rows")))


FIT_SCHEMA = T.StructType([T.StructField("feature", T.StringType()), T.StructField("n", T.LongType())] + [
    T.StructField(c, T.DoubleType()) for c in ("slope", "intercept", "r", "r2", "p_value", "stderr")])


def _fit_row(feature: str, n: int, sxx, syy, sxy, mx, my) -> tuple:
    if not n or n < 3 or sxx is None or sxx <= 0:
        return (feature, n, None, None, None, None, None, None)
    slope = sxy / sxx
    intercept = my - slope * mx
    r = sxy / math.sqrt(sxx * syy) if syy and syy > 0 else None
    r2 = r * r if r is not None else None
    # A constant label gives no r; the slope is then exactly zero with zero error.
    stderr = math.sqrt(max(0.0, 1.0 - (r2 if r2 is not None else 1.0)) * (syy or 0.0) / sxx / (n - 2))
    if stderr == 0.0:
        p = 0.0 if slope != 0.0 else None
    else:
        p = t_two_sided_p(slope / stderr, n - 2)
    return (feature, n, slope, intercept, r, r2, p, stderr)


def univariate_regression(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Least-squares line of ``label`` on each feature, with r, r2, p-value and stderr.

    One wide aggregate of centred sums over all rows (map-side combined); the few
    per-feature numbers then give slope, intercept, r, the slope's standard error
    and its two-sided Student t p-value with n - 2 degrees of freedom.  Statistics
    are NULL when the feature is constant or n < 3.
    """
    y = F.col(label)
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c)
        aggs += [F.regr_count(y, x).alias(f"_n{i}"), F.regr_sxx(y, x).alias(f"_sxx{i}"),
                 F.regr_syy(y, x).alias(f"_syy{i}"), F.regr_sxy(y, x).alias(f"_sxy{i}"),
                 F.regr_avgx(y, x).alias(f"_mx{i}"), F.regr_avgy(y, x).alias(f"_my{i}")]
    w = df.agg(*aggs).first()
    rows = [_fit_row(c, int(w[f"_n{i}"] or 0), w[f"_sxx{i}"], w[f"_syy{i}"], w[f"_sxy{i}"],
                     w[f"_mx{i}"], w[f"_my{i}"]) for i, c in enumerate(features)]
    return df.sparkSession.createDataFrame(rows, FIT_SCHEMA)


def slope_interval(fits: DataFrame, alpha: float = 0.05) -> DataFrame:
    """slope -/+ t(1 - alpha/2, n - 2) * stderr per fit; NULL where the fit is NULL.

    ``fits`` has one row per feature, so the quantiles are evaluated on the driver.
    """
    out = []
    for r in fits.select("feature", "n", "slope", "intercept", "stderr").collect():
        if r["slope"] is None:
            out.append((r["feature"], None, None, None, None, None, r["n"]))
            continue
        t = t_quantile(1.0 - alpha / 2.0, r["n"] - 2)
        out.append((r["feature"], t, r["slope"] - t * r["stderr"], r["slope"] + t * r["stderr"],
                    r["slope"], r["intercept"], r["n"]))
    schema = ("feature string, t double, lower double, upper double, slope double, "
              "intercept double, n long")
    return fits.sparkSession.createDataFrame(out, schema)


def regression_band(intervals: DataFrame, data: DataFrame, points: int = 500) -> DataFrame:
    """Fitted line and slope band of each fit on ``points`` even steps from min to max.

    The band varies only the slope, so it pinches where x = 0.
    """
    feats = [r["feature"] for r in intervals.select("feature").collect()]
    ranges = data.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(feats)],
                      *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(feats)])
    ranges = ranges.select(_long([F.struct(F.lit(c).alias("feature"),
                                           F.col(f"_lo{i}").cast("double").alias("_lo"),
                                           F.col(f"_hi{i}").cast("double").alias("_hi"))
                                  for i, c in enumerate(feats)]))
    fits = intervals.where(F.col("slope").isNotNull()).join(ranges, "feature")
    x = F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    return (fits.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
            .withColumn("x", x)
            .select("feature", F.col("i").cast("int").alias("i"), "x",
                    (F.col("intercept") + F.col("slope") * F.col("x")).alias("fit"),
                    (F.col("intercept") + F.col("lower") * F.col("x")).alias("low"),
                    (F.col("intercept") + F.col("upper") * F.col("x")).alias("high")))
