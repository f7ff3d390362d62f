"""Descriptive statistics and univariate fits over the cleaned feature sets."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.distributions import t_quantile
from obsflow.functions.scalar import round_significant
from obsflow.operators.stats import (correlation_matrix as _correlation_matrix, pairwise_bins as _pairwise_bins,
                                     regression_band as _regression_band, slope_interval,
                                     univariate_regression)
from obsflow.plans.cleaning import feature_set, screened_pp
from obsflow.plans.ingest import depth_integral
from obsflow.presets import CORRELATION_VARIABLES, LABEL, PAIRWISE_VARIABLES, UNIVARIATE_FEATURES
from obsflow.sources import tables


def univariate_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of pp on each of the 15 set A variables, with r, r2, p and stderr."""
    return univariate_regression(feature_set(spark, data_dir, "A"), UNIVARIATE_FEATURES, LABEL)


def slope_intervals(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Confidence interval of each univariate slope at level 1 - alpha."""
    return slope_interval(univariate_regressions(spark, data_dir), alpha).select("feature", "t", "lower", "upper")


def regression_band(spark: SparkSession, data_dir: str, points: int = 500) -> DataFrame:
    """Fitted line and slope band of each univariate fit on evenly spaced points."""
    intervals = slope_interval(univariate_regressions(spark, data_dir))
    return _regression_band(intervals, feature_set(spark, data_dir, "A"), points)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the 14 set A variables, to two places."""
    return _correlation_matrix(feature_set(spark, data_dir, "A"), CORRELATION_VARIABLES, digits=2)


def pairwise_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint counts of each pair of set C variables on a grid of equal-width bins."""
    return _pairwise_bins(feature_set(spark, data_dir, "C"), PAIRWISE_VARIABLES, bins)


def significant_report(spark: SparkSession, data_dir: str, digits: int = 3) -> DataFrame:
    """Univariate fit statistics rounded to significant digits for reporting."""
    fits = univariate_regressions(spark, data_dir)
    return fits.select("feature", *[round_significant(F.col(c), digits).alias(c)
                                    for c in ("slope", "intercept", "r2", "p_value")])


def seasonal_trend(series: DataFrame, by: str, date: str, value: str, level: float = 0.95) -> DataFrame:
    """Change of ``value`` per year of each ``by`` group, with a level of its own for each calendar month.

    The months' levels drop out when time and value are taken from their month's mean, so the sums
    within months give the slope, its standard error and its confidence interval.  Groups with fewer
    than two rows more than months are left out.
    """
    years = F.date_diff(date, F.lit("2000-01-01").cast("date")) / F.lit(365.25)
    months = (series.withColumn("_t", years).groupBy(by, F.month(date).alias("_month"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(date).alias("first"), F.max(date).alias("last"),
                   F.regr_sxx(value, "_t").alias("xx"), F.regr_sxy(value, "_t").alias("xy"), F.regr_syy(value, "_t").alias("yy")))
    sums = (months.groupBy(by).agg(F.sum("n").alias("dates"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
                                   (F.sum("n") - F.count(F.lit(1)) - 1).alias("df"), *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")])
            .where("df >= 1"))

    @F.pandas_udf("double")
    def reach(df: pd.Series) -> pd.Series:
        return df.map({d: t_quantile(0.5 + level / 2, d) for d in df.unique()})

    slope = F.col("xy") / F.col("xx")
    sse = F.greatest(F.col("yy") - slope * F.col("xy"), F.lit(0.0))
    fits = sums.select(by, "dates", "first_date", "last_date", slope.alias("slope"),
                       F.sqrt(sse / F.col("df") / F.col("xx")).alias("stderr"), reach("df").alias("_t"))
    return fits.withColumns({"lower": F.col("slope") - F.col("_t") * F.col("stderr"),
                             "upper": F.col("slope") + F.col("_t") * F.col("stderr")}).drop("_t")


def production_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's long-term trend in depth-integrated production, with the seasonal cycle removed.

    Production rows that Chauvenet's criterion rejects are left out before integrating.
    """
    areal = depth_integral(screened_pp(tables.production(spark, data_dir)))
    return seasonal_trend(areal, "station", "sample_date", "areal_pp")
